"""Readers: sensor tables, raw topic messages, line feeds and literal lists."""
