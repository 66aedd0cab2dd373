"""Structured Streaming forms of the operators.

``processors`` holds the stateful processors for ``transformWithStateInPandas``
(per-key state in Spark's state store, RocksDB-backed); ``jobs`` wires sources,
operators and sinks into restartable streaming queries; ``replay`` turns a
table into an ordered file stream.
"""
