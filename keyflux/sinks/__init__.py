"""Writers: console, files, topics, key-value hashes, search indexes and relational tables.

Keyed sinks are made idempotent by writing one row per key per batch,
identified by the key, so a replayed batch changes nothing.  Connection
settings always come from the caller.
"""
