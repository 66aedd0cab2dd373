"""keyflux: keyed sensor-stream analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions for keyed event
and sensor data.  The same functions serve batch tables and Structured
Streaming where Spark allows it; planning, scheduling, shuffles and state
storage are left to Spark.

Sub-packages:

* ``sources``    - readers for tables, raw messages, line feeds and literal lists
* ``functions``  - column expressions (splitting, number text, payload builders)
* ``operators``  - routing, aggregates, windows, lateness, state and alerts
* ``sinks``      - writers for files, topics, key-value hashes, search indexes
                   and relational tables
* ``streaming``  - stateful stream processors and micro-batch runners
* ``plans``      - end-to-end jobs that read the sensor tables from a folder
"""

__version__ = "0.1.0"
