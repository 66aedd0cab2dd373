"""End-to-end jobs over the sensor tables.

Every job is a function ``(spark, base_dir, ...) -> DataFrame`` that reads
the tables it needs from ``base_dir`` and returns its result; parameters
have the defaults the job is documented with.  Where a result can be stated
in plain SQL, the module holds that statement beside the job as a
``*_SQL`` constant (DuckDB dialect, tables as views under their names);
the tests compare the job with it.
"""
