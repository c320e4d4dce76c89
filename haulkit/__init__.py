"""haulkit: open-pit load-and-haul analytics on Spark.

The package turns a fleet-management system's raw tables (haul cycles,
loading records, payload-monitor passes, equipment state changes and their
dimensions) into one record per haul cycle, cleans and profiles those
records, derives timing, productivity, payload, route and fuel measures,
and trains, compares and scores models that predict how many bucket passes
fill a truck.

Layout:

* ``sources``   - reading the raw tables and writing layers (Parquet, CSV,
  catalog tables, JDBC).
* ``functions`` - Column expressions (unit conversion, rounding, parsing of
  text lists and block names, timestamp handling).
* ``operators`` - DataFrame operators that are independent of the mine
  schema: version picking, ordered fills and splits over a global order,
  as-of state lookups, profiling statistics, feature encoding, training.
* ``plans``     - the mine's jobs: each takes the raw tables and returns a
  DataFrame; ``haulkit.jobs`` exposes them as ``(spark, tables_dir)``.
* ``streaming`` - the same encodings and scoring over a stream of cycles.
"""

__version__ = "0.1.0"
