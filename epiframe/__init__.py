"""Epidemic and medical-procurement analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- readers for the Parquet tables, raw landing lines and text results.
* ``functions`` -- column expressions shared by the jobs (code tests, number parsing, text formats).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (aggregates, de-duplication,
  time series, sketches, sliding windows).
* ``plans``     -- the reports themselves, composed from operators.
* ``streaming`` -- Structured Streaming versions of the windowed and stateful reports.
* ``cells``     -- a versioned wide-column result store kept as a Parquet table of cells.
* ``reports``   -- one callable per report taking ``(spark, tables_dir)``.
"""

__all__ = ["session"]
