"""A versioned wide-column result store kept as a Parquet table of cells.

A cell is ``(row_key, family, qualifier)``; every write adds a version of it and all versions are
kept.  Reads resolve the newest version.
"""
