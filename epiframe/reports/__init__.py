"""One callable per report, taking ``(spark, tables_dir)``: read the tables, build the plan.

The callables return DataFrames; jobs that also publish or write results do so before returning
and return the rows they produced.
"""
