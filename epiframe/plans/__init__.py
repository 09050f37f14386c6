"""Reports composed from the operators, one module per subject.

Each function takes the input tables as DataFrames and returns a DataFrame; nothing runs until an
action.  Where a report has a plain SQL statement of its result, it sits beside the function as a
``*_SQL`` constant over the table names, used by the tests as an independent statement of it.
"""
