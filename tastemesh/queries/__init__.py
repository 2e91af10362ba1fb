"""Built-in queries: functions that take a SparkSession and the folder containing the input tables.

Where plain SQL can express a result, a `*_SQL` constant next to the query gives a brute-force
reference in DuckDB's dialect. Queries that write tables, reports or checkpoints take an `output`
folder; without one they use scratch space that is deleted when the application ends.
"""
