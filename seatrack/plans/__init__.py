"""Ready-made queries: functions of a session and the folder that holds the input tables.

Where plain SQL can state a query's result, the ``_sql`` module beside it does so for DuckDB, with
none of the techniques that make it scale. The tests hold each query to that statement.
"""
