"""Named queries: functions of ``(spark, data_dir)`` that run one job on a directory of input tables.

Each query passes the input tables to operators, jobs or streams and returns the result. Queries
that write data use a new scratch directory, so a named query never modifies an existing table.
"""
