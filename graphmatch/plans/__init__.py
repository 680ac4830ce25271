"""Ready-made jobs over a folder of input tables.

Every job is a function ``job(spark, base)`` where ``base`` is the folder
holding the service's tables (``<base>/<table>.parquet``); it returns the
result DataFrame lazily unless the job must run iterations or write output.
Cross-check SQL (DuckDB dialect) stating what a job returns sits next to it as
a module constant, for tests.
"""
