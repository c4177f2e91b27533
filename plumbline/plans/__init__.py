"""Jobs over the landing-zone tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables; the returned DataFrame is lazy except where a
job must write (a sink) or pin an intermediate result.
"""
