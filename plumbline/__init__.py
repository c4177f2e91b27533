"""plumbline: a Spark-native data-quality profiler.

The package profiles any DataFrame (or a landed CSV file) into a quality
report -- numeric statistics, text statistics, missing cells, duplicate
rows, interquartile-range outliers, frequent values and a sample -- and
runs the surrounding landing-zone jobs: admitting arrived files, tracking
profiling runs and ingesting stored reports.

Sub-packages:

* ``functions``  -- column expressions (classes, rounding, value text, event parsing)
* ``operators``  -- DataFrame -> DataFrame profiling operators
* ``sources``    -- readers and writers (CSV, landing tables, report documents, keyed logs)
* ``plans``      -- jobs over the landing-zone tables, each ``(spark, root) -> DataFrame``
* ``streaming``  -- Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
