"""vigilo: usage monitoring and data governance on Spark.

The package turns landed audit events, API-call logs, directory pages, report
catalogs and data-sharing tables into clean tables and measures.  Everything is
expressed with the DataFrame API so Catalyst can prune, push down and plan the
shuffles; no row passes through a Python worker on the hot path.

Layout:
    sources    readers and writers (Parquet tables, CSV, JSON pages, tabular results)
    functions  Column builders (classifiers, parsers, calendar names, statistics)
    operators  reusable DataFrame operators (dedup, archive merge, time series, top-k)
    plans      the monitoring jobs, each a function of (spark, tables root)
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
