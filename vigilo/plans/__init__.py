"""Monitoring jobs.

Each module holds DataFrame-level cores (for example ``activity.daily_spikes(archive)``) and
job functions of ``(spark, root, **parameters)`` that read the landed tables under ``root``
and return a lazy DataFrame.  Reference SQL statements beside the jobs state what they return.
"""
