"""Reference SQL statements (DuckDB dialect) stating what some jobs return, by job name.

They are kept next to the jobs they describe and collected here for the tests,
which run each statement over the same Parquet tables registered as views.
"""

from __future__ import annotations


def statements() -> dict[str, str]:
    from vigilo.plans import activity, api_calls, capacity, catalog, directory, governance, operations, sharing

    found = {}
    for mod in (activity, api_calls, capacity, catalog, directory, governance, operations, sharing):
        found.update(getattr(mod, "REFERENCE_SQL", {}))
    return found
