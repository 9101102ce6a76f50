"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

The jobs run on the sf0.01 tables and on the small dirty copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from vigilo.plans import activity, api_calls, capacity, catalog, directory, governance, operations, sharing

MODULES = (activity, api_calls, capacity, catalog, directory, governance, operations, sharing)
CASES = [(mod, name) for mod in MODULES for name in getattr(mod, "REFERENCE_SQL", {})]
_DUCK = {}


def _con(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck(folder)
    return _DUCK[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, mod, name, tables):
    folder = os.path.join(data_dir(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    job = getattr(mod, name)
    assert_same(job(spark, folder), _con(folder), mod.REFERENCE_SQL[name])
