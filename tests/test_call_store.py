"""The store of API calls: late, repeated and disordered batches leave what one load of everything leaves."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from vigilo.plans.api_calls import RAW_FIELDS
from vigilo.plans.call_store import CallStore, api_calls_daily_restatement
from vigilo.session import run_dir

SCHEMA = ", ".join(f"{c} {'timestamp' if c in ('time_generated', 'ingested_at') else 'string'}" for c in RAW_FIELDS)


def _row(call, made, arrived, user="u1", status="200", duration="10"):
    """A log row, made up for the test."""
    known = {"request_id": call, "time_generated": datetime(2026, 9, made), "ingested_at": datetime(2026, 9, arrived),
             "user_id": user, "response_status_code": status, "duration_ms": duration, "request_method": "get"}
    return tuple(known.get(c) for c in RAW_FIELDS)


BATCHES = {
    1: [_row("a", 1, 1), _row("b", 1, 1, user=None, duration="soon"), _row("late", 2, 1)],
    2: [_row("c", 2, 2, status="500"), _row("a", 1, 2, user="u2"), _row("moved", 2, 2)],
    # `moved` arrived on day 2 first, `late` on day 1: the copies on other days of calls don't count.
    3: [_row("d", 1, 3, user="u3", duration="30"), _row("moved", 3, 3), _row("late", 3, 3), _row("d", 1, 3, user="u3", duration="30")],
}


def _load(spark, order):
    store = CallStore(spark, run_dir(spark, "store"))
    for step, day in enumerate(order):
        days = day if isinstance(day, tuple) else (day,)
        store.load(spark.createDataFrame([r for d in days for r in BATCHES[d]], SCHEMA), f"{step}-{day}")
    return store


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_arrival_day_restates_the_days_it_touches(spark):
    got = _rows(_load(spark, (1, 2, 3)).restatements())
    d1, d2, d3 = (date(2026, 9, d) for d in (1, 2, 3))
    assert got == [(d1, d1, 2, 2, 0, 2, 10), (d1, d2, 1, 1, 0, 1, 10), (d2, d2, 2, 3, 1, 1, 10), (d3, d1, 1, 3, 0, 3, 30)]


@pytest.mark.parametrize("order", [(3, 2, 1), (2, 1, 2, 3, 3), ((1, 3), 2)], ids=str)
def test_order_and_repeats_of_batches_do_not_matter(spark, order):
    whole, other = _load(spark, ((1, 2, 3),)), _load(spark, order)
    assert _rows(other.calls()) == _rows(whole.calls())
    assert _rows(other.restatements()) == _rows(whole.restatements())


def test_a_load_that_stopped_early_can_run_again(spark, monkeypatch):
    store = _load(spark, (1,))
    before, batch = _rows(store.restatements()), spark.createDataFrame(BATCHES[3], SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(CallStore, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(batch, "3")
    assert _rows(store.restatements()) == before
    store.load(batch, "3")
    assert _rows(store.restatements()) == _rows(_load(spark, ((1, 3),)).restatements())


def test_a_batch_writes_only_the_days_it_touches(spark):
    store = _load(spark, (1, 2))
    before = store.versions()
    assert store.load(spark.createDataFrame([_row("e", 1, 4)], SCHEMA), "e") == [date(2026, 9, 1)]
    assert {d for d, v in store.versions().items() if before.get(d) != v} == {date(2026, 9, 1)}


EXACT = """
WITH first AS (
  SELECT request_id, arg_min(time_generated::date, ingested_at) AS call_date, min(ingested_at)::date AS arrival_date,
    arg_min(coalesce(nullif(user_id, ''), 'app-only'), ingested_at) AS user_id,
    arg_min(coalesce(try_cast(response_status_code AS int), 0) >= 400, ingested_at) AS failed,
    arg_min(struct_pack(v := try_cast(duration_ms AS bigint)), ingested_at).v AS duration
  FROM api_calls GROUP BY request_id),
cells AS (SELECT arrival_date, call_date, count(*) AS new_calls FROM first GROUP BY ALL)
SELECT c.arrival_date, c.call_date, any_value(new_calls), count(*), count(*) FILTER (failed), count(DISTINCT user_id),
  list_sort(list(duration) FILTER (duration IS NOT NULL))
FROM cells c JOIN first f ON f.call_date = c.call_date AND f.arrival_date <= c.arrival_date GROUP BY c.arrival_date, c.call_date
"""


def test_figures_are_within_their_error(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    got = {tuple(r[:2]): tuple(r[2:]) for r in api_calls_daily_restatement(spark, folder).collect()}
    want = {tuple(r[:2]): tuple(r[2:]) for r in duck(folder).execute(EXACT).fetchall()}
    assert got.keys() == want.keys()
    for key, (new, total, errors, users, durations) in want.items():
        assert got[key][:3] == (new, total, errors)
        assert abs(got[key][3] - users) <= 0.1 * users + 1
        value, n = got[key][4], len(durations or [])
        ranks = [i for i, d in enumerate(durations or [], 1) if d == value]
        assert (value is None and n == 0) or (ranks and min(abs(r - 0.95 * n) for r in ranks) <= 0.02 * n + 1)


def test_a_stored_table_is_only_caught_up(spark, small_root):
    path = run_dir(spark, "store")
    first = _rows(api_calls_daily_restatement(spark, small_root, path))
    versions = CallStore(spark, path).versions()
    assert _rows(api_calls_daily_restatement(spark, small_root, path)) == first
    assert CallStore(spark, path).versions() == versions
    assert CallStore(spark, path).calls().agg(F.count("*")).first()[0] == sum(r[2] for r in first)
