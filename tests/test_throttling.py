"""Throttling episodes, against a plain version over made-up calls."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vigilo.plans import api_calls

DAY = dt.datetime(2026, 6, 1)


def _episodes(calls, gap):
    out = {}
    for app in {a for a, *_ in calls}:
        times = sorted(t for a, t, status in calls if a == app and status == 429)
        groups = []
        for t in times:
            if not groups or t - groups[-1][-1] > gap:
                groups.append([])
            groups[-1].append(t)
        for g in groups:
            out[app, g[0]] = g[-1], len(g), sum(a == app and g[0] <= t <= g[-1] for a, t, _ in calls)
    return out


@pytest.mark.parametrize("gap", [0.5, 20, 60, 3000])
def test_episodes_and_the_calls_around_them(spark, gap):
    rng = random.Random(2)
    calls = [(rng.choice("ab"), DAY + dt.timedelta(minutes=rng.randrange(5 * 1440)), rng.choice([200, 200, 429, None])) for _ in range(400)]
    # Across midnight, at exactly the gap, and one over it.
    calls += [("c", DAY + dt.timedelta(minutes=m), s) for m, s in ((1430, 429), (1435, 200), (1490, 429), (1550, 429), (1611, 429), (9000, 200))]
    rows = [(f"c{k}", *call) for k, call in enumerate(calls)]
    silver = spark.createDataFrame(rows, "call_id string, app_id string, call_time timestamp, status_code int")
    got = {(r["app_id"], r["episode_start"]): (r["episode_end"], r["throttled_calls"], r["all_calls"])
           for r in api_calls.throttling_episodes(silver, gap).collect()}
    assert got == _episodes(calls, dt.timedelta(minutes=gap))
