"""What the outage stream remembers and writes, however a server's probes are cut into batches."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from vigilo.streaming.outage_stream import follow_server

MINUTE = 60_000_000


class Memory:
    """Stands in for the state that Spark keeps per server."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _events(batches):
    state, rows = Memory(), []
    for batch in batches:
        frame = pd.DataFrame(batch, columns=["at", "up"])
        for out in follow_server(("s",), iter([frame[:1], frame[1:]]), state, 2 * MINUTE):
            rows += [tuple(None if pd.isna(v) else v for v in r) for r in out.itertuples(index=False)]
    return rows


def test_alert_comes_with_the_first_probe_after_the_allowed_time():
    probes = [(minute * MINUTE, up) for minute, up in [(0, True), (1, False), (2, False), (3, False), (4, False), (5, True)]]
    assert _events([probes]) == [("s", MINUTE, 4 * MINUTE, None), ("s", MINUTE, None, 5 * MINUTE)]


def test_an_outage_of_exactly_the_allowed_time_is_no_alert():
    assert _events([[(0, False), (2 * MINUTE, True), (9 * MINUTE, True)]]) == []


def test_one_late_reachable_probe_alerts_and_ends_the_outage():
    assert _events([[(0, False)], [(3 * MINUTE, True)]]) == [("s", 0, 3 * MINUTE, None), ("s", 0, None, 3 * MINUTE)]


def test_a_repeated_probe_may_correct_the_one_before():
    assert _events([[(0, False)], [(0, True)], [(3 * MINUTE, True)]]) == []
    assert _events([[(0, True)], [(0, False)], [(3 * MINUTE, True)]]) == []


@pytest.mark.parametrize("seed", range(20))
def test_cuts_and_order_within_a_batch_do_not_matter(seed):
    rng = random.Random(seed)
    probes = sorted((rng.randrange(60) * MINUTE, rng.random() < 0.4) for _ in range(80))
    cuts = sorted(rng.sample(range(1, 80), 7))
    batches = [probes[a:b] for a, b in zip([0, *cuts], [*cuts, 80])]
    for batch in batches:
        rng.shuffle(batch)
    assert _events(batches) == _events([probes])
