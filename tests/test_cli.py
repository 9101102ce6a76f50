"""The command-line runner."""

from __future__ import annotations

import glob
import uuid

from vigilo.__main__ import jobs, main
from vigilo.session import shared_dir


def test_lists_jobs():
    names = jobs()
    assert "activity.activity_spikes" in names and "sharing.persona_totals" in names


def test_runs_a_job_to_csv(spark, small_root):
    out = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex}"
    main(["activity.top_operations", small_root, out, "--format", "csv", "--param", "k=3"])
    lines = open(glob.glob(f"{out}/*.csv")[0], encoding="utf-8").read().splitlines()
    assert lines[0] == '"rank","operation","events"' and len(lines) == 4
