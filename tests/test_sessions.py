"""Tables and the daily job across sessions, each session in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys

from folders import data_folder

SCRIPT = """
import sys
from marquee.plans.daily import DailyJob, JobStopped, REPORTS
from marquee.session import build_session
from marquee.sources import tables
root, data, stop = sys.argv[1:]
spark = build_session("local[2]", "one-session", 2, extra={
    "spark.sql.warehouse.dir": root + "/warehouse", "spark.checkpoint.dir": root + "/checkpoints"})
job = DailyJob(spark, tables.page_responses(spark, data), root + "/job", "day", stop_before=stop or None)
try:
    rows = job.run().collect()
    assert not stop
    print(sorted(map(tuple, rows)), [job.store.read(name).count() for name in REPORTS])
except JobStopped:
    assert stop
"""


def session(root, stop: str) -> str:
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(root), data_folder("sf0.001"), stop],
                         capture_output=True, text=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert run.returncode == 0, run.stderr[-3000:]
    return run.stdout


def test_a_stopped_job_is_finished_by_a_later_session(tmp_path):
    stopped, clean = tmp_path / "stopped", tmp_path / "clean"
    assert session(stopped, "report-avg_votes_by_genres") == ""
    assert session(stopped, "") == session(clean, "")
