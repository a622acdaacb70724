"""Each stream, fed in several files with a stop and a restart in between, equals its batch job."""

import glob
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from shortfall.operators.admin import admin_log, apply_flags
from shortfall.operators.rollups import refresh_assembly_metrics
from shortfall.operators.visits import visit_log
from shortfall.sources.tables import PAGE_REQUESTS
from shortfall.streaming.visits import VisitStream
from tests.conftest import data_dir

ROOT = data_dir("sf0.01")


def _split(spark, name, order, parts):
    """Write table ``name`` as ``parts`` files in ``order``; returns (folder, staged file paths)."""
    folder = tempfile.mkdtemp(prefix=f"shortfall-src-{name}-")
    table = pq.read_table(os.path.join(ROOT, f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"staged-{i:03d}.parquet.tmp")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return folder, paths


def _release(paths):
    for p in paths:
        os.rename(p, p[: -len(".tmp")])
        time.sleep(0.05)


def test_visit_stream_shuffles_requests_once(spark, scratch_dir, monkeypatch):
    """Requests go to the debounce as they were read, and copies, also in later batches, count once."""
    base = datetime(2025, 12, 1, 10, tzinfo=timezone.utc)

    def requests(*rows):  # made up for the test
        values = [{"request_id": i, "ts": base + timedelta(seconds=at), "session_key": session, "method": "GET", "path": "/a/",
                   "full_url": "https://h/a/", "remote_addr": "10.0.0.1"} for i, session, at in rows]
        return spark.createDataFrame(values, PAGE_REQUESTS)

    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def noted(df, *args, **options):
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", noted)
    job = VisitStream(spark, scratch_dir)
    job.process(requests((1, "s", 0), (1, "s", 0), (2, None, 5), (3, None, 8), (4, "s", 20), (5, "t", 611)), 0)
    job.process(requests((4, "s", 20), (6, "s", 35), (6, "s", 35), (5, "t", 611), (7, "t", 640)), 1)
    job.flush()
    assert sorted(r.request_id for r in job.visits().collect()) == [1, 2, 5, 6]
    assert {plan.count("Exchange hashpartitioning") for columns, plan in plans if "user_agent" in columns} == {0, 1}
    # Whether a session pauses between two hours is found from hits near the full hour.
    assert all("pmod(" in plan for columns, plan in plans if "_chain" in columns)
