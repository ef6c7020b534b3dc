"""Batch numbering holds for any audience size, lane count, batch size and partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audience_engine.operators import batching as B
from audience_engine.sources.schemas import RECIPIENT


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    n=st.integers(0, 700),
    lanes=st.integers(1, 5),
    size=st.sampled_from([1, 7, 100]),
    partitions=st.sampled_from([None, 1, 3, 16]),
    repeats=st.integers(0, 20),
)
def test_every_renter_in_exactly_one_ordered_batch(spark, n, lanes, size, partitions, repeats):
    # Renter ids and contact values are made up for the test; some renters appear twice.
    rows = [(f"r{i:05d}", None, "+1", dt.datetime(2025, 1, 1), 3, 30) for i in range(n)]
    rows += rows[:repeats]
    batches = B.assign_batches(spark.createDataFrame(rows, RECIPIENT), size=size, lanes=lanes, partitions=partitions).collect()
    ids = [r.renter_id for b in batches for r in b.recipients]
    assert sorted(ids) == [f"r{i:05d}" for i in range(n)]
    by_lane = {}
    for b in batches:
        by_lane.setdefault(b.lane, []).append(b)
    for lane, items in by_lane.items():
        items.sort(key=lambda b: b.batch_no)
        assert [b.batch_no for b in items] == list(range(len(items)))
        assert all(b.n_recipients == size for b in items[:-1]) and 1 <= items[-1].n_recipients <= size
        flat = [r.renter_id for b in items for r in b.recipients]
        assert flat == sorted(flat)
