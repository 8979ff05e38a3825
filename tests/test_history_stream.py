"""The history kept by micro-batches equals the batch job, also after a batch is replayed."""

from __future__ import annotations

import tempfile

from tests.test_quality_and_storage import events
from wavestat.operators import quality as q
from wavestat.streaming.check_history import apply_events, latest_history


def rows(df) -> list:
    return sorted(tuple(r) for r in df.select(*q.HISTORY_COLUMNS).fillna("", ["attribute", "measured", "expected"]).collect())


def test_replayed_batches_change_nothing(spark):
    # Check results made up for this test; one run is retried in a later batch.
    all_events = events(spark, [(1, "r1", "C01", "pass"), (2, "r1", "C02", "pass"), (3, "r1", "C01", "fail"),
                                (4, "{{run}}", "C01", "pass"), (5, "r2", "C02", "review"), (6, "r1", "C01", "pass")])
    parts = [all_events.filter("event_id <= 2"), all_events.filter("event_id between 3 and 4"), all_events.filter("event_id >= 5")]
    folder = tempfile.mkdtemp(prefix="history-")
    assert latest_history(spark, folder) is None
    for number, part in enumerate(parts):
        apply_events(part, number, folder)
        before = rows(latest_history(spark, folder))
        apply_events(part, number, folder)  # written, but stopped before its progress was saved
        assert rows(latest_history(spark, folder)) == before
    assert before == rows(q.history_upsert(all_events))


def test_events_landed_twice_count_once_and_empty_batches_are_harmless(spark):
    some = events(spark, [(1, "r1", "C01", "pass"), (2, "r1", "C01", "fail")])
    folder = tempfile.mkdtemp(prefix="history-")
    for number, part in enumerate([some.limit(0), some, some, some.limit(0)]):
        apply_events(part, number, folder)
    assert rows(latest_history(spark, folder)) == rows(q.history_upsert(some))
