"""A lost table rebuilt from saved state, and the log of micro-batches."""

from __future__ import annotations

from rivulet.plans import feed, replays


def test_restored_totals_equal_the_batch_count(spark, odd_dir):
    found, want = replays.running_totals_restored(spark, odd_dir), feed.word_count(spark, odd_dir)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_every_micro_batch_is_logged(spark, odd_dir):
    rows = replays.micro_batch_timings(spark, odd_dir, lots=3).orderBy("started").collect()
    with_rows = [row for row in rows if row.rows]
    text = feed.message_log(spark, odd_dir)
    assert len(with_rows) == 3 and sum(row.rows for row in with_rows) <= text.count()
    assert [row.micro_batch for row in with_rows] == [0, 1, 2] and {row.job for row in rows} == {"running-word-count"}
    words = feed.word_count(spark, odd_dir).count()
    assert with_rows[-1].state_rows == words and all(row.within == (row.duration_ms <= 2000) for row in rows)
