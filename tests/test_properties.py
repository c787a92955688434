"""Properties of the counting operators on random small inputs."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import words
from tests import brute

_rows = st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c"]), st.integers(1, 5)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_rows)
def test_two_level_running_totals_equal_one_level(spark, rows):
    per_batch = collections.Counter()
    for b, k, n in rows:
        per_batch[(b, k)] += n
    df = spark.createDataFrame([(b, k, n) for (b, k), n in per_batch.items()], "batch long, word string, count long")
    chunked = words.running_totals(df, "word", "batch", chunk=(F.col("batch") / 3).cast("long"), materialize=False)
    running, expected = collections.Counter(), {}
    for (b, k) in sorted(per_batch):
        running[k] += per_batch[(b, k)]
        expected[(b, k)] = running[k]
    assert {(r["batch"], r["word"]): r["count"] for r in chunked.collect()} == expected
    plain = words.running_totals(df, "word", "batch")
    assert {(r["batch"], r["word"]): r["count"] for r in plain.collect()} == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-50, 200), st.text(alphabet="ab ", max_size=6)), min_size=1, max_size=30))
def test_sliding_windows_hold_each_token_three_times(spark, rows):
    df = spark.createDataFrame([(s * 1_000_000, line) for s, line in rows], "us long, line string").select(
        F.timestamp_micros("us").alias("ts"), "line")
    got = words.sliding_word_counts(df, "ts", 30, 10).collect()
    expected = collections.Counter()
    for s, line in rows:
        for w in brute.jsplit(line, " "):
            for k in range(3):
                expected[((s // 10 - k) * 10, w)] += 1
    assert {(brute.micros(r["window_start"]) // 1_000_000, r["word"]): r["count"] for r in got} == dict(expected)
    assert all(brute.micros(r["window_end"]) - brute.micros(r["window_start"]) == 30_000_000 for r in got)


def test_sliding_windows_across_chunks_of_panes(spark):
    end = words.PANES_PER_CHUNK
    counts = [(end - 1, "a", 1), (end, "a", 2), (end + 1, "b", 4), (end + 4, "a", 8), (None, "a", 16)]
    got = words.pane_sliding_counts(spark.createDataFrame(counts, "pane long, word string, count long"), "pane", 3)
    expected = {(end - 3, "a"): 1, (end - 2, "a"): 3, (end - 1, "a"): 3, (end, "a"): 2, (end - 1, "b"): 4, (end, "b"): 4,
                (end + 1, "b"): 4, (end + 2, "a"): 8, (end + 3, "a"): 8, (end + 4, "a"): 8, (None, "a"): 48}
    assert sorted(map(str, got.collect())) == sorted(
        f"Row(window_pane={pane}, word='{word}', count={n})" for (pane, word), n in expected.items())
    # Counts are shuffled as they are, not once for each window.
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
