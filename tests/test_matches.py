"""Live contact matching against a plain-Python statement of its rule."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rivulet.plans import relay
from rivulet.streaming import matches
from rivulet.streaming.runner import run_available

STEP = 2_000_000


def expected(micro_batches: list[list[tuple[int, bytes | None]]], delay_us: int) -> Counter:
    """Outcomes of (creation time, value) messages, each list received together."""
    latest, out, on_time = None, Counter(), defaultdict(lambda: ([], []))
    for rows in micro_batches:
        mark = None if latest is None else latest - delay_us
        for ts, value in rows:
            fields = re.sub("\t+$", "", (value or b"").decode()).split("\t")
            if len(fields) < 3 or not re.fullmatch("[+-]?[0-9]+", fields[2]) or int(fields[2]) not in (0, 1):
                continue
            batch, tag = ts // STEP * STEP, int(fields[2])
            if mark is not None and batch + STEP <= mark:
                out[(batch, fields[0], *((fields[1], None) if tag == 0 else (None, fields[1])), "late")] += 1
            else:
                on_time[batch, fields[0]][tag].append(fields[1])
        latest = max([ts for ts, _ in rows] + ([latest] if latest is not None else []), default=None)
    for (batch, name), (addresses, phones) in on_time.items():
        for address in addresses or [None]:
            for phone in phones or [None]:
                out[batch, name, address, phone, "pair" if addresses and phones else "alone"] += 1
    return out


def found(df) -> Counter:
    return Counter(map(tuple, df.select(F.unix_micros("batch_start"), "name", "address", "phone", "outcome").collect()))


def test_split_and_late_batches(spark, scratch):
    rng = random.Random(21)
    lots = []
    for lot in range(7):
        # Some records come with the next lots, some so late that their batch has closed.
        lots.append([((10 * lot - rng.choice([0, 0, 1, 9, 40])) * 1_000_000 + rng.randrange(4_000_000),
                      f"n{rng.randrange(3)}\tp{rng.randrange(9)}\t{rng.choice([0, 1, 1, 2])}".encode()) for _ in range(14)])
    lots[3] += [(30_000_000, None), (33_000_000, b"bad")]
    open_rows = []
    for number, lot in enumerate(lots):
        spark.createDataFrame(lot, "us long, value binary").select(F.timestamp_micros("us").alias("timestamp"), "value").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("timestamp timestamp, value binary").parquet(f"{scratch}/in")
        run_available(matches.match_contacts(stream, f"{scratch}/out", delay_seconds=12), f"{scratch}/checkpoint")
        open_rows.append(spark.read.parquet(f"{scratch}/out/open/epoch={number}").count())
    want = expected(lots, 12_000_000)
    assert {row[4] for row in want} == {"pair", "alone", "late"}
    assert found(matches.matches(spark, f"{scratch}/out", ended=True)) == want
    # What is out before the end stays as it is, and closed batches are not kept.
    assert not found(matches.matches(spark, f"{scratch}/out")) - want and max(open_rows) < 3 * 14


def test_relayed_contacts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/relayed_messages.parquet").where("topic = 'contact-records'").selectExpr(
        "unix_micros(received)", "unix_micros(timestamp)", "value").collect()
    lots = defaultdict(list)
    for received, ts, value in rows:
        lots[received // STEP].append((ts, None if value is None else bytes(value)))
    want = expected([lots[key] for key in sorted(lots)], 600_000_000)
    assert found(relay.contact_match_live(spark, odd_dir)) == want
    assert relay.contact_match_live(spark, odd_dir).columns == ["batch_start", "name", "address", "phone", "outcome"]
