"""Matching addresses and phones live while senders deliver late.

A pair goes out as soon as its second record is there. A record without a partner goes out when its 2-second batch closes, that is
when the batch's end is at or behind the watermark. Records of closed batches are late and set aside.

Between micro-batches only the records of open batches are kept, in one folder that the next micro-batch reads, so its
work depends on the allowed delay and not on how long the job has run. All that micro-batch ``n`` writes goes to
``epoch=n`` folders and is made from those of ``n - 1``: a repeated micro-batch gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.text import decode_utf8
from rivulet.functions.timing import bucket_start
from rivulet.operators import joins, tagged
from rivulet.sinks.files import write_epoch_folder

RECORDS = "batch_start timestamp, name string, payload string, tag int"
MATCHES = "batch_start timestamp, name string, address string, phone string, outcome string"


def closed_batch(watermark: Column, batch_seconds: int) -> Column:
    """Whether a record's batch ends at or before the watermark; false without a watermark."""
    return F.coalesce(F.unix_micros("batch_start") + batch_seconds * 1_000_000 <= F.unix_micros(watermark), F.lit(False))


def _by_kind(records: DataFrame, outcome: str) -> DataFrame:
    """Single records as result rows: the payload as address or phone, the other one null."""
    payload = [F.when(F.col("tag") == tag, F.col("payload")).alias(name) for tag, name in ((0, "address"), (1, "phone"))]
    return records.select("batch_start", "name", *payload, F.lit(outcome).alias("outcome"))


def new_pairs(new: DataFrame, old: DataFrame) -> DataFrame:
    """All pairs of an address and a phone of one name and batch of which at least one record is new."""
    keys = ["batch_start", "name"]
    (new_addresses, new_phones), (old_addresses, old_phones) = (joins.split_routes(records, keys) for records in (new, old))
    pairs = new_addresses.join(new_phones.unionByName(old_phones), keys).unionByName(old_addresses.join(new_phones, keys))
    return pairs.select(*keys, "address", "phone", F.lit("pair").alias("outcome"))


def _alone(records: DataFrame) -> DataFrame:
    """Records whose name has only one kind in their batch; ``records`` holds whole batches."""
    kinds = records.groupBy("batch_start", "name").agg(F.min("tag").alias("least"), F.max("tag").alias("most"))
    single = kinds.where("least = most").select("batch_start", "name")
    return _by_kind(records.join(single, ["batch_start", "name"], "left_semi"), "alone")


def open_until(spark: SparkSession, root: str, epoch: int) -> Column:
    """The latest creation time up to micro-batch ``epoch``, as stored."""
    latest = spark.read.schema("latest timestamp").parquet(f"{root}/latest/epoch={epoch}").select(F.unix_micros("latest")).first()[0]
    return F.timestamp_micros(F.lit(latest).cast("long"))


def open_records(spark: SparkSession, root: str, epoch: int) -> tuple[DataFrame, Column]:
    """The records of open batches after micro-batch ``epoch``, and the latest creation time up to it (null before the first)."""
    if epoch < 0:
        return spark.createDataFrame([], RECORDS), F.lit(None).cast("timestamp")
    return spark.read.schema(RECORDS).parquet(f"{root}/open/epoch={epoch}"), open_until(spark, root, epoch)


def keep_open_records(records: DataFrame, latest: DataFrame, root: str, epoch: int, delay: Column, batch_seconds: int) -> None:
    """Stores the latest creation time so far (a row with ``latest``), and the records whose batches are still open by it."""
    write_epoch_folder(latest, f"{root}/latest", epoch)
    mark = open_until(records.sparkSession, root, epoch) - delay
    write_epoch_folder(records.where(~closed_batch(mark, batch_seconds)), f"{root}/open", epoch)


def match_contacts(received: DataFrame, root: str, delay_seconds: int = 600, batch_seconds: int = 2,
                   watermark: str | None = None) -> DataStreamWriter:
    """Store matches of a stream of contact records (``timestamp, value``) under ``root``.

    A micro-batch's watermark is the latest ``timestamp`` in all earlier ones, less the allowed delay. A replay of stored messages
    can bring the watermark that each had when it was received in a column, named ``watermark``.
    ``root/matches`` gets ``batch_start, name, address, phone, outcome`` with the outcomes ``pair`` and ``alone``, and
    ``root/late`` the late records in the same form. Records that cannot be parsed give nothing but count for the watermark.
    """
    root = root.rstrip("/")

    def per_batch(df: DataFrame, epoch: int) -> None:
        old, latest = open_records(df.sparkSession, root, epoch - 1)
        delay = F.expr(f"interval {delay_seconds} seconds")
        stamped = df.withColumns({"batch_start": bucket_start("timestamp", batch_seconds), "value": decode_utf8("value"),
                                  "late": closed_batch(F.col(watermark) if watermark else latest - delay, batch_seconds)})
        stamped.persist()
        try:
            newest = stamped.select(F.greatest(F.max("timestamp"), latest).alias("latest"),
                                    F.max(watermark if watermark else F.lit(None).cast("timestamp")).alias("watermark"))
            write_epoch_folder(newest.select("latest"), f"{root}/latest", epoch)
            mark = F.timestamp_micros(F.lit(newest.select(F.unix_micros("watermark" if watermark else newest["latest"] - delay)).first()[0]).cast("long"))
            records = tagged.route(tagged.parse(stamped)).select("batch_start", "name", "payload", "tag", "late")
            new, late = records.where("not late").drop("late"), records.where("late").drop("late")
            write_epoch_folder(_by_kind(late, "late"), f"{root}/late", epoch)
            both = old.unionByName(new)
            closed = closed_batch(mark, batch_seconds)
            write_epoch_folder(new_pairs(new, old).unionByName(_alone(both.where(closed))), f"{root}/matches", epoch)
            write_epoch_folder(both.where(~closed), f"{root}/open", epoch)
        finally:
            stamped.unpersist()

    return received.writeStream.foreachBatch(per_batch)


def matches(spark: SparkSession, root: str, ended: bool = False) -> DataFrame:
    """All stored matches and late records. With ``ended``, the stream has no more records, so all batches are closed."""
    root = root.rstrip("/")
    found = [spark.read.schema(MATCHES).parquet(f"{root}/{name}").drop("epoch") for name in ("matches", "late")]
    if ended:
        last = spark.read.parquet(f"{root}/latest").agg(F.max("epoch")).first()[0]
        found.append(_alone(open_records(spark, root, last)[0]))
    first, *others = found
    for other in others:
        first = first.unionByName(other)
    return first
