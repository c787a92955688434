"""Tagged contact records: parse, validate, route, union and encode.

A record is parsed once into ``name, payload, tag, reason``; routing,
quarantine and validation counts are filters and aggregates over that one
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import records as R


def parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name, payload, tag, reason`` parsed from the decoded ``value`` column.

    The parsed fields come out of a one-row generator. Filters on them (route,
    quarantine) then stay above it instead of being pushed into the scan with
    the whole parse expression copied into each of their conditions, so every
    record is split exactly once.
    """
    exprs = R.parse_columns(value)
    with_fields = df.withColumn("__fields", exprs.pop("__fields"))
    parsed = F.struct(*[c.alias(n) for n, c in exprs.items()])
    return with_fields.select("*", F.inline(F.array(parsed))).drop("__fields")


def well_formed(parsed: DataFrame) -> DataFrame:
    """Records with a valid tag, whatever the tag."""
    return parsed.where(~F.col("reason").isin(*R.MALFORMED_REASONS))


def malformed(parsed: DataFrame) -> DataFrame:
    """Records that cannot be parsed, with ``reason`` null_value, missing_field or bad_tag."""
    return parsed.where(F.col("reason").isin(*R.MALFORMED_REASONS))


def route(parsed: DataFrame) -> DataFrame:
    """Records of the two routed kinds, with ``route`` = ``address`` (tag 0) or ``phone`` (tag 1)."""
    return parsed.where(F.col("reason").isin(R.ADDRESS, R.PHONE)).withColumn("route", F.col("reason"))


def reason_counts(parsed: DataFrame) -> DataFrame:
    """How many records fall under each outcome: ``reason, count``."""
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("count"))


def union_tagged(addresses: DataFrame, phones: DataFrame, address: str = "address",
                 phone: str = "phone", name: str = "name") -> DataFrame:
    """Both lists as one ``name, payload, tag`` feed; nulls and repeats kept."""
    a = addresses.select(F.col(name).alias("name"), F.col(address).alias("payload"),
                         F.lit(R.ADDRESS_TAG).alias("tag"))
    p = phones.select(F.col(name).alias("name"), F.col(phone).alias("payload"),
                      F.lit(R.PHONE_TAG).alias("tag"))
    return a.unionByName(p)


def encodable(tagged: DataFrame) -> DataFrame:
    """Rows that can be written as records: name and payload present, no tab."""
    return tagged.where(R.encodable("name", "payload"))


def unencodable(tagged: DataFrame) -> DataFrame:
    """Rows set aside because a record cannot carry them."""
    return tagged.where(~R.encodable("name", "payload"))


def encode(tagged: DataFrame) -> DataFrame:
    """Encodable rows as messages keyed by name: ``key, value``."""
    return encodable(tagged).select(
        F.col("name").alias("key"),
        R.encode("name", "payload", "tag").alias("value"),
    )


def routed_by_tag(records: DataFrame) -> DataFrame:
    """Records with tag 0 (address) or 1 (phone); other tags are not routed."""
    return records.where(F.col("tag").isin(R.ADDRESS_TAG, R.PHONE_TAG))
