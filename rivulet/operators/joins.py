"""Joining address and phone records of a name.

The same-batch join matches records only within one batch: the batch column
is part of the equi-join key, so nothing carries over between batches and
each (batch, name) pair of m addresses and n phones gives m x n rows. The
plan is a shuffled equi-join on ``(batch, name)``; adaptive execution
broadcasts a side that turns out small and splits a skewed (hot-name)
partition into several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import records as R

# Labels of the printed contact line: name, address and phone, as published.
CONTACT_LINE_LABELS = ("姓名:", ",地址:", ",电话:")


def split_routes(routed: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Addresses and phones from routed records, as ``*keys, address`` and ``*keys, phone``."""
    addresses = routed.where(F.col("tag") == R.ADDRESS_TAG).select(
        *keys, F.col("payload").alias("address"))
    phones = routed.where(F.col("tag") == R.PHONE_TAG).select(*keys, F.col("payload").alias("phone"))
    return addresses, phones


def same_batch_join(routed: DataFrame, batch: str = "batch_start", name: str = "name") -> DataFrame:
    """Pairs of an address and a phone record of one name in one batch.

    Returns ``batch, name, address, phone``; unmatched names give nothing.
    """
    addresses, phones = split_routes(routed, [batch, name])
    return addresses.join(phones, [batch, name], "inner").select(batch, name, "address", "phone")


def contact_line(name: Column | str = "name", address: Column | str = "address",
                 phone: Column | str = "phone") -> Column:
    """The printed contact line, fields as they are and no spaces added."""
    n, a, p = CONTACT_LINE_LABELS
    return F.concat(F.lit(n), _col(name), F.lit(a), _col(address), F.lit(p), _col(phone))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
