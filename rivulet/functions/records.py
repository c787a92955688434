"""Column expressions for tab-separated tagged records ``name<TAB>payload<TAB>tag``.

A record is split at every tab with the JDK's ``String.split("\\t")`` rules
(trailing empty fields do not count). It is well formed when it has at least
three fields and the third is ASCII digits with an optional sign that fits a
32-bit signed integer; ``+0``, ``-0`` and ``01`` are valid tags. Extra fields
are ignored and there is no quoting or escaping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\t"

# Tag values of the two routed record kinds.
ADDRESS_TAG = 0
PHONE_TAG = 1

# Outcome of parsing one record, in the order they are checked.
NULL_VALUE = "null_value"
MISSING_FIELD = "missing_field"
BAD_TAG = "bad_tag"
ADDRESS = "address"
PHONE = "phone"
OTHER_TAG = "other_tag"
MALFORMED_REASONS = (NULL_VALUE, MISSING_FIELD, BAD_TAG)

# Outcome of publishing a row that a record can carry.
PUBLISHED = "published"

_TAG_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_fields(value: Column | str) -> Column:
    """The record's fields, trailing empty fields removed."""
    value = _col(value)
    trimmed = F.regexp_replace(value, r"\t+\z", "")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, FIELD_SEPARATOR, -1))
    )


def tag_value(tag_text: Column) -> Column:
    """The integer tag, or null when the text is not a valid 32-bit tag."""
    return F.when(tag_text.rlike(_TAG_TEXT), tag_text.try_cast("int"))


def parse_columns(value: Column | str) -> dict[str, Column]:
    """Expressions for ``name``, ``payload``, ``tag`` and ``reason`` of a decoded record.

    ``reason`` is one of null_value, missing_field, bad_tag (malformed) or
    address, phone, other_tag (well formed). ``name``, ``payload`` and ``tag``
    are null for malformed records. Callers project ``fields`` once and then
    derive the rest from it, so a record is split only once.
    """
    fields = F.col("__fields")
    n = F.size(fields)
    tag = tag_value(F.get(fields, 2))
    reason = (
        F.when(_col(value).isNull(), F.lit(NULL_VALUE))
        .when(n < 3, F.lit(MISSING_FIELD))
        .when(tag.isNull(), F.lit(BAD_TAG))
        .when(tag == ADDRESS_TAG, F.lit(ADDRESS))
        .when(tag == PHONE_TAG, F.lit(PHONE))
        .otherwise(F.lit(OTHER_TAG))
    )
    ok = ~reason.isin(*MALFORMED_REASONS)
    return {
        "__fields": record_fields(value),
        "name": F.when(ok, F.get(fields, 0)),
        "payload": F.when(ok, F.get(fields, 1)),
        "tag": F.when(ok, tag),
        "reason": reason,
    }


def encodable(name: Column | str, payload: Column | str) -> Column:
    """True when name and payload can be written as one record: not null, no tab."""
    name, payload = _col(name), _col(payload)
    return (
        name.isNotNull()
        & payload.isNotNull()
        & ~name.contains(FIELD_SEPARATOR)
        & ~payload.contains(FIELD_SEPARATOR)
    )


def publish_outcome(name: Column | str, payload: Column | str) -> Column:
    """``published`` for what can be written as a record, else the first reason why not."""
    name, payload = _col(name), _col(payload)
    return (
        F.when(name.isNull(), "null_name")
        .when(payload.isNull(), "null_payload")
        .when(name.contains(FIELD_SEPARATOR), "tab_in_name")
        .when(payload.contains(FIELD_SEPARATOR), "tab_in_payload")
        .otherwise(PUBLISHED)
    )


def encode(name: Column | str, payload: Column | str, tag: Column | str) -> Column:
    """``name<TAB>payload<TAB>tag``; only meaningful where ``encodable`` holds."""
    return F.concat_ws(FIELD_SEPARATOR, _col(name), _col(payload), _col(tag).cast("string"))
