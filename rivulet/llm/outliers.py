"""Quality rules: text statistics, and outliers among them by robust Mahalanobis distances.

Centre and covariance of the statistics are estimated for each group of texts from the part of the group
with the smallest covariance determinant, so that the outliers do not widen the estimate they are judged by.
Everything here is DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import SPACES
from rivulet.plans.materialize import stored

#: Share of a group that the estimate rests on.
CORE = 0.75

#: Differences that mean nothing: in the root of the share of symbols, and in the shares of repeated lines and words.
SYMBOL_NOISE, SHARE_NOISE = 0.05, 0.1

#: Standard deviation of the length of a word, and of the mean length between long texts.
WORD_LENGTH_NOISE = (3.0, 0.2)


def _let(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated(words: Column, run: int) -> Column:
    """How many words lie in a run of ``run`` words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(runs: Column) -> Column:
            again = F.filter(runs, lambda x, i: (F.get(runs, i - 1)["h"] == x["h"]).eqNullSafe(True)
                             | (F.get(runs, i + 1)["h"] == x["h"]).eqNullSafe(True))
            return F.array_sort(F.transform(again, lambda x: x["i"]))

        def total(at: Column) -> Column:
            widths = F.transform(at, lambda x, i: F.least(F.lit(run), F.coalesce(F.get(at, i + 1) - x, F.lit(run))))
            return F.aggregate(widths, F.lit(0), lambda a, b: a + b)

        # Most texts repeat nothing; only the others are sorted.
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _let(_let(placed, starts), total)).otherwise(0)

    runs = F.slice(words, 1, F.greatest(F.size(words) - (run - 1), F.lit(0)))
    hashes = F.transform(runs, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, run)]))
    return _let(hashes, covered)


def statistics(text: Column) -> Column:
    """Counts of a text in a struct of longs; all are 0 for a null or empty text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters of ``#*$%&|<>``;
    ``n_lines``, the lines with a word; ``n_dup_lines``, those equal to an earlier one; and ``n_repeat_words``, the words
    in runs of five words that occur twice or more.
    """
    body = F.coalesce(text, F.lit(""))
    blank = F.lit(SPACES)
    words = F.filter(F.split(body, f"[{SPACES}]+"), lambda word: word != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, blank) != "")
    parts = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated(w, 5).alias("n_repeat_words")))
    by_line = _let(lines, lambda own: F.struct(
        F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines")))
    symbols = F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias("n_symbols")
    return _let(F.struct(parts.alias("w"), by_line.alias("l"), symbols), lambda s: F.struct(*[
        field.cast("long").alias(name) for name, field in (
            ("n_words", s["w"]["n_words"]), ("word_chars", s["w"]["word_chars"]), ("n_symbols", s["n_symbols"]),
            ("n_lines", s["l"]["n_lines"]), ("n_dup_lines", s["l"]["n_dup_lines"]),
            ("n_repeat_words", s["w"]["n_repeat_words"]))]))


def _cholesky(covariance: dict[tuple[int, int], Column], size: int) -> list[tuple[str, Column]]:
    """Named columns of the lower triangular root, row by row, each in terms of those before it."""
    steps = []
    for i in range(size):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), covariance[i, j])
            steps.append((f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}")))
    return steps


def _with_distance(rows: DataFrame, values: list[str]) -> DataFrame:
    """Adds the squared Mahalanobis distance of the values from the centre ``m``, by the root ``l``."""
    for i, value in enumerate(values):
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"y{k}"), range(i), F.col(value) - F.col(f"m{i}"))
        rows = rows.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum(F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(values))))


def _widening(core: float) -> float:
    """How much the variances of the central part of four normal variables fall short of all."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        inside = 1 - math.exp(-middle / 2) * (1 + middle / 2)
        low, high = (middle, high) if inside < core else (low, middle)
    return core / (1 - math.exp(-low / 2) * (1 + low / 2 + low * low / 8))


def _per_group(table: DataFrame, most: int = 100_000) -> DataFrame:
    """A stored table with a row per group, to be sent to all tasks if it has at most ``most`` rows.

    Joined that way, the rows of a large group stay spread over the tasks.
    """
    table = stored(table.sparkSession, table, "groups")
    return F.broadcast(table) if table.count() <= most else table


def _leaning(groups: DataFrame, group: str, parent: str, sums: list[str], prior: float) -> DataFrame:
    """Adds to each group's count ``n`` and ``sums`` those of ``prior`` rows that are like the average row of its parent.

    A parent in turn leans on all groups by as many rows, so small groups and small parents differ little from the rest,
    large ones are nearly on their own, and no size makes a jump.
    """
    whole = Window.partitionBy()  # a row per parent
    parents = groups.groupBy(parent).agg(F.sum("n").alias("_n"), *[F.sum(c).alias(f"_{c}") for c in sums])
    parents = parents.select(parent, *[
        ((F.col(f"_{c}") + prior * F.sum(f"_{c}").over(whole) / F.sum("_n").over(whole)) / (F.col("_n") + prior)).alias(f"_{c}")
        for c in sums])
    return groups.join(parents, parent).select(
        group, (F.col("n") + prior).alias("n"), *[(F.col(c) + prior * F.col(f"_{c}")).alias(c) for c in sums])


def _medians(rows: DataFrame, group: str, parent: str, values: list[str], names: list[str], prior: float) -> DataFrame:
    """The medians of each group, drawn towards those of its parent as in :func:`_leaning`."""
    found = rows.groupBy(group, parent).agg(F.count("*").alias("n"), *[
        (F.percentile_approx(v, 0.5, 10_000) * F.count("*")).cast("double").alias(m) for v, m in zip(values, names, strict=True)])
    return _leaning(found, group, parent, names, prior).select(group, *[(F.col(m) / F.col("n")).alias(m) for m in names])


def robust_distances(rows: DataFrame, group: str, parent: str, values: list[str], prior: float, steps: int = 4) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the minimum-covariance-determinant estimate.

    The estimate of each group starts from the rows nearest to the coordinates' medians. Each step then takes the
    three quarters of the rows that are nearest to the estimate so far, which lowers the determinant. The nearest
    rows are found from counts of distances in fine classes, so no step sorts or gathers a group. Every estimate also
    rests on ``prior`` rows like those of the group's ``parent``, which decide where a group has few rows. The four
    ``values`` are expected in units of their own noise: a variance of 1 is added to each.
    Null values, groups or parents are not allowed, and a group has one parent.
    """
    size = len(values)
    middle = _medians(rows, group, parent, values, [f"m{i}" for i in range(size)], prior)
    estimate = _per_group(middle.select(
        "*", *[F.lit(float(i == j)).alias(f"l{i}{j}") for i in range(size) for j in range(i + 1)]))
    widen = _widening(CORE)
    for _ in range(steps):
        near = _with_distance(rows.join(estimate, group), values)
        near = near.select(*rows.columns, F.floor(F.log2(F.col("distance") + 1e-6) * 64).alias("_class"))
        products = {(i, j): F.sum(F.col(values[i]) * F.col(values[j])) for i in range(size) for j in range(i + 1)}
        sums = near.groupBy(group, parent, "_class").agg(
            F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(values)],
            *[total.alias(f"p{i}{j}") for (i, j), total in products.items()])
        # The classes up to the one that completes the core: at most some thousands for a group.
        sums = sums.selectExpr("*", f"sum(n) over (partition by {group} order by _class) - n as _before",
                               f"sum(n) over (partition by {group}) as _all").where(F.col("_before") < CORE * F.col("_all"))
        totals = [c for c in sums.columns if c[0] in "sp" and c != parent]
        core = sums.groupBy(group, parent).agg(*[F.sum(c).alias(c) for c in ["n", *totals]])
        core = _leaning(core, group, parent, totals, prior)
        core = core.select("*", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(size)])
        covariance = {(i, j): (F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) * widen + float(i == j)
                      for i, j in products}
        for name, value in _cholesky(covariance, size):
            core = core.withColumn(name, value)
        estimate = _per_group(core.select(group, *[c for c in core.columns if c[0] in "ml"]))
    return _with_distance(rows.join(estimate, group), values).select(*rows.columns, "distance")


def quality_rules(df: DataFrame, key: str, text: str, language: str, source: str, limit: float = 24.0,
                  prior: float = 200.0) -> DataFrame:
    """Counts, base rules and outlier verdict of each text.

    A text fails the base rules (``base_failed``) if it has fewer than 10 words, or if over a fifth of them lie in repeated
    runs of five. The others are compared within their language and source; ``kept`` is false for
    those whose squared distance is over ``limit`` (a normal text exceeds 24 once in 12,000 times).
    Each group also leans on ``prior`` texts like those of its language, and each language on as many like all texts: small
    groups are judged much like their language, large ones by themselves. A null language or source is a group like any other.
    Rows are judged one by one, so repeated rows or keys each get their own result.

    The vector holds the share of symbols (its root), of repeated lines and of repeated words, and the mean word length. The
    last is less certain in short texts and is scaled accordingly. Length itself never counts against a text.
    Returns ``key``, the counts, ``distance`` (null if the base rules fail), ``base_failed`` and ``kept``.
    """
    counted = df.select(df[key].alias("key"), df[language].alias("language"), df[source].alias("source"),
                        statistics(df[text]).alias("s"))
    counted = counted.select(
        "key", F.to_json(F.struct("language", "source")).alias("_own"), F.to_json(F.struct("language")).alias("_wide"), "s.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(df.sparkSession, counted.withColumn("base_failed", failed), "text-counts")

    sound = counted.where("not base_failed")
    vectors = sound.withColumn("_length", F.col("word_chars") / F.col("n_words"))
    usual = _medians(vectors, "_own", "_wide", ["_length"], ["_usual"], prior)
    noise = F.sqrt(WORD_LENGTH_NOISE[0] ** 2 / F.col("n_words") + WORD_LENGTH_NOISE[1] ** 2)
    vectors = vectors.join(_per_group(usual), "_own").select(
        *counted.columns, (F.sqrt(F.col("n_symbols") / F.col("word_chars")) / SYMBOL_NOISE).alias("_symbols"),
        (F.col("n_dup_lines") / F.col("n_lines") / SHARE_NOISE).alias("_lines"),
        (F.col("n_repeat_words") / F.col("n_words") / SHARE_NOISE).alias("_repeats"),
        ((F.col("_length") - F.col("_usual")) / noise).alias("_lengths"))
    judged = robust_distances(stored(df.sparkSession, vectors, "text-vectors"), "_own", "_wide",
                              ["_symbols", "_lines", "_repeats", "_lengths"], prior)
    failing = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (judged.select(*failing.columns).unionByName(failing).drop("_own", "_wide")
            .withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False))))
