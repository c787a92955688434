"""Grouping the spellings of a word: each word with the much more frequent one that it differs from by one letter.

Words are compared by partition and enumeration (PartEnum). A word's letters are a binary vector: one
inserted or deleted letter changes one place of it, one replaced letter two. The alphabet is dealt to five parts, so at
least three parts stay equal, and two such words share the signature made of those three parts. Words that share
a signature are joined and compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.plans.materialize import stored

PARTS = 5

#: Letters by their frequency in languages with a Latin alphabet, so that the parts are alike. Others belong to the last part.
_LETTERS = "esnatirolduchmgpbfvkwyzjqx"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(df: DataFrame, text: str, letters: str = "A-Za-zÀ-ÿ") -> DataFrame:
    """``df`` with a row per word of ``text`` in a new last column ``word``, A-Z as a-z; a null text has none.

    A word is a run of ``letters``, as long as it can be.
    """
    found = df.withColumn("word", F.explode(F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]+"), F.lit(0))))
    word = F.col("word")
    # lower() is the faster one, but changes letters with accents too.
    plain = F.octet_length(word) == F.length(word)
    return found.withColumn("word", F.when(plain, F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower())))


def _signatures(word: Column, least_letters: int) -> Column:
    """The signatures of a word: of each three parts, its letters in order, with its first or its last letters.

    The one letter in which two words differ comes after the first letters of both or before the last ones.
    """
    ordered = F.array_join(F.array_sort(F.split(word, "")), "")
    head = least_letters // 2
    ends = F.array(F.concat(F.lit("<"), F.substring(word, 1, head)), F.concat(F.lit(">"), F.right(word, F.lit(least_letters - head))))
    found = []
    for number, left_out in enumerate(combinations(range(PARTS), 2)):
        inside = "".join(_LETTERS[part::PARTS] for part in range(PARTS) if (part in left_out) == (PARTS - 1 not in left_out))
        pattern = f"[{inside}]" if PARTS - 1 not in left_out else f"[^{inside}]"
        found.append(F.concat(F.lit(f"{number} "), F.regexp_replace(ordered, pattern, "")))
    return F.flatten(F.transform(F.array(*found), lambda part: F.transform(ends, lambda end: F.xxhash64(part, end))))


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words that differ by one inserted, deleted or replaced letter.

    ``words`` has different words (``word``) of at least ``least_letters`` and their counts (``n``).
    """
    signed = words.select("word", "n", F.explode(_signatures(F.col("word"), least_letters)).alias("signature"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    # Spark takes the many signatures for about as small as the words, and would send them whole to every executor.
    pairs = signed.join(other.hint("merge"), "signature").where("word < near and levenshtein(word, near, 1) = 1").drop("signature").distinct()
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_spellings(words: DataFrame, word: str = "word", least_letters: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Finds the form that each word is probably a misspelling or variant of.

    ``words`` has a row per occurrence. Words of at least ``least_letters`` code points that occur ``least_count`` times or
    more are compared. A word's form is the most frequent word that differs from it by one inserted, deleted or replaced
    code point (ties: the first in code-point order), if it is at least ``ratio`` times as frequent.

    Returns ``word``, ``form`` (null if none), ``root`` (where forms of forms lead; the word itself if none), ``n``, ``n_near`` (how many
    words differ by one code point) and ``form_n``. Null and short words are left out, repeated rows count as
    occurrences, and an empty table gives no rows. Only ``word`` is read, so other columns may have any name.
    """
    spark = words.sparkSession
    counts = words.select(F.col(word).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(spark, counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "word-counts")
    # The smallest of these structs is the most frequent word, or the first of equally frequent ones.
    best = near_words(counts, least_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    found = stored(spark, counts.join(best.hint("merge"), "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")), "word-forms")
    # Each step doubles how far a word looks ahead. Counts rise along the way, so it ends.
    ahead = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(spark, ahead.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if ahead.where("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    return found.join(ahead.drop("moved").hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
