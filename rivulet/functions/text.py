"""Column expressions for text: decoding, line splitting, tokenizing, count lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One line break: CR LF, a lone CR or a lone LF (as a text file reader sees them).
LINE_BREAK = r"\r\n|\r|\n"

# The "(word,count)" line format used by the text export, read back by its last comma.
COUNT_LINE_PATTERN = r"(?s)\A\((.*),(-?[0-9]+)\)\z"


def empty_strings() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD. Null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def tokens(line: Column | str) -> Column:
    """Split a line at each single space, with the JDK's ``String.split(" ")`` rules.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    line gives one empty token and an all-space line none. Case, punctuation,
    tabs and carriage returns stay part of the token. A null line gives null,
    which ``explode`` turns into no rows.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", empty_strings())
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_at_line_feeds(text: Column | str) -> Column:
    """Split text at every line feed; a trailing line feed gives a final empty line."""
    return F.split(_col(text), "\n", -1)


def file_text(content: Column | str) -> Column:
    """A file's bytes as text: invalid bytes replaced, a leading byte-order mark dropped."""
    return F.regexp_replace(decode_utf8(content), r"\A\x{FEFF}", "")


def file_lines(text: Column | str) -> Column:
    """The lines of a file's text, split at LF, CR LF or CR.

    A final line break ends the last line and adds no empty line after it;
    an empty file has no lines.
    """
    text = _col(text)
    body = F.regexp_replace(text, rf"(?:{LINE_BREAK})\z", "")
    return F.when(text == "", empty_strings()).otherwise(F.split(body, LINE_BREAK, -1))


def count_line(word: Column | str, count: Column | str) -> Column:
    """Format a word count as ``(word,count)``; the word is written as it is."""
    return F.concat(F.lit("("), _col(word), F.lit(","), _col(count).cast("string"), F.lit(")"))


def count_line_word(text: Column | str) -> Column:
    """The word of a ``(word,count)`` line: everything before its last comma."""
    return F.regexp_extract(_col(text), COUNT_LINE_PATTERN, 1)


def count_line_count(text: Column | str) -> Column:
    """The count of a ``(word,count)`` line, as BIGINT."""
    return F.regexp_extract(_col(text), COUNT_LINE_PATTERN, 2).cast("bigint")
