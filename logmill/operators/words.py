"""Word counts over text lines, in the three tokenisations the jobs use.

* whitespace words: maximal runs of non-ASCII-white-space characters, case
  and punctuation kept (the classic word count);
* single-space tokens: split at every U+0020 only, empty tokens included;
* normalised words: lower-cased, split at runs of non-word characters
  (ASCII letters, digits and underscore are word characters).

Lines are exploded into tokens and counted with a grouped aggregate; the map
side pre-counts each partition's tokens, so frequent words shrink before the
shuffle.  Lines of any length are processed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def whitespace_tokens(line: Column) -> Column:
    """Array of whitespace words of ``line`` (no empty tokens)."""
    return F.filter(F.split(line, ASCII_SPACE_RUN, -1), lambda t: t != "")


def single_space_tokens(line: Column) -> Column:
    """Array of pieces between single spaces; empty pieces count."""
    return F.split(line, " ", -1)


def normalized_tokens(line: Column) -> Column:
    """Array of lower-cased word-character runs (no empty tokens)."""
    return F.filter(F.split(F.lower(line), NON_WORD_RUN, -1), lambda t: t != "")


TOKENIZERS = {"whitespace": whitespace_tokens, "single_space": single_space_tokens,
              "normalized": normalized_tokens}


def word_counts(lines: DataFrame, tokenizer: str = "whitespace", value: str = "value"
                ) -> DataFrame:
    """One row per distinct token: ``word`` and ``count``."""
    tokens = lines.select(F.explode(TOKENIZERS[tokenizer](F.col(value))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_positions(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                    value: str = "value") -> DataFrame:
    """One row per whitespace word with its 1-based position in the line."""
    return lines.select(*keep, F.posexplode(whitespace_tokens(F.col(value)))) \
        .select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("token"))


def line_counts(lines: DataFrame, by: str = "file_name") -> DataFrame:
    """Lines and empty lines per file."""
    return lines.groupBy(by).agg(F.count(F.lit(1)).alias("lines"),
                                 F.count_if(F.col("value") == "").alias("empty_lines"))
