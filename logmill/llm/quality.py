"""Quality rules whose thresholds keep the risk of rejecting good text in bounds.

Each document gets a few measures of junk: symbols per word, capitals, doubled
exclamation marks, table bars, repeated lines and repeated phrases.  One half of
the labelled documents puts the cutoffs in order, those that reject fewest good
documents first.  The other half then says how far down this order the rules
may go: all cutoffs up to there, taken together, must reject at most a given
share of the good documents by an exact binomial test.  This is done per stratum
(short, medium and long texts).  Everything is DataFrame expressions; a few
counts per cutoff reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logmill.llm.storage import stored

SPACE, NO_SPACE = "[ \\t-\\r]", "[^ \\t-\\r]"
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

RISK = 0.02
ERROR_LEVEL = 0.05
STRATA = (100, 500)
MEASURES = ("symbols", "capitals", "shouts", "bars", "line_copies", "phrase_copies")
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once although ``body`` uses it often."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def run_hashes(tokens: Column, n: int) -> Column:
    """A 64-bit hash of every run of ``n`` words (``n`` a power of two), in order.

    Hashes of two neighbouring runs make that of the run twice as long, so each
    doubling is one pass over the words.
    """
    def doubled(hashes: Column, length: int) -> Column:
        return let(hashes, lambda hs: F.transform(hs, lambda h, i: F.xxhash64(h, F.get(hs, i + length))))

    hashes, length = F.transform(tokens, lambda w: F.xxhash64(w)), 1
    while length < n:
        hashes, length = doubled(hashes, length), 2 * length
    return F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(tokens) - F.lit(n - 1)))


def repeated_words(hashes: Column, n: int = PHRASE_WORDS) -> Column:
    """How many words lie in an ``n``-word window that the text has twice or more.

    Only texts with a repeated window sort their windows; there, neighbours
    that are equal are the repeated ones, and each adds the words that the
    window before it hasn't covered.
    """
    def covered(starts: Column) -> Column:
        step = F.struct(F.lit(0).alias("sum"), F.lit(-n).alias("last"))
        return F.aggregate(starts, step, lambda s, p: F.struct(
            (s["sum"] + F.least(F.lit(n), p - s["last"])).alias("sum"), p.alias("last")))["sum"]

    def repeated(hs: Column) -> Column:
        pairs = F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda ps, i, j: F.coalesce(F.get(ps, i)["h"] == F.get(ps, j)["h"], F.lit(False))
        return let(pairs, lambda ps: F.array_sort(F.array_compact(F.transform(ps, lambda p, i: F.when(
            same(ps, i, i - 1) | same(ps, i, i + 1), p["i"])))))

    return let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), 0)
               .otherwise(covered(repeated(hs)))).cast("long")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Counts and junk measures (0 to 1) per row; null counts as a text without words.

    ``keep_columns`` come along as the struct ``row``.
    """
    row = [F.struct(*keep_columns).alias("row")] if keep_columns else []
    carried = ["row"] if keep_columns else []
    size = lambda x: F.length(x).cast("long")
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(NO_SPACE)), lambda x: F.xxhash64(x))
    of_words = lambda ws: F.struct(F.size(ws).cast("long").alias("n"), size(F.array_join(ws, "")).alias("chars"),
                                   repeated_words(run_hashes(ws, PHRASE_WORDS)).alias("repeated"))
    of_lines = lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                  (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("copies"))
    count = lambda chars: size(F.col("marks")) - size(F.translate("marks", chars, ""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *row).select(
        "doc_id", *carried, let(words(F.col("text")), of_words).alias("w"), let(lines, of_lines).alias("l"),
        F.regexp_replace("text", f"[^A-Z!{SYMBOLS}]+", "").alias("marks")).select(
        "doc_id", *carried, "w", "l", F.col("w.chars").alias("word_chars"), count(SYMBOLS).alias("n_symbols"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), count("!").alias("n_shouts"),
        count("|").alias("n_bars"))
    share = lambda part, whole: F.when(whole > 0, F.least(F.lit(1.0), part / whole)).otherwise(0.0)
    n = F.col("w.n")
    return rows.select(
        "doc_id", *carried, n.alias("n_words"), "word_chars", "n_symbols", F.col("l.copies").alias("n_dup_lines"),
        F.col("w.repeated").alias("n_repeat_words"), share(F.col("n_symbols"), n).alias("symbols"),
        share(F.col("n_capitals"), F.col("word_chars")).alias("capitals"), share(F.col("n_shouts"), n).alias("shouts"),
        share(F.col("n_bars"), n).alias("bars"), share(F.col("l.copies"), F.col("l.n")).alias("line_copies"),
        share(F.col("w.repeated"), n).alias("phrase_copies"))


def stratum() -> Column:
    """Number of the length class that a document belongs to."""
    return sum(((F.col("n_words") >= at).cast("int") for at in STRATA), F.lit(0))


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or fewer successes in ``n`` tries."""
    log = lambda i: (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                     + i * math.log(p) + (n - i) * math.log1p(-p))
    total = 0.0
    for i in range(k, -1, -1):
        term = math.exp(log(i))
        total += term
        if i < n * p and term < total * 1e-17:  # the terms below are smaller still
            break
    return min(1.0, total)


def _ordered_cutoffs(good: Row, bad: Row) -> list[tuple[str, float]]:
    """Cutoffs that reject more of the bad than of the good, those with fewest good ones first."""
    shares = [(good[f"{m}_{i}"] / good["n"], -bad[f"{m}_{i}"] / bad["n"], m, cutoff)
              for m in MEASURES for i, cutoff in enumerate(CUTOFFS)]
    return [(m, cutoff) for lost, caught, m, cutoff in sorted(shares) if -caught > lost]


def thresholds(rows: DataFrame, labels: DataFrame, risk: float = RISK,
               level: float = ERROR_LEVEL) -> dict[tuple[int, str], float]:
    """The cutoff per stratum and measure; none where no cutoff is safe.

    ``rows`` comes from ``measured``; ``labels`` has ``doc_id`` and ``quality``
    (1 is good).  With probability ``1 - level``, the cutoffs of each stratum
    together reject at most the share ``risk`` of its good documents.

    The documents that order the cutoffs take no part in the tests.  Tests follow
    that order and end at the first that fails, so their number costs nothing;
    the level is divided among the strata.
    """
    stratum_of = stratum().alias("stratum")
    labelled = stored(rows.where(~base_failed()).join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id")
                      .select(stratum_of, "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("ordering"), *MEASURES),
                      "quality_labels")
    above = [F.sum((F.col(m) > c).cast("long")).alias(f"{m}_{i}") for m in MEASURES for i, c in enumerate(CUTOFFS)]
    counts = {(r["stratum"], r["quality"]): r for r in
              labelled.where("ordering").groupBy("stratum", "quality").agg(F.count("*").alias("n"), *above).collect()}
    orders = {part: _ordered_cutoffs(good, counts[part, 0])
              for (part, quality), good in counts.items() if quality == 1 and (part, 0) in counts}
    # The place in its stratum's order of the first cutoff that rejects a document.
    place = F.lit(None).cast("int")
    for part, order in orders.items():
        first = F.coalesce(*[F.when(F.col(m) > cutoff, i) for i, (m, cutoff) in enumerate(order)], F.lit(len(order)))
        place = F.when(F.col("stratum") == part, first).otherwise(place)
    rejected: dict[int, dict[int, int]] = {}
    for part, at, n in labelled.where("quality = 1 and not ordering").groupBy("stratum", place.alias("place")) \
            .agg(F.count("*")).where("place is not null").collect():
        rejected.setdefault(part, {})[at] = n
    found: dict[tuple[int, str], float] = {}
    for part, at_place in rejected.items():
        n, k = sum(at_place.values()), 0
        for i, (measure, cutoff) in enumerate(orders[part]):
            k += at_place.get(i, 0)
            if k > risk * n or binomial_at_most(k, n, risk) > level / (len(STRATA) + 1):
                break
            found[part, measure] = min(cutoff, found.get((part, measure), cutoff))
    return found


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``keep_columns`` for every row of ``docs``.

    A row is kept if it passes the fixed rules and stays at or below every
    threshold learned from ``labels``.  Without usable labels only the fixed
    rules apply.  Repeated rows stay; other columns are ignored.
    """
    rows = stored(measured(docs, id_col, text_col, keep_columns), "quality")
    junk = F.lit(False)
    for (part, measure), cutoff in sorted(thresholds(rows, labels).items()):
        junk = junk | ((stratum() == part) & (F.col(measure) > cutoff))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed().alias("base_failed"), (~base_failed() & ~junk).alias("kept"),
                       *(["row.*"] if keep_columns else []))
