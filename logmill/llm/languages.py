"""Language identification of mixed-language text.

A word's score for a language is the summed log-likelihood of its character
pairs and triples, learned from labelled texts.  The word's script leaves only
languages written in it.  Viterbi decoding then labels the words: staying in a
language is free, a switch costs ``SWITCH``, so single odd words follow their
surroundings while real passages in another language become spans.

Everything works on arrays of code points, for many texts at once.  Long texts are
scored in parts cut between words, and their words labelled in pieces side by
side: each piece is solved for every language that may come before it, and the
best chain of pieces gives the same labels as one pass over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.storage import stored

UNDETERMINED = "und"
BUCKETS = 1 << 16
SWITCH = 12.0
SAMPLE_ROWS = 20_000  # of each language
SAMPLE_TASKS = 16
CHARS_AT_ONCE = 2_000_000
WORDS_PER_PIECE = 1024
SPANS = "array<struct<start:long,end:long,lang:string>>"

# First code points of ranges whose letters belong to one script (Unicode blocks).
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"))
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_NUMBERS = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@dataclass(frozen=True)
class Model:
    """``scores[bucket, language]`` and which languages use each script."""
    languages: tuple[str, ...]
    scores: np.ndarray
    uses: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class _Words:
    """Words of several joined texts: where they start and end, their script, and their grams."""
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    grams: tuple[np.ndarray, np.ndarray]
    first_gram: np.ndarray


def _words(joined: str) -> _Words:
    # Lower-casing keeps one code point per character but for a few that grow; those stay as they are.
    lower = joined.lower()
    if len(lower) != len(joined):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in joined)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.concatenate([[False], _letters()[codes], [False]])
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edge[::2], edge[1::2]
    c = np.concatenate([np.zeros(2, np.uint64), np.where(letter[1:-1], codes, 0), np.zeros(1, np.uint64)]).astype(np.uint64)
    # Grams end at each letter and at the first character after a word.
    at = np.flatnonzero(letter[1:] | letter[:-1])
    last, middle, first = c[at + 2], c[at + 1], c[at] * (c[at + 1] != 0)
    mix = lambda x: ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    pair = last + (middle << np.uint64(21))
    first_gram = np.searchsorted(at, start)
    return _Words(start, end, _NUMBERS[np.searchsorted(_STARTS, codes[start], "right") - 1],
                  (mix(pair), mix(pair + (first << np.uint64(42)) + np.uint64(1))), first_gram)


def _parts(text: str) -> Iterator[tuple[int, str]]:
    """The text in parts of about ``CHARS_AT_ONCE``, with their offsets; no word is cut."""
    at = 0
    while at < len(text):
        end = min(at + CHARS_AT_ONCE, len(text))
        while end < len(text) and text[end].isalpha():
            end += 1
        yield at, text[at:end]
        at = end


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and language: counts of the grams and of the words by script, packed."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for text, lang in zip(texts, langs):
            for _, part in _parts(text):
                w = _words(part)
                total = found.setdefault(lang, np.zeros(BUCKETS + len(_NAMES), np.int64))
                for grams in w.grams:
                    np.add.at(total, grams, 1)
                np.add.at(total, BUCKETS + w.script, 1)
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                      pa.array([x.tobytes() for x in found.values()], pa.binary())], names=["lang", "counts"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = SAMPLE_ROWS) -> Model:
    """Learn the scores from up to about ``rows`` labelled texts of each language, chosen by hash.

    A language with fewer texts gives them all, so each one is learned at any
    table size.  Rows without text or language teach nothing, and copies of a
    text count once.  The driver reads the counts one partition at a time.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("texts") < F.lit(rows << 20)) \
        .select("text", "lang").distinct()
    counts = stored(sample.coalesce(SAMPLE_TASKS).mapInArrow(_counts, "lang string, counts binary"), "languages")
    total: dict[str, np.ndarray] = {}
    for lang, packed in counts.toLocalIterator():
        total[lang] = total.get(lang, 0) + np.frombuffer(packed, np.int64)
    languages = tuple(sorted(total))
    counts = np.array([total[x] for x in languages], float).reshape(len(languages), BUCKETS + len(_NAMES)).T
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    logs = np.log(grams / np.maximum(grams.sum(axis=0), 1))
    scores = (logs - logs.max(axis=1, keepdims=True)) if languages else logs
    uses = scripts > 0.001 * scripts.sum(axis=0)
    return Model(languages, np.maximum(scores, -8).astype(np.float32), uses)


def _forward(scores: np.ndarray, first: np.ndarray, count: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best score of each label at the end of every piece, and for each word the label before it.

    Piece ``i`` has ``count[i]`` words from ``first[i]``, longest pieces first,
    and comes after labels with the scores ``start[i]``.
    """
    came, best = np.zeros(scores.shape, np.int16), start.astype(np.float32)
    stay = np.arange(scores.shape[1])[None, :]
    for t in range(int(count.max(initial=0))):
        n = int(np.searchsorted(-count, -t, "left"))  # pieces longer than t
        at, value = first[:n] + t, best[:n]
        top = value.argmax(axis=1)[:, None]
        other = np.take_along_axis(value, top, 1) - SWITCH
        switch = other > value
        came[at] = np.where(switch, top, stay)
        best[:n] = np.where(switch, other, value) + scores[at]
    return best, came


def _chained(reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels before and at the end of each piece of one text; ``reach[piece, before, end]`` are best scores."""
    value, came = np.zeros(reach.shape[1]), []
    for scores in reach:
        total = value[:, None] + scores
        came.append(total.argmax(axis=0))
        value = total.max(axis=0)
    labels = [int(value.argmax())]
    for before in reversed(came):
        labels.append(int(before[labels[-1]]))
    return np.array(labels[:0:-1]), np.array(labels[-2::-1])


def viterbi(scores: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Best label of every word; text ``i`` has ``sizes[i]`` words (one at least) from ``begins[i]``."""
    k, pieces = scores.shape[1], -(-sizes // WORDS_PER_PIECE)
    ends = np.cumsum(pieces)
    number = np.arange(pieces.sum()) - np.repeat(ends - pieces, pieces)
    first = np.repeat(begins, pieces) + number * WORDS_PER_PIECE
    count = np.minimum(WORDS_PER_PIECE, np.repeat(begins + sizes, pieces) - first)
    order = np.argsort(-count, kind="stable")
    only = np.where(np.eye(k, dtype=bool), 0, -np.inf)
    start, last = np.zeros((len(first), k)), np.full(len(first), -1)
    long = order[np.repeat(pieces > 1, pieces)[order]]
    if len(long):
        reach = np.zeros((len(first), k, k))
        reach[long] = _forward(scores, np.repeat(first[long], k), np.repeat(count[long], k),
                               np.tile(only, (len(long), 1)))[0].reshape(-1, k, k)
        for text in np.flatnonzero(pieces > 1):
            of = slice(ends[text] - pieces[text], ends[text])
            before, last[of] = _chained(reach[of])
            start[of] = only[before]
    first, count, last = first[order], count[order], last[order]
    best, came = _forward(scores, first, count, start[order])
    now, label = np.where(last >= 0, last, best.argmax(axis=1)), np.zeros(len(scores), np.int16)
    for t in reversed(range(int(count.max(initial=0)))):
        n = int(np.searchsorted(-count, -t, "left"))
        at = first[:n] + t
        label[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return label


def _word_scores(w: _Words, model: Model) -> np.ndarray:
    """Score of every word for each language."""
    total = np.zeros((len(w.start), len(model.languages)), np.float32)
    if not len(w.start):
        return total
    for k in range(len(model.languages)):
        column = np.ascontiguousarray(model.scores[:, k])
        for grams in w.grams:
            total[:, k] += np.add.reduceat(column[grams], w.first_gram)
    uses = model.uses[w.script]
    return total - 100 * (~uses & uses.any(axis=1, keepdims=True)).astype(np.float32)


def _spans(texts: list[str], model: Model) -> tuple[np.ndarray, ...]:
    """Text number, start, end, language and number of letters of each span."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = []
    for at, part in _parts("\n".join(texts)):
        w = _words(part)
        found.append((w.start + at, w.end + at, _word_scores(w, model)))
    start, end, scores = (np.concatenate(x) for x in zip(*found))
    of = np.searchsorted(starts, start, "right") - 1
    begins = np.flatnonzero(np.diff(of, prepend=-1))
    label = viterbi(scores, begins, np.diff(np.append(begins, len(of))))
    new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
    letters = np.add.reduceat(end - start, new) if len(new) else new
    last = np.append(new[1:], len(of)) - 1 if len(new) else new
    return of[new], start[new] - starts[of[new]], end[last] - starts[of[new]], label[new], letters


def _groups(texts: list[str | None]) -> Iterator[list[int]]:
    """Numbers of whole texts, in groups of at most ``CHARS_AT_ONCE`` characters or one longer text."""
    group, size = [], 0
    for i, text in enumerate(texts):
        if group and size + len(text or "") > CHARS_AT_ONCE:
            yield group
            group, size = [], 0
        if text:
            group.append(i)
            size += len(text)
    if group:
        yield group


def _identify(model: Model):
    def run(batches):
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            n, k, texts = batch.num_rows, len(model.languages), batch.column(1).to_pylist()
            letters, found = np.zeros((n, k + 1)), []
            for group in _groups(texts) if k else ():
                of, start, end, label, count = _spans([texts[i] for i in group], model)
                number = np.array(group, np.int64)[of]
                np.add.at(letters, (number, label), count)
                found.append((number, start, end, label))
            number, start, end, label = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            total = letters.sum(axis=1)
            best = np.where(total > 0, letters.argmax(axis=1), k)
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end), names.take(pa.array(label))],
                                               names=["start", "end", "lang"])
            edges = np.searchsorted(number, np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(best)), pa.array(letters.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(edges), spans)], names=["doc_id", "lang_pred", "score", "spans"])
    return run


def identified(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs``.

    ``spans`` holds start, end (in characters) and language of each stretch;
    ``lang_pred`` is the language with most letters and ``score`` its share of
    the letters.  A text that is null or has no letter is ``und`` with score 0,
    as is every text if the model knows no language.  Texts of any length are
    labelled as a whole.  Repeated rows stay; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_identify(model), f"doc_id {kind}, lang_pred string, score double, spans {SPANS}")
