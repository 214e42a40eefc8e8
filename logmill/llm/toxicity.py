"""Toxicity scores from a weighted finite-state grammar of clauses.

Words map to a few classes (insult, slight, threat, target, negation, report).
Small transducers read the classes of a clause one after another: two mark what
follows a negation or reported speech, one tells insults at a target from
others, and two pair threats and slights with a target.  They are composed into
one automaton, whose arcs write what kind of match a word completes.  Labelled
texts add insults of their own languages to the listed ones and give each kind
of match its weight.

Slights are words with an everyday meaning: without a target they match nothing,
unless the labelled texts show them to be insults by themselves.  Only clauses
that hold an insult, a slight or a threat are read word by word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.storage import stored

SAMPLE_ROWS = 20_000
TOXIC_FROM = 0.3

# Words of each class, in lower case.
CLASSES = {
    "insult": "idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting dumb dumbass imbecile "
              "bastard bastards bitch asshole retard retarded idiota idiotas estúpido estúpida imbécil imbécile stupide "
              "connard salaud dumm dummkopf trottel abschaum arschloch".split(),
    "slight": "clown clowns trash garbage fool fools filth vermin pig pigs basura ordure".split(),
    "threat": "kill murder shoot stab strangle hang beat hurt destroy crush burn smash matar matamos tuer töten umbringen".split(),
    "target": "you your yours u ur he she him her they them their these those tú te ustedes vous toi tu du dich ihr euch".split(),
    "negation": "not no never isn't aren't don't won't didn't without nicht kein keine nunca jamais pas".split(),
    "report": "said says called wrote reported claimed quoted quote according allegedly sagte dijo".split()}
OTHER = "other"
HARMFUL = ("insult", "slight", "threat")
# A word of labelled texts becomes an insult if toxic texts use it after at least
# so many different words, and if at least this share of its texts is toxic.
MIN_SURROUNDINGS, MIN_TOXIC_SHARE = 5, 0.9
# Its toxic texts must also be this unlikely (as a natural logarithm) to come by chance.
MIN_EVIDENCE = 15.0
REACH = 4  # words over which a target, negation or report still counts

# What a match is, and the weight that it has before anything is learned.
KINDS = {"insult_at_target": 4.0, "lone_insult": 1.5, "threat_at_target": 4.0, "damped": 1.5}
BASE = -3.0

NOT_LETTERS = r"[^\p{L}']+"
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
_CLAUSE_END = re.compile(r"[.!?;\n]")


@dataclass(frozen=True)
class Model:
    """Weights (the base first, then one per kind of match) and learned insults."""
    weights: tuple[float, ...]
    insults: tuple[str, ...] = ()


@lru_cache(maxsize=4)
def _lexicon(insults: tuple[str, ...]) -> tuple[dict[str, str], frozenset[str]]:
    """Class of each word, and the words that make a text worth reading."""
    known = {word: name for name, words in CLASSES.items() for word in words}
    known |= {word: "insult" for word in insults if known.get(word, "slight") == "slight"}
    return known, frozenset(word for word, name in known.items() if name in HARMFUL)


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol in a state and gives the next state and the symbol to write."""
    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str]]


def after_cue(cue: str) -> Transducer:
    """Marks insults, slights and threats as weak for ``REACH`` words after a word of class ``cue``."""
    def step(left: int, symbol: str) -> tuple[int, str]:
        return REACH if symbol == cue else max(0, left - 1), f"weak {symbol}" if left and symbol in HARMFUL else symbol
    return Transducer(0, step)


def directed_insults() -> Transducer:
    """Writes the kind of match for each insult, by whether a target came before it."""
    def step(left: int, symbol: str) -> tuple[int, str]:
        written = {"insult": "insult_at_target" if left else "lone_insult", "weak insult": "damped"}.get(symbol, symbol)
        return REACH if symbol == "target" else max(0, left - 1), written
    return Transducer(0, step)


def paired(name: str, kind: str) -> Transducer:
    """Writes ``kind`` where a word of class ``name`` and a target meet within ``REACH`` words, in either order."""
    def step(state: tuple[int, int, str], symbol: str) -> tuple[tuple[int, int, str], str]:
        target, waiting, match = state
        is_target = symbol in ("target", "threat_at_target")
        after = REACH if is_target else max(0, target - 1)
        if symbol in (name, f"weak {name}"):
            match = kind if symbol == name else "damped"
            return ((after, 0, ""), match) if target else ((after, REACH, match), OTHER)
        if is_target and waiting:
            return (after, 0, ""), match
        return (after, waiting - 1, match) if waiting > 1 else (after, 0, ""), symbol
    return Transducer((0, 0, ""), step)


def composed(parts: tuple[Transducer, ...], symbols: tuple[str, ...]) -> list[dict[str, tuple[int, str]]]:
    """One automaton that writes what ``parts`` do when each reads what the one before it wrote.

    Item ``s`` holds the arcs of state ``s``: the next state and the written
    symbol for each symbol read.  State 0 begins.
    """
    states = [tuple(part.start for part in parts)]
    numbers, arcs = {states[0]: 0}, []
    for state in states:  # grows as new states are reached
        arcs.append({})
        for symbol in symbols:
            written, after = symbol, []
            for part, at in zip(parts, state):
                new, written = part.step(at, written)
                after.append(new)
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(states)
                states.append(tuple(after))
            arcs[-1][symbol] = numbers[tuple(after)], written
    return arcs


@lru_cache(maxsize=1)
def grammar() -> list[dict[str, tuple[int, str]]]:
    """The automaton of all clause transducers."""
    parts = (after_cue("negation"), after_cue("report"), directed_insults(),
             paired("threat", "threat_at_target"), paired("slight", "insult_at_target"))
    return composed(parts, (*CLASSES, OTHER))


def matches(text: str | None, insults: tuple[str, ...] = ()) -> dict[str, int]:
    """How many matches of each kind the clauses of a text hold."""
    known, hits = _lexicon(insults)
    found, lower = dict.fromkeys(KINDS, 0), (text or "").lower()
    if hits.isdisjoint(_WORD.findall(lower)):
        return found
    arcs = grammar()
    for clause in _CLAUSE_END.split(lower):
        words = _WORD.findall(clause)
        if hits.isdisjoint(words):
            continue
        state = 0
        for word in words:
            state, written = arcs[state][known.get(word, OTHER)]
            if written in found:
                found[written] += 1
    return found


def features(found: dict[str, int]) -> list[float]:
    """One number per kind; more matches add less and less."""
    return [min(1.0 + 0.25 * (n - 1), 2.0) if n else 0.0 for n in found.values()]


def _fit(x: np.ndarray, y: np.ndarray, times: np.ndarray, prior: np.ndarray, trust: float = 2.0) -> np.ndarray:
    """Logistic regression by Newton's method, held to ``prior`` where labels say little.

    Row ``i`` counts ``times[i]`` times.
    """
    x = np.hstack([np.ones((len(x), 1)), x])
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (y - p)) - trust * (weights - prior)
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + trust * np.eye(len(prior)), slope)
        weights += np.clip(step, -2, 2)
    return weights


def _found(batches: Iterator[pa.RecordBatch], insults: tuple[str, ...], out) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.array([features(matches(t, insults)) for t in batch.column(1).to_pylist()], float).reshape(-1, len(KINDS))
        yield out(batch.column(0), x)


def learned_insults(sample: DataFrame) -> tuple[str, ...]:
    """All words that stand for toxic texts in ``(label, text)``; the sample bounds their number.

    Copies of a text repeat its words in the same surroundings, so a word
    must follow several different words to count.
    """
    words = F.array_remove(F.split(F.lower("text"), NOT_LETTERS), "")
    usual = sample.agg(F.avg("label")).first()[0] or 1.0
    seen = sample.select("label", F.explode(F.array_distinct(words)).alias("word")).groupBy("word") \
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")) \
        .where((F.col("toxic") >= MIN_SURROUNDINGS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n"))
               & (F.col("toxic") * -math.log(usual) >= MIN_EVIDENCE))
    pairs = sample.where("label = 1").select(words.alias("w")) \
        .select(F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
    varied = pairs.select("p.word", "p.before").groupBy("word") \
        .agg(F.count_distinct("before").alias("n")).where(F.col("n") >= MIN_SURROUNDINGS)
    found = seen.join(varied, "word", "left_semi")
    return tuple(sorted(r["word"] for r in found.collect()))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> Model:
    """Learn insults and weights from a sample of about ``rows`` labelled texts, chosen by hash.

    Rows without a text or a label of 0 or 1 teach nothing; without any, the
    weights stay as given in ``KINDS``.
    """
    known = labelled.select(F.col(label_col).cast("long").alias("label"), F.col(text_col).alias("text")) \
        .where("label in (0, 1) and text is not null")
    share = min(1.0, rows / max(1, known.count()))
    sample = stored(known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))), "toxicity")
    insults = learned_insults(sample)
    rows_of = lambda label, x: pa.RecordBatch.from_arrays([label, *map(pa.array, x.T)], names=["label", *KINDS])
    schema = "label long, " + ", ".join(f"{k} double" for k in KINDS)
    # Equal rows are counted, so what reaches the driver doesn't grow with the sample.
    table = sample.mapInArrow(lambda b: _found(b, insults, rows_of), schema).groupBy("label", *KINDS).count().collect()
    prior = np.array([BASE, *KINDS.values()])
    if not table:
        return Model(tuple(prior))
    data = np.array(table, float)
    weights = np.maximum(_fit(data[:, 1:-1], data[:, 0], data[:, -1], prior), [-20, *[0.0] * len(KINDS)])
    return Model(tuple(weights), insults)


def scored(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``.

    ``score`` (0 to 1) is the chance that the text is toxic, ``predicted`` 1
    from ``TOXIC_FROM`` on.  Null and empty texts get the score of a text
    without matches.  Repeated rows stay; other columns are ignored.
    """
    weights = np.array(model.weights)

    def rows_of(ids, x):
        score = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))
        return pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))],
                                          names=["doc_id", "score", "predicted"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(lambda b: _found(b, model.insults, rows_of), f"doc_id {kind}, score double, predicted int")
