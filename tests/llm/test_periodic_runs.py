"""Periodic runs against a search of every stretch."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by its definition: try each period at each place."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def runs(*texts: list[int]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, examined together."""
    words = np.array([w for t in texts for w in t], np.int64)
    found = periodic_runs.runs(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    edges = np.cumsum([0, *(len(t) for t in texts)])
    return [[(int(a - lo), int(b), int(c)) for a, b, c in found if lo <= a < hi] for lo, hi in zip(edges, edges[1:])]


PARTS = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 8)), max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, min_size=1, max_size=3))
def test_runs_equal_a_search_of_every_stretch(built):
    texts = [[w for phrase, times in parts for w in phrase * times] for parts in built]
    assert runs(*texts) == [all_runs(t) for t in texts]


def test_long_repetitions_take_no_quadratic_time():
    assert runs([7] * 100_000, [1, 2, 3] * 30_000) == [[(0, 100_000, 1)], [(0, 90_000, 3)]]
    line = [1, 2, 3, 4, 5, 6, 7]
    assert runs([w for i in range(5_000) for w in (*line, 100 + i)]) == [[]]


def test_texts_keep_one_period_of_each_run(spark):
    texts = [None, "", " \t\n", "one two three", "no no no no no no", "a b x\ty x\ny x y x y x y end", "go on " * 4,
             "ha " * 300_000, "hm hm hm hm hm"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no " * 6, None), (None, "no " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.collapsed(docs.withColumn("collapsed", docs.text), keep_columns=()).collect()
    by_id = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in got}
    assert len(got) == len(rows)
    assert by_id == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one two three"), 4: ([(0, 6, 1)], "no"),
                     5: ([(1, 10, 2)], "a b x y end"), 6: ([(0, 8, 2)], "go on"), 7: ([(0, 300_000, 1)], "ha"),
                     8: ([], "hm hm hm hm hm"), None: ([(0, 6, 1)], "no")}


def test_no_rows(spark):
    assert periodic_runs.collapsed(spark.createDataFrame([], "doc_id long, text string")).collect() == []
