"""Removal of repeated passages against a table of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logmill.llm import suffix_dedup
from logmill.llm.suffix_sort import Suffixes
from tests.llm import brute


def made_up_texts() -> dict[int, str | None]:
    """Invented texts with copies, shared passages, edits and repeats within one text."""
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "Ünder", "x", "log", "日本", "ab"]) + str(rng.randrange(300)) + rng.choice([" ", "\n"])
    text = lambda n: "".join(word() for _ in range(n))
    passage, long = text(60), text(900)
    texts: list[str | None] = [None, "", "short", "a" * 199, "a" * 199, "b" * 201, "c" * 500, "ab" * 150 + "d", "ab" * 150]
    for _ in range(40):
        cut = rng.randrange(len(passage) // 2)
        texts.append(text(rng.randrange(60)) + passage[cut:rng.randrange(len(passage) // 2, len(passage))] + text(rng.randrange(60)))
    for _ in range(12):
        at = rng.randrange(len(long))
        texts.append(long[:at] + "?" * rng.randrange(3) + long[at + 1:])
    texts += [passage + text(5) + passage, long, long, text(100)]
    return dict(enumerate(texts))


@pytest.mark.parametrize("stretches, at_once", [(256, 4_000_000), (4, 500)])
def test_equals_search_of_all_strings(spark, monkeypatch, stretches, at_once):
    monkeypatch.setattr(suffix_dedup, "GROUP_STRETCHES", stretches)  # 4: most runs are spread by string
    monkeypatch.setattr(suffix_dedup, "BYTES_AT_ONCE", at_once)  # 500: texts are cut into parts
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, doc string")
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in suffix_dedup.without_repeats(docs).collect()}
    want = brute.without_repeats(texts, suffix_dedup.SIZE)
    assert {i: x[:2] for i, x in got.items()} == {i: x[:2] for i, x in want.items()}
    assert got == want


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (None, "x")], "doc_id long, text string")
    got = sorted((r["n_bytes"], r["n_removed"]) for r in suffix_dedup.without_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (len(text), len(text)), (len(text), len(text))]
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_suffix_sort_equals_sorting_bytes():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 200):
        data = rng.integers(0, letters, 3000).astype(np.uint8)
        start = rng.integers(0, 2990, 400)
        length = np.minimum(rng.integers(0, 200, 400), 3000 - start)
        group = np.sort(rng.integers(0, 9, 400))
        suffixes = Suffixes(data, start, length, group)
        (order, shared), (plain, plainly) = suffixes.sorted(), suffixes._plain()
        text = lambda i: data[start[i]:start[i] + length[i]].tobytes()
        assert [text(i) for i in order] == [text(i) for i in plain]
        assert list(shared) == list(plainly)
