"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logmill.llm import near_dups
from logmill.llm.components import components
from tests.llm import brute


def _edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in words]


def made_up_texts(seed: int = 3, hot: int = 60) -> dict[int, str | None]:
    """Invented texts: chains of edits, copies, short texts and a shared passage."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(30)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "a b c d", "x " * 3000, "x " * 20]
    for _ in range(25):
        words = [f"w{rng.randrange(10**5)}" for _ in range(rng.randrange(5, 200))]
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words = _edited(rng, words, rng.choice([0, 0.01, 0.03, 0.06]))
        texts.append(" ".join(words[:20] + passage))
    base = [f"h{i}" for i in range(150)]
    texts += [" ".join(_edited(rng, base, rng.choice([0.01, 0.03, 0.05]))) for _ in range(hot)]
    return dict(enumerate(texts))


@pytest.mark.parametrize("members", [256, 8])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(near_dups, "NODE_MEMBERS", members)  # 8: large nodes branch and are compared in blocks
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(12, texts[12], "again"), (None, "x y", "-")],
                                 "doc_id long, text string, id string")
    rows = near_dups.grouped(docs, 4).collect()
    want = brute.components(texts, 4)
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r["doc_id"] is not None:
            assert r["component_id"] == want[r["doc_id"]], r
            assert r["n_shingles"] == len(brute.shingles(texts[r["doc_id"]], 4))
            assert r["kept"] == (r["doc_id"] == want[r["doc_id"]])


def test_links_among_documents_that_share_a_passage(spark, monkeypatch):
    """Invented documents of which half is one passage: only some have near copies."""
    monkeypatch.setattr(near_dups, "NODE_MEMBERS", 16)
    rng = random.Random(5)
    passage, texts = [f"p{i}" for i in range(60)], []
    for share in (0, 15, 40, 60):
        for k in range(40):
            own = [f"w{share}-{k}-{i}" for i in range(share)]
            texts.append(" ".join(passage + own))
            if k % 4 == 0:
                texts.append(" ".join(passage + _edited(rng, own, 0.03) + ["end"]))
    texts = dict(enumerate(texts))
    got = near_dups.grouped(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute.components(texts, 4)


def test_common_tokens_are_counted_over_all_members_of_a_node(spark):
    """Members meet again by a token that just less than a quarter of their node has, but not by one that a quarter has."""
    loose, signs, size = [], [], 200
    for node in range(20):
        holders = 50 - node % 2
        for i in range(node * size, (node + 1) * size):
            tokens = np.arange(32, dtype=np.uint32).reshape(8, 4) + 100 * (i + 1)
            if i % size < holders:
                tokens[:, 0] = range(8)
            loose.append((node, i, size))
            signs.append((i, tokens.tobytes()))
    children: dict[int, list[int]] = {}
    for r in near_dups._branched(spark.createDataFrame(loose, "node long, id long, members long"),
                                 spark.createDataFrame(signs, "id long, tokens binary")).collect():
        children.setdefault(r["node"], []).append(r["id"])
    met = sorted((min(ids) // size, len(ids)) for ids in children.values() if len(ids) > 1)
    assert met == [(node, 49) for node in range(1, 20, 2) for _ in range(near_dups.BRANCHES)]


def _shuffled_rows(plan) -> int:
    """Rows that all shuffles of a finished query wrote."""
    written, children = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(_shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_tokens_of_few_members_stay_in_their_block(spark, monkeypatch):
    """To count the common tokens of a node, members move, but not each of their tokens."""
    monkeypatch.setattr(near_dups, "stored", lambda df, job: df)  # one query, so that all of its shuffles are counted
    rows, size = [], 800
    for i in range(2 * size):
        tokens = np.arange(32, dtype=np.uint32) + 100 * (i + 1)
        tokens[:3] = range(3)
        rows.append((i // size, i // 200, size, tokens.tobytes()))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        common = near_dups._common(spark.createDataFrame(rows, "node long, block int, members long, tokens binary"))
        found = {r["node"]: sorted(np.frombuffer(r["common"], np.uint32).tolist()) for r in common.collect()}
        moved = _shuffled_rows(common._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {0: [0, 1, 2], 1: [0, 1, 2]}
    assert 0 < moved < 2 * len(rows)


def test_empty_table(spark):
    assert near_dups.grouped(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_link_equals_all_pairs_for_sets_near_the_threshold():
    rng = np.random.default_rng(1)
    for _ in range(60):
        base = rng.integers(0, 2 ** 60, 100, dtype=np.uint64)
        sets = []
        for _ in range(rng.integers(2, 25)):
            own = base.copy()
            own[rng.random(100) < rng.choice([0.05, 0.1, 0.15])] = rng.integers(0, 2 ** 60, dtype=np.uint64)
            sets.append(np.unique(np.concatenate([own, rng.integers(0, 2 ** 60, rng.integers(0, 12), dtype=np.uint64)])))
        root = near_dups.link(sets)
        label = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    label = [label[j] if x == label[i] else x for x in label]
        same = lambda x: [[x[i] == x[j] for j in range(len(x))] for i in range(len(x))]
        assert same(list(root)) == same(label)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["id"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
