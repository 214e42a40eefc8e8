"""Top-k search, token round trips, mixing, languages and toxicity."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from logmill.llm import bpe, languages, mixing, topk, toxicity
from logmill.llm.jobs import ranks_path


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8)], "clash") for i in range(300)]
    rows += [(300 + i, rows[0][1], "tie") for i in range(40)]
    rows += [(400, None, ""), (401, [float("nan")] * 8, ""), (402, [None] * 8, ""), (403, [1.0], ""), (None, rows[1][1], ""), (404, [2.0], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    asked = vectors.where("vec_id % 50 = 0 or vec_id = 403")
    got = defaultdict(list)
    for r in topk.exact_top_k(vectors, asked, 10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows
             if i is not None and v and None not in v and np.isfinite(v).all()}
    for q in [i for i in whole if i % 50 == 0 or i == 403]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:10]
        assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert 400 not in got and topk.exact_top_k(vectors, vectors.limit(0), 10).count() == 0


def test_top_k_counts_scores_above_a_split_bin_once(spark):
    scores = [1000] * 5 + [990] * 100 + [0]
    vectors = spark.createDataFrame([(i, [s / 1024]) for i, s in enumerate(scores)], "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(-1, [1 / 1024])], "vec_id long, embedding array<double>")
    got = topk.exact_top_k(vectors, asked, 10).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, scores[i]) for i in range(10)]


def test_tokens_equal_the_librarys_and_decode_to_the_text(spark):
    rng = random.Random(1)
    texts = [None, "", "it's <|endoftext|> 12 34", "  \n\n  x", "日本語 ümläut 🙂", "a" * 250_000, " " * 250_000, "\x1c \x85 y" * 40_000]
    texts += ["".join(rng.choice("ab 1!\n\tü’'s") for _ in range(220_000)) for _ in range(3)]
    ranks = bpe.read_ranks(ranks_path())
    encoding = bpe._encoding(ranks)
    assert isinstance(encoding, tiktoken.Encoding)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, tokens string")
    for r in bpe.tokenized(docs, ranks_path()).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["tokens"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode() and r["n_tokens"] == len(r["tokens"]) // 4


def test_each_text_is_encoded_once(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    plan = bpe.tokenized(docs, ranks_path())._jdf.queryExecution().executedPlan().toString()
    calls = next(line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert calls.count("run(") == 1, calls


def test_results_leave_a_worker_before_its_batch_is_done():
    texts = pa.array([None, "", *(f"text {i}" for i in range(2 * bpe.TEXTS_AT_ONCE))])
    parts = list(bpe._round_trips(bpe.read_ranks(ranks_path()))([texts]))
    assert [len(x) for x in parts] == [bpe.TEXTS_AT_ONCE, bpe.TEXTS_AT_ONCE, 2]
    assert [r["decoded"].decode() for part in parts for r in part.to_pylist()] == [t or "" for t in texts.to_pylist()]


def test_mix_meets_targets_and_keeps_limits(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_CHUNK", 64)  # several levels of chunks
    rng = random.Random(2)
    # Made-up sources of unequal size; the third can't fill its share.
    rows = [(f"s{rng.choice('aaaaaabbbc')}", "w " * rng.randrange(200)) for _ in range(3000)] + [(None, "one two"), (None, None), ("sb", "")]
    docs = spark.createDataFrame([(i, t, s, 0.5) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, chance double")
    mix = mixing.mixed(docs).collect()
    assert len(mix) == len(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert r["size"] == len((rows[r["doc_id"]][1] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source in size:
        assert abs(taken[source] - target[source]) <= 400 and target[source] <= 3 * size[source] + 1e-6
    free = [s for s in size if target[s] < 3 * size[s] - 1e-6]
    weight = dict(zip(["sa", "sb", "sc", None], [5, 2, 1, 5]))
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert {(r["doc_id"], r["taken"]) for r in mixing.mixed(docs.repartition(7)).collect()} == {(r["doc_id"], r["taken"]) for r in mix}


def test_flight_keeps_words_and_documents():
    random_ = np.random.default_rng(3)
    chance, size = random_.random(500), random_.integers(1, 999, 500).astype(float)
    after = mixing.flight(chance.copy(), size, np.random.default_rng(1))
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert after.sum() == pytest.approx(chance.sum()) and after @ size == pytest.approx(chance @ size)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_and_mixed_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null and lang is not null")
    model = languages.train(docs.where("doc_id % 4 != 0"))
    rows = languages.identified(docs.where("doc_id % 4 = 0"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    texts = {r["lang"]: r["text"][:2000] for r in docs.where("length(text) > 3000").select("lang", "text").collect()}
    mixed = texts["de"] + " " + texts["fr"]
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (4, ""), (5, "Ω"), (5, "Ω")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.identified(odd, model).collect()}
    longest = sorted(got[1]["spans"], key=lambda s: s["start"] - s["end"])[:2]
    assert [s["lang"] for s in sorted(longest, key=lambda s: s["start"])] == ["de", "fr"]
    assert [got[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3 and got[5]["lang_pred"] in model.languages


def test_labels_of_long_texts_equal_one_plain_pass(monkeypatch):
    monkeypatch.setattr(languages, "WORDS_PER_PIECE", 7)
    rng = np.random.default_rng(6)
    sizes = np.array([1, 7, 8, 300, 3, 50])
    begins = np.cumsum(sizes) - sizes
    scores = np.repeat(rng.normal(size=(sizes.sum() // 3 + 1, 3)) * 12, 3, axis=0)[:sizes.sum()] + rng.normal(size=(sizes.sum(), 3))
    got = languages.viterbi(scores.astype(np.float32), begins, sizes)
    for begin, size in zip(begins, sizes):
        best, paths = scores[begin].copy(), [[label] for label in range(3)]
        for row in scores[begin + 1:begin + size]:
            before = [max(range(3), key=lambda b: best[b] - languages.SWITCH * (b != label)) for label in range(3)]
            paths = [paths[b] + [label] for label, b in enumerate(before)]
            best = np.array([best[b] - languages.SWITCH * (b != label) for label, b in enumerate(before)]) + row
        assert got[begin:begin + size].tolist() == paths[int(best.argmax())]


def test_spans_of_texts_longer_than_one_part(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) > 3000 and lang in ('de', 'fr')")
    model = languages.train(docs)
    texts = [r["text"] for r in docs.select("text").collect()]
    whole = languages._spans(texts, model)
    monkeypatch.setattr(languages, "CHARS_AT_ONCE", 500)
    assert all((a == b).all() for a, b in zip(whole, languages._spans(texts, model)))


def test_rare_languages_are_learned_from_a_sample(spark):
    rows = [(f"common words number {i}", "en") for i in range(3000)] + [("harvinaisia sanoja", "fi"), ("gleiche Worte", "de")] + [("gleiche Worte", "de")] * 50
    assert languages.train(spark.createDataFrame(rows, "text string, lang string"), rows=20).languages == ("de", "en", "fi")


def test_toxicity_of_held_out_texts_and_of_clauses(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    model = toxicity.train(docs.where("doc_id % 4 != 0"))
    rows = toxicity.scored(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(clean) < 0.05
    assert np.mean([r["score"] for r in rows if r["toxic"] == 1]) > 5 * np.mean([r["score"] for r in rows if r["toxic"] == 0])
    # Made-up sentences for each kind of match.
    kinds = {"you are an idiot": "insult_at_target", "what idiots": "lone_insult", "trash like you": "insult_at_target", "i will kill you": "threat_at_target",
             "he said the clown came": "damped", "not stupid": "damped"}
    for text, kind in kinds.items():
        assert toxicity.matches(text)[kind] == 1 and sum(toxicity.matches(text).values()) == 1, text
    for text in ("kill the process. you can", "take out the garbage", "feed the pigs", "", None):
        assert not any(toxicity.matches(text).values()), text
    # Without labels a single insult is no reason to call a text toxic; one at a target is.
    plain = toxicity.train(docs.limit(0))
    odd = spark.createDataFrame([(1, "what idiots"), (2, "you idiot"), (3, None), (3, None), (4, "fine words. " * 200_000 + "you idiot")],
                                "doc_id long, text string")
    assert sorted((r["doc_id"], r["predicted"]) for r in toxicity.scored(odd, plain).collect()) == [(1, 0), (2, 1), (3, 0), (3, 0), (4, 1)]
    assert toxicity.scored(odd.limit(0), plain).count() == 0


def test_composed_automaton_writes_what_its_parts_write_in_turn():
    rng = random.Random(8)
    parts = (toxicity.after_cue("negation"), toxicity.after_cue("report"), toxicity.directed_insults(),
             toxicity.paired("threat", "threat_at_target"), toxicity.paired("slight", "insult_at_target"))
    for _ in range(300):
        clause = rng.choices((*toxicity.CLASSES, toxicity.OTHER), k=rng.randrange(15))
        want = clause
        for part in parts:
            state, read, want = part.start, want, []
            for symbol in read:
                state, written = part.step(state, symbol)
                want.append(written)
        state, got = 0, []
        for symbol in clause:
            state, written = toxicity.grammar()[state][symbol]
            got.append(written)
        assert got == want


def test_insults_are_learned_beside_many_copies_of_a_long_text(spark):
    # Made-up labelled texts: copies of one long toxic text, and an invented insult in fewer texts.
    copied = " ".join(f"copied{chr(97 + i // 676)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" for i in range(1500))
    names = "anna bert carl dora emil fritz gerd hans ida jan".split()
    rows = [(1, copied)] * 40 + [(1, f"{names[i % 10]} zorblax") for i in range(20)] + [(0, f"{name} sings") for name in names * 30]
    assert toxicity.learned_insults(spark.createDataFrame(rows, "label long, text string")) == ("zorblax",)
