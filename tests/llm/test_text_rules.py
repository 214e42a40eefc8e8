"""Quality counts, license phrases and URL rules against plain Python."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from logmill.llm import licenses, quality, url_filter
from tests.conftest import data_dir
from tests.llm import brute

rng = random.Random(5)
# Made-up texts: short vocabularies make repeated windows, lines and license words likely.
WORDS = ["a", "b", "#c", "MIT", "license", "Apache", "cc", "by", "gnu", "general", "public", "é", "x|y", "Licence!!"]
TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h", "mit-license\nMIT License", "x" * 50_000, "a b " * 9_000,
         "line\nline\n\n \nline ", "GNU  General Public\x00License 2", "\u212a cc\u00a0by cc by"]
TEXTS += ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t", "-"]) for _ in range(rng.randrange(300)))
          for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "made up") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (4, TEXTS[4], "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string")


def test_quality_counts_equal_plain_counts(spark, docs):
    got = quality.measured(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        want = brute.quality_counts(TEXTS[r["doc_id"]] if r["doc_id"] is not None else "no id")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, r["doc_id"]


def test_quality_keeps_clean_text_and_rejects_what_labels_call_junk(spark):
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(3000)]
    junk = [" ".join(f"w{rng.randrange(10**6)}!!" for _ in range(80)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 3000), 0) for i in range(3300)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(docs, labels).collect()}
    assert sum(kept[i] for i in range(3000)) == 3000
    assert not any(kept[i] for i in range(3000, 3300))
    # Without labels only the fixed rules apply.
    assert all(r["kept"] for r in quality.judged(docs, labels.limit(0)).collect())


def test_quality_thresholds_bound_what_all_measures_reject_together(spark):
    # Made-up measures: each one alone is too high for 1.5 % of the good documents, always for other ones.
    rows = []
    for i in range(40_000):
        good = i % 4 > 0
        odd = rng.randrange(1000) // 15 if good else rng.randrange(len(quality.MEASURES))
        rows.append((i, 50, 0, int(good), *[0.9 if odd == m else 0.0 for m in range(len(quality.MEASURES))]))
    table = spark.createDataFrame(rows, ["doc_id", "n_words", "n_repeat_words", "quality", *quality.MEASURES])
    found = quality.thresholds(table.drop("quality"), table.select("doc_id", "quality"))
    used = {quality.MEASURES.index(measure) for _, measure in found}
    lost = [r for r in rows if r[3] and any(r[4 + m] for m in used)]
    assert len(used) == 1
    assert len(lost) <= quality.RISK * sum(r[3] for r in rows)


def test_quality_of_an_empty_table(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.judged(docs.limit(0), labels).count() == 0


def test_binomial_tail():
    assert quality.binomial_at_most(15_000_000, 1_000_000_000, 0.02) < 1e-300
    assert quality.binomial_at_most(0, 10, 0.5) == pytest.approx(0.5 ** 10)
    assert quality.binomial_at_most(10, 10, 0.3) == pytest.approx(1)
    assert quality.binomial_at_most(2, 4, 0.5) == pytest.approx(11 / 16)


def test_license_phrases_equal_plain_search(spark, docs):
    for r in licenses.scanned(docs).collect():
        want = brute.phrase_counts(TEXTS[r["doc_id"]] if r["doc_id"] is not None else "no id", dict(licenses.PHRASES))
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == want, r["doc_id"]
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_license_votes_compare_words_where_hashes_collide(spark, docs, monkeypatch):
    notices = spark.createDataFrame([(100 + i, f"before {text} after") for i, (_, text) in enumerate(licenses.NOTICES)],
                                    "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(notices)
    want = sorted(map(str, licenses.scanned(rows).collect()))
    hashes = licenses.run_hashes
    monkeypatch.setattr(licenses, "run_hashes", lambda ws, n: F.transform(hashes(ws, n), lambda h: F.pmod(h, F.lit(8))))
    assert sorted(map(str, licenses.scanned(rows).collect())) == want


def test_license_scan_of_no_documents_is_empty(spark):
    assert licenses.scanned(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_license_notice_with_changed_words_is_found(spark):
    notice = dict((label, text) for label, text in licenses.NOTICES)["bsd"].split()
    notice[7:8] = ["inserted", "words", "here"]
    rows = [(1, "some text before it " + " ".join(notice) + " and after"), (2, "redistribution and use in source"), (3, None)]
    got = {r["doc_id"]: r for r in licenses.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["labels"] == "bsd" and got[1]["base_labels"] == "" and 0.5 <= got[1]["score"] < 1
    assert got[2]["labels"] == "" and got[3]["n_words"] == 0 and got[3]["score"] == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("https://example.com/de/a#b", "example.com", "/de/a", "example.com/de/", "block"),
    ("x://shop.org/fr/?q://z", "shop.org", "/fr/", "org/fr/", "allow"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("http://weather.test", "weather.test", "", None, "allow"),
    ("http://www.casino-bets.test/en/5", "www.casino-bets.test", "/en/5", None, "block")])
def test_urls(spark, model, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, host string")
    r, = url_filter.judged(pages, model).collect()
    assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_long_repeated_and_missing_urls(spark, model):
    long = "http://weather.test/" + "".join(rng.choice("abcdefgh/\u00e9\U0001f600") for _ in range(300_000))
    pages = spark.createDataFrame([(1, long), (2, "http://weather.test/a"), (2, "http://weather.test/a")], "page_id long, url string")
    got = url_filter.judged(pages, model).collect()
    assert sorted((r["page_id"], len(r["path"])) for r in got) == [(1, 300_001), (2, 2), (2, 2)]
    assert url_filter.judged(pages.limit(0), model).count() == 0


def test_url_grams_are_the_substrings(spark):
    host, path = "a.b\U0001f600c", ""
    want = {mark + f"^{part}$"[i:i + n] for mark, part in (("h", host), ("p", path)) for n in url_filter.GRAMS
            for i in range(max(1, len(part) + 3 - n))}
    row = spark.createDataFrame([(host, path)], "host string, path string")
    grams, = row.select(url_filter.grams(row["host"], row["path"])).first()
    assert sorted(grams) == sorted(want)


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(url_filter.labelled_urls(spark))


def test_urls_of_hosts_left_out_of_training(spark):
    left_out = {host: label for label, hosts in (("block", url_filter.UNWANTED_HOSTS), ("allow", url_filter.WANTED_HOSTS))
                for host in hosts[::4]}
    known = [tuple(h for h in hosts if h not in left_out) for hosts in (url_filter.UNWANTED_HOSTS, url_filter.WANTED_HOSTS)]
    pages = spark.createDataFrame([(h, f"http://{h}/about/7") for h in left_out], "page_id string, url string")
    got = url_filter.judged(pages, url_filter.train(url_filter.labelled_urls(spark, *known))).collect()
    right = [r["page_id"] for r in got if r["verdict"] == left_out[r["page_id"]]]
    assert len(right) >= 0.6 * len(left_out)
    assert sum(left_out[h] == "allow" for h in right) >= 0.9 * sum(v == "allow" for v in left_out.values())


def test_labelled_hosts_are_not_those_of_the_pages(spark):
    urls = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet")).select("url").dropna().distinct().collect()
    names = {part for r in urls for part in r["url"].lower().partition("://")[2].partition("/")[0].split(".")}
    assert not names & {host.split(".")[0] for host in (*url_filter.UNWANTED_HOSTS, *url_filter.WANTED_HOSTS)}
