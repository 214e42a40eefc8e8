"""Page ranks against a dense matrix, on made-up clicks and on the access lines."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from logmill.operators import access, click_graph
from logmill.plans import table_jobs
from tests.conftest import data_dir


def plain_ranks(clicks: list[tuple[str, str]], follow: float = 0.85) -> dict[str, tuple[int, float]]:
    pages = sorted({page for click in clicks for page in click})
    at, n = {page: i for i, page in enumerate(pages)}, len(pages)
    led = np.zeros((n, n))
    for (origin, target), count in Counter(clicks).items():
        led[at[target], at[origin]] = count
    out = led.sum(axis=0)
    moves = np.where(out > 0, follow * led / np.where(out > 0, out, 1) + (1 - follow) / n, 1 / n)
    ranks = np.linalg.solve(np.vstack([(moves - np.eye(n))[:-1], np.ones(n)]), np.append(np.zeros(n - 1), 1.0))
    return {page: (int(led[at[page]].sum()), ranks[at[page]]) for page in pages}


def check(ranked, clicks):
    got, want = {r["url"]: r for r in ranked.collect()}, plain_ranks(clicks)
    assert set(got) == set(want)
    for url, (clicks_in, rank) in want.items():
        assert got[url]["clicks_in"] == clicks_in and got[url]["rank"] == pytest.approx(rank, rel=1e-4)
    assert sum(r["rank"] for r in got.values()) == pytest.approx(1)


# Made-up clicks: repeats, a page that leads to itself, closed circles, a chain with a dead end.
CASES = [
    [("a", "b")],
    [("a", "a")],
    [("a", "b"), ("a", "b"), ("a", "c"), ("c", "c"), ("b", "a"), ("x", "y"), ("y", "x"), ("d", "x")],
    [(f"p{i}", f"p{i + 1}") for i in range(30)] + [("p3", "q"), ("q", "q"), ("A", "a"), ("A ", "a")],
]


@pytest.mark.parametrize("clicks", CASES)
def test_ranks_equal_the_dense_solution(spark, tmp_path, clicks):
    rows = spark.createDataFrame(clicks, "origin string, target string")
    check(click_graph.click_rank(rows, str(tmp_path)), clicks)


def test_no_clicks_rank_no_pages(spark, tmp_path):
    rows = spark.createDataFrame([], "origin string, target string")
    assert click_graph.click_rank(rows, str(tmp_path)).collect() == []


def test_access_lines_are_ranked_by_their_referers(spark):
    folder = data_dir("sf0.001")
    lines = access.access_from_lines(spark.read.parquet(f"{folder}/access_lines.parquet")).collect()
    clicks = [(r["referer"], "http://example.com" + r["request"].split(" ")[1]) for r in lines
              if r["referer"] and len(r["request"].split(" ")) > 1]
    check(table_jobs.click_rank(spark, folder), clicks)
