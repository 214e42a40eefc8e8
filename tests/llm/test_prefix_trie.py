"""The trie of conversation openings against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.llm.prefix_trie import closing, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by its definition, from all openings of all conversations."""
    members: dict[tuple, list[int]] = {}
    for i, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        yield path
        for child in children.get(path, ()):
            yield from below(child)
    out = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(path))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children.get(path, ())),
                 sum(p not in children for p in below(path)), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below(path) if p),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 400), max_size=8))
def test_parentheses_close_where_a_stack_says(depths):
    bits, stack, expected = [1], [0], {}
    for depth in depths:  # go down to this depth, then up again for the next one
        while len(stack) > 1 + depth // 2:
            expected[stack.pop()] = len(bits)
            bits.append(-1)
        while len(stack) < 1 + depth:
            stack.append(len(bits))
            bits.append(1)
    while stack:
        expected[stack.pop()] = len(bits)
        bits.append(-1)
    opened = np.flatnonzero(np.array(bits) == 1)
    assert closing(np.cumsum(bits), opened).tolist() == [expected[i] for i in opened.tolist()]


def test_nodes_equal_a_plain_trie_for_every_shard_size(spark):
    # Turns made up for the test.
    pick = random.Random(3)
    convs = {i: [(pick.choice(["user", "assistant"]), pick.choice(["", "hi", "schön", "x" * 50])) for _ in range(pick.randrange(5))] for i in range(300)}
    convs |= {i: [("user", "hi"), ("assistant", "hello")] for i in range(1000, 1100)}  # one common conversation
    convs |= {i: [("user", "hi")] * 150 + [("user", str(i))] for i in range(2000, 2004)}  # long ones
    rows = [(i, k, role, text or None) for i, turns in convs.items() for k, (role, text) in enumerate(turns)]
    turns, names = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in convs], "conv_id long")
    expected = plain_trie(convs)
    for size in (1, 7, 100, 100_000):
        got = prefix_trie(turns, names, shard_turns=size).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected, size


def test_missing_values_repeated_rows_and_extra_columns(spark):
    rows = [(1, None, None, "a"), (1, 2, "user", None), (1, 2, "user", None), (2, 0, "", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, 5) for r in rows], TURNS + ", n_convs long")
    got = {tuple(r) for r in prefix_trie(turns).collect()}
    assert got == plain_trie({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
