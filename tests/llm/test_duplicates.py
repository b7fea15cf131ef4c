"""Near-duplicate documents and repeated lines against comparing all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridlens.llm import stars
from gridlens.llm.near_duplicates import near_duplicate_groups


def groups(n: int, linked) -> list[int]:
    """The first member of each row's group, where linked(i, j) tells whether two rows are linked."""
    first = list(range(n))
    for i in range(n):
        for j in range(i):
            if first[i] != first[j] and linked(i, j):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def changed(pick: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at = pick.randrange(len(text) + 1)
        text = text[:at] + pick.choice(["", "x", "é"]) + text[at + pick.randint(0, 1) :]
    return text


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


@pytest.mark.parametrize("block_rows", [400, 7])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, block_rows):
    """Small blocks cut the groups of copies into parts, as a hot group is."""
    monkeypatch.setattr(stars, "BLOCK_ROWS", block_rows)
    pick = random.Random(3)
    bases = [[f"w{pick.randint(0, 200)}" for _ in range(40)] for _ in range(5)]
    texts = [None, "", " \n", "one", "ONE", "two words", "Two  Words"]
    for _ in range(120):
        words = list(pick.choice(bases))
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = f"new{pick.randint(0, 99)}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    expected = groups(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as component_id", "1 as id")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, size=2).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_only_ids_of_fitting_sizes_meet(spark, monkeypatch):
    monkeypatch.setattr(stars, "BLOCK_ROWS", 4)
    members = [(1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (3, 1), (3, 6), *((4, i) for i in range(10, 16))]
    sizes = {1: 100, 2: 110, 3: 122, 4: 50, 5: 90, 6: 95} | {i: 10 * i for i in range(10, 16)}
    args = spark.createDataFrame(members, "key long, id long"), spark.createDataFrame(list(sizes.items()), "id long, size long"), 10**6
    blocks = {}
    for block, i in stars.blocks_of_shared_keys(*args, lambda size: size * 1.1).collect():
        blocks.setdefault(block, set()).add(i)
    assert set().union(*blocks.values()) == {1, 2, 6, *range(10, 16)}
    assert all(any({a, b} <= ids for ids in blocks.values()) for a, b in [(1, 2), (1, 6), *((a, b) for a in range(10, 16) for b in range(10, a))])


def near(a: str, b: str) -> bool:
    """Whether two lines may be in a class at the default limits."""
    return a == b or min(len(a), len(b)) >= 40 and edits(a, b) <= max(2, min(len(a), len(b)) // 10)
