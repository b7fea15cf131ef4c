"""Phrases whose words belong together, against counting every run of words, on texts made up for the test."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from gridlens.llm.phrases import QuotientFilter, added, collocations, permuted, restored


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i : i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * found[p[i : i + n]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts() -> list[tuple]:
    pick = random.Random(5)
    rows = [(None, "en"), ("", None), ("...", "de"), ("one two " * 3000, None), ("x" * 20_000, "en")]
    for _ in range(300):
        words = pick.choices(["a", "B", "c", "é", "New", "york", "\x01", "d-d"], [5, 4, 3, 2, 1, 1, 1, 1], k=pick.randint(0, 40))
        text = pick.choice([" ", "\t", "  "]).join(words).replace("New", "New York")
        rows.append((text.replace("c ", pick.choice(["c. ", "c\n", "c "])), pick.choice(["en", "de", None])))
    return rows + rows[-20:]


@pytest.mark.parametrize("shared_words", [100, 0])
def test_phrases_equal_counting_every_run_of_words(spark, shared_words):
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts()], "text string, lang string, n int, phrase string").repartition(3)
    found = collocations(docs, least=5, top=40, shared_words=shared_words)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(texts(), 5, 40)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("a b", None)], "text string, lang string")
    assert collocations(docs).collect() == [] and collocations(docs.limit(0)).collect() == []


def test_filters_give_back_every_phrase_and_count():
    pick = np.random.default_rng(1)
    for half, shard_bits in ((2, 0), (2, 2), (21, 3), (36, 5), (64, 6)):
        left, right = (pick.integers(0, 2**half - 1, 5000, np.uint64, endpoint=True) for _ in range(2))
        n = pick.choice([1, 2, 254, 255, 10**12], 5000)
        there = permuted(left, right, half)
        assert all((a == b).all() for a, b in zip(restored(*there, half), (left, right), strict=True))
        left, right, n = added(*there, n)
        back = []
        for shard in range(1 << shard_bits):
            own = (left >> np.uint64(half - shard_bits) if shard_bits else left * np.uint64(0)) == shard
            back.append(QuotientFilter.unpacked(QuotientFilter.packed(left[own], right[own], n[own], shard, shard_bits, half), shard_bits, half))
        assert all((np.concatenate(a) == b).all() for a, b in zip(zip(*back, strict=True), (left, right, n), strict=True))
