"""Personal data, benchmark passages and languages, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from gridlens.llm.contamination import with_contamination
from gridlens.llm.language import train_language_model, with_language
from gridlens.llm.personal_data import KINDS, _automaton, document_personal_data, find_spans, luhn, with_personal_data


def expected_spans(text: str) -> list[tuple[int, int, int]]:
    """What the plain patterns find: mail and IP addresses, card and phone numbers."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_spans_equal_the_plain_patterns():
    pick, anchors = random.Random(2), _automaton()
    for letters in ("a@.b-1 +", "0123456789.", "0123456789 -+().", "1.+ -a@é", "0123456789"):
        for _ in range(4000):
            text = "".join(pick.choices(letters, k=pick.randint(0, 45)))
            assert [s for s in sorted(find_spans(text, anchors)) if s[1] < 4] == expected_spans(text), text


def test_luhn_and_spans_of_a_row(spark):
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    docs = spark.createDataFrame([(1, None), (2, "é a@b.co, see https://x.org/a.")], "doc_id long, text string").selectExpr("*", "1 as spans")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in with_personal_data(docs).collect()}
    assert found == {1: [], 2: [("email", 2, 8), ("link", 14, 29)]}


def test_benchmark_passages_equal_searching_every_window(spark):
    pick = random.Random(4)
    words = lambda n: [pick.choice(["a", "b", "c", "é", "10"]) for _ in range(n)]
    items = [(1, " ".join(words(30))), (2, "A, b; C!"), (3, None), (4, "..."), (10, " ".join(words(13))), (None, "é 10 é é a"), (5, "A, b; C!")]
    texts = [None, "", "a b c", "x" * 50]
    for _ in range(150):
        text = words(pick.randint(0, 60))
        if pick.random() < 0.5:
            source = pick.choice([items[0][1], items[4][1]]).split()
            text[5:5] = source[pick.randint(0, 3) : pick.randint(10, 30)]
        texts.append(" - ".join(text).upper().replace("É", "é"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple[str, ...], set] = {}
    for item, text in items:
        own = split(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(item)
    expected = {}
    for doc, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected[doc] = (len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as item", "0 as n_hit")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in with_contamination(docs, benchmark).collect()} == expected
    assert with_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_languages_of_texts_kept_from_training(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null")
    network = train_language_model(docs.where("doc_id % 2 = 0"))
    found = with_language(docs.where("doc_id % 2 = 1"), network)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in with_language(odd, network).collect()} == {("und", 0.0)}
    assert train_language_model(docs.limit(0)) is None and with_language(odd, None).first().lang_pred == "und"


def test_personal_data_of_every_document(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = document_personal_data(spark, odd_dir).collect()
    assert len(found) == len(texts) and sum(r.n_email for r in found) > 0
    for r in found:
        spans = expected_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == kind for s in spans) for kind in range(4)]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_a_word_repeated_very_often(spark):
    benchmark = lambda item: spark.createDataFrame([(1, item), (2, "b a")], "item_id long, text string")
    for item, n in (("a", 1_000_000), ("a " * 14, 50_000)):
        docs = spark.createDataFrame([(1, "a " * n + "b")], "doc_id long, text string")
        found = with_contamination(docs, benchmark(item)).first()
        assert (found.n_words, found.n_hit, found.items) == (n + 1, n, ["1"])
