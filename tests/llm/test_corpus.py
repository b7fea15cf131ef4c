"""Stages of the corpus pipeline, on texts made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_written_texts_stay_without_any_label(spark):
    rows = [(0, "some words", None), (1, None, None), (2, "12 + 3", None), (3, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_written_language(spark, docs, "").orderBy("doc_id").collect()] == [rows[0], rows[3]]


def test_copies_go_as_a_whole_and_no_line_goes_with_them(spark):
    a, b, c, own = (f"{x} {'is a line that is long enough to be told apart'}" for x in ("Alpha", "Bravo", "Charlie", "Delta's other text"))
    few = "Echo has only these words, which stand in two texts"
    texts = [f"Haanth.\n{a}\n{b}\n{c}", f"Haanth.\n{a}\n{b}\n{c}", f"{a}\n{b}\n{c}\n{a}\n{b}\n{few}", f"{own * 3}\n{few}", "la la\n" * 9]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    rest = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    # b differs from a by one edit per 10 characters, so it repeats it
    first = f"Haanth.\n{a}\n{c}"
    assert rest == {0: (first, len(first)), 3: (texts[3], len(texts[3])), 4: ("la la\n", 6)}
