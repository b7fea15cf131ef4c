"""Toxicity on held-out labels and on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from gridlens.llm import toxicity
from gridlens.llm.toxicity import document_toxicity, train_toxicity_model, with_toxicity

#: Made-up words; the last three stand for insults.
PLAIN, RUDE = ["tree", "river", "stone", "cloud", "window", "and", "the", "über"], ["zorgli", "krampf", "blötz"]


def made_up(n: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = pick.choices(PLAIN, k=pick.randint(20, 200))
        if toxic := i % 4 == 0:
            for _ in range(len(words) // 10):
                words[pick.randrange(len(words))] = pick.choice(RUDE)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_rude_texts_score_high_and_others_low(spark):
    schema = "doc_id long, text string, toxic int"
    model = train_toxicity_model(spark.createDataFrame(made_up(400, 1), schema))
    found = with_toxicity(spark.createDataFrame(made_up(200, 2), schema).selectExpr("*", "text as score"), model).collect()
    assert all((r.score >= 0.7) == r.toxic for r in found)
    odd = [(1, None), (2, ""), (3, "12 ..."), (4, "ZORGLI, krampf! " * 20_000), (5, "stone river " * 20_000), (6, "日本語" * 50)]
    scores = {r.doc_id: r.score for r in with_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert scores[1] == scores[2] == scores[3] < 0.7 and scores[4] > 0.7 > scores[5] and 0 <= scores[6] <= 1


def test_scores_are_those_of_the_whole_models_however_little_tasks_hold(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SEQUENCES_AT_ONCE", 20)  # several parts
    schema = "doc_id long, text string, toxic int"
    labelled = spark.createDataFrame(made_up(200, 3), schema)
    texts = [*(t for _, t, _ in made_up(40, 4)), None, "", "ZORGLI stones, krampfen! windy", "日本語 trees", "zorgli", "zorgli"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    whole, part = (with_toxicity(docs, train_toxicity_model(labelled, sequences=n)) for n in (10_000, 30))
    assert part.columns == whole.columns
    assert {r.doc_id: r.score for r in part.collect()} == pytest.approx({r.doc_id: r.score for r in whole.collect()}, abs=1e-6)
    assert part.count() == len(texts)


@pytest.mark.parametrize("labels,score", [([], 0.0), ([1, 1], 1.0), ([0, 0, None], 0.0)])
def test_labels_of_one_kind_only(spark, labels, score):
    rows = spark.createDataFrame([(i, "some text", y) for i, y in enumerate(labels)], "doc_id long, text string, toxic int")
    model = train_toxicity_model(rows)
    assert [r.score for r in with_toxicity(spark.createDataFrame([("text",)], "text string"), model).collect()] == [score]


def test_held_out_documents(spark, odd_dir):
    found = document_toxicity(spark, odd_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    caught = sum(p and y for p, y in held)
    assert caught >= 0.6 * sum(y for _, y in held) and caught >= 0.8 * sum(p for p, _ in held)
