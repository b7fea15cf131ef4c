"""From raw documents to training tokens: five stages, each saved before the next one reads it.

    python -c "import corpus_pipeline; from gridlens.session import build_session; \\
        corpus_pipeline.run(build_session(), '/data').show()"

Every stage is a function (spark, docs, data_dir) -> DataFrame; `docs` has a unique integer doc_id, text, lang, source
and n_chars, and maybe more columns, which all stages but the last pass on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.bpe import with_tokens
from gridlens.llm.contamination import with_contamination
from gridlens.llm.language import held_out, train_language_model, with_language
from gridlens.llm.line_duplicates import without_repeated_lines
from gridlens.llm.near_duplicates import near_duplicate_groups
from gridlens.llm.tables import read_table, saved


#: On held-out documents, languages predicted with this score were right in over 99.9% of the cases.
SURE = 0.95


def keep_written_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null or hold no letter; set `lang` where it is missing, and where the text surely is in another language.

    Without labels to learn from, languages stay as they are.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    network = train_language_model(docs.where(~held_out()))
    if network is None:
        return written
    found = with_language(written, network, lang="__lang", score="__score")
    kept = F.when(F.col("lang").isNull() | (F.col("__score") >= SURE), F.col("__lang")).otherwise(F.col("lang"))
    return found.withColumn("lang", kept).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which 80% or more repeats lines of earlier ones; of the others, keep the first of every class of repeated lines.

    What would be left of a copy is too little to be matched to the original later.
    """
    rest = without_repeated_lines(docs, dropped="__dropped", copied=0.8)
    return rest.withColumn("n_chars", F.when(F.size("__dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group that shares 80% of its five-word shingles."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of the `benchmark` table."""
    found = with_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they stand for."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_tokens(docs.select("doc_id", "lang", "source", "text"), path, decoded="text").withColumnRenamed("text", "decoded")


STAGES = [
    ("language", keep_written_language),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` of a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
