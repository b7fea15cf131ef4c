"""Toxicity of whole texts, from two language models: one of toxic texts and one of ordinary texts.

Both are Kneser-Ney models over the letters of words. A letter's probability follows from the up to ORDER - 1 bytes before it
in its word; what a model hasn't seen often enough backs off to counts that both models share, so expressions that are rare
in both say nothing. A word speaks for toxicity by the ratio of its likelihoods. As toxic texts, too, consist mostly of
ordinary words, only a share `TOXIC_WORDS` of their words is taken to come from the toxic model, the rest from the ordinary one.

A text's log-likelihood ratio is divided by its length, and a logistic curve turns it into a probability. The curve is
fitted on a fifth of the labelled texts, which the counts leave out. The counts cover all other labelled texts.

The models know every letter sequence of those texts. All tasks hold the most frequent SEQUENCES of them. A word with any other
sequence is looked up in the whole models by joins, so scores don't depend on how much of the models the tasks hold.

Texts that are null or hold no letter get the probability of a text of which nothing is known. Without both toxic and ordinary
labelled texts, every text gets the share of toxic ones among those labelled, or 0 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.language import held_out
from gridlens.llm.tables import read_table, saved, slices

ORDER = 7
TOXIC_WORDS = 0.01
#: Letter sequences that all tasks hold. Where texts have more, words with rarer ones are looked up by joins.
SEQUENCES = 4_000_000
#: Letter sequences whose ratios are computed at a time, about.
SEQUENCES_AT_ONCE = 1_000_000
#: Bytes of text scored at a time.
SLICE_BYTES = 1_000_000
#: Labels that are sent to all tasks, a few bytes each; if there are more, the texts are shuffled to them.
SHARED_LABELS = 5_000_000
#: From this score on a text is taken to be toxic.
TOXIC = 0.7
_BYTE = np.uint64(8)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_HELD_WORDS = pa.struct([("total", pa.float64()), ("n", pa.int64()), ("words", pa.list_(pa.list_(pa.int64())))])


def letter_sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter with the ORDER - 1 bytes before it in its word, packed; the word of each, and the text of each word.

    A blank stands before the first letter and after the last one.
    """
    coded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b" ".join([*coded, b""]), np.uint8)
    letter = _LETTER[raw]
    at = np.flatnonzero(letter | np.append(False, letter[:-1])[: len(raw)])
    letter = letter[at]
    code = np.where(letter, raw[at], 32).astype(np.uint64)
    first = np.append(True, ~letter[:-1])[: len(at)]
    starts = np.flatnonzero(first)
    word = np.cumsum(first) - 1
    place = np.arange(len(at)) - starts[word] if len(at) else at
    packed = code.copy()
    for k in range(1, ORDER):
        before = np.append(np.zeros(k, np.uint64), code[:-k])[: len(code)]
        packed |= np.where(place >= k, before, np.where(place == k - 1, np.uint64(32), np.uint64(0))) << np.uint64(8 * k)
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) + 1)
    return packed, word, np.searchsorted(ends, at[starts], side="right")


def _discounts(occurring: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2 and more, by how many sequences occur once, twice, three and four times."""
    once, twice, thrice, more = (max(n, 1) for n in occurring)
    unit = once / (once + 2 * twice)
    off = np.array([0, 1 - 2 * unit * twice / once, 2 - 3 * unit * thrice / twice, 3 - 4 * unit * more / thrice])
    return np.clip(off, [0, 0.1, 0.2, 0.3], [0, 0.99, 1.98, 2.97])


def sequence_ratios(known: pa.Table, discounts: list[np.ndarray], alone: np.ndarray) -> pa.Table:
    """The log-likelihood ratio of every letter sequence, and of letters never seen after its context, in order.

    `known` has all sequences whose last letter follows the same three bytes as that of any of its sequences. `discounts` are those
    of toxic and ordinary counts, `alone` is each letter's share of all sequences.
    """
    known = known.select(["sequence", "toxic", "ordinary"])
    sequences = known["sequence"].to_numpy().view(np.uint64)
    order = np.argsort(sequences)
    sequences = sequences[order]
    _, context = np.unique(sequences >> _BYTE, return_inverse=True)
    # the probability of each sequence's letter after the three bytes before it, by how many sequences they occur in
    short, which, n = np.unique(sequences & np.uint64(0xFFFFFFFF), return_inverse=True, return_counts=True)
    _, near = np.unique(short >> _BYTE, return_inverse=True)
    letter = (short & np.uint64(255)).astype(np.int64)
    shared = ((n - 0.75 + 0.75 * np.bincount(near)[near] * alone[letter]) / np.bincount(near, n)[near])[which]
    likelihood, backoff = [], []
    for label, discount in zip(("toxic", "ordinary"), discounts, strict=True):
        counts = known[label].to_numpy()[order].astype(float)
        off = discount[np.minimum(counts, 3).astype(np.int64)]
        total = np.bincount(context, counts)
        left = np.where(total > 0, np.bincount(context, off) / np.maximum(total, 1), 1)
        likelihood.append((counts - off) / np.maximum(total, 1)[context] + left[context] * shared)
        backoff.append(left)
    # for letters never seen after a context, both models back off to the same count, but not equally far
    unseen = np.log(backoff[0] / backoff[1]).astype(np.float32)[context]
    n = known["toxic"].to_numpy()[order] + known["ordinary"].to_numpy()[order]
    return pa.table({"sequence": sequences.view(np.int64), "n": n, "ratio": np.log(likelihood[0] / likelihood[1]).astype(np.float32), "unseen": unseen})


class ToxicityModel:
    """The log-likelihood ratio of letter sequences, and the curve from ratios to probabilities."""

    def __init__(self, known: pa.Table):
        sequences = known["sequence"].to_numpy().view(np.uint64)
        order = np.argsort(sequences)
        self.sequences, self.ratio, self.unseen = sequences[order], known["ratio"].to_numpy()[order], known["unseen"].to_numpy()[order]
        self.curve = np.zeros(3)

    def letters(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-likelihood ratio of each letter, and whether its sequence is held."""
        at = np.maximum(np.searchsorted(self.sequences, packed, side="right") - 1, 0)
        near = self.sequences[at]
        # the neighbour in sorted order has the same context if the context is known and the letter isn't the least
        other = np.minimum(at + 1, len(self.sequences) - 1)
        after = np.where(near >> _BYTE == packed >> _BYTE, self.unseen[at], np.where(self.sequences[other] >> _BYTE == packed >> _BYTE, self.unseen[other], 0))
        return np.where(near == packed, self.ratio[at], after), near == packed

    def ratios(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, and the log-likelihood ratio of its words over their number and over its root, as cube roots, which tame odd texts."""
        packed, word, text = letter_sequences(texts)
        spoken = np.bincount(word, self.letters(packed)[0], len(text))
        total = np.bincount(text, np.log1p(TOXIC_WORDS * np.expm1(np.minimum(spoken, 50))), len(texts))
        n = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return np.stack([np.ones(len(texts)), np.cbrt(total / n), np.cbrt(total / np.sqrt(n))], axis=1)

    def held_words(self, texts: list[str | None]) -> pa.Array:
        """Per text: the log-likelihood ratio of words whose sequences are all held, the number of all words, and the sequences of each other word."""
        packed, word, text = letter_sequences(texts)
        ratio, held = self.letters(packed)
        other = np.bincount(word, ~held, len(text)) > 0
        spoken = np.log1p(TOXIC_WORDS * np.expm1(np.minimum(np.bincount(word, ratio, len(text)), 50)))
        lengths, per_text = np.bincount(word, minlength=len(text))[other], np.bincount(text[other], minlength=len(texts))
        words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(packed[other[word]].view(np.int64)))
        words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), words)
        found = [pa.array(np.bincount(text, np.where(other, 0, spoken), len(texts))), pa.array(np.bincount(text, minlength=len(texts))), words]
        return pa.StructArray.from_arrays(found, ["total", "n", "words"])

    def fit_curve(self, measured: DataFrame) -> None:
        """Logistic regression of `toxic` on `ratios` by Newton's method, with a little shrinkage. Each step sums over all rows."""
        shrink = np.diag([1e-6, 1e-2, 1e-2])
        x = [F.get("ratios", F.lit(i)) for i in range(3)]
        for _ in range(50):
            p = _probability(F.col("ratios"), self.curve)
            slopes = [F.sum(a * (p - F.col("toxic"))) for a in x]
            sums = np.array(measured.agg(*slopes, *(F.sum(a * b * p * (1 - p)) for a in x for b in x)).first())
            step = np.linalg.solve(sums[3:].reshape(3, 3) + shrink, sums[:3] + shrink @ self.curve)
            self.curve -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 1e-9:
                break

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.ratios(texts) @ self.curve, -30, 30)))


class ToxicityModels(NamedTuple):
    """The part of the models that tasks hold, and the whole models as a table if that part isn't all."""

    held: ToxicityModel
    whole: DataFrame | None


def _probability(ratios: Column, curve: np.ndarray) -> Column:
    at = sum((F.get(ratios, F.lit(i)) * float(c) for i, c in enumerate(curve)), F.lit(0.0))
    return 1 / (1 + F.exp(-F.greatest(F.least(at, F.lit(30.0)), F.lit(-30.0))))


def _counted_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"], SLICE_BYTES) if batch.num_rows else ():
            packed, word, text = letter_sequences(batch["text"][rows].to_pylist())
            toxic = batch["toxic"][rows].to_numpy()[text[word]]
            found, which = np.unique(packed, return_inverse=True)
            n = np.bincount(which, toxic, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"sequence": found.view(np.int64), "toxic": n, "ordinary": np.bincount(which, minlength=len(found)) - n})


def train_toxicity_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sequences: int = SEQUENCES) -> ToxicityModels | float:
    """The models of `labelled` texts, where `toxic` is 1 or 0; the share of toxic ones if all have the same label.

    Tasks hold about `sequences` letter sequences at most, which changes no score.
    """
    rows = labelled.where(F.col(toxic).isin(0, 1)).select(F.xxhash64(F.col(key).cast("string")).alias("pick"), F.col(text).alias("text"), F.col(toxic).cast("bigint").alias("toxic"))
    for_curve = F.pmod("pick", F.lit(5)) == 0
    counts = rows.where(~for_curve).select("text", "toxic").mapInArrow(_counted_sequences, "sequence bigint, toxic bigint, ordinary bigint")
    counts = saved(counts.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "letter-sequences")
    # one row per letter
    occurring = [F.count_if(F.col(label) == n) for label in ("toxic", "ordinary") for n in (1, 2, 3, 4)]
    letters = np.array(counts.groupBy(F.col("sequence").bitwiseAND(255)).agg(F.count("*"), F.max("toxic"), F.max("ordinary"), *occurring).collect(), np.int64).reshape(-1, 12)
    if not letters[:, 2].any() or not letters[:, 3].any():
        return rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    total = int(letters[:, 1].sum())
    alone = np.bincount(letters[:, 0], letters[:, 1], 256) / total
    discounts = [_discounts(letters[:, at : at + 4].sum(axis=0).tolist()) for at in (4, 8)]

    if total <= sequences:
        models = ToxicityModels(ToxicityModel(sequence_ratios(counts.toArrow(), discounts, alone)), None)
    else:
        near = F.shiftright("sequence", 8).bitwiseAND(0xFFFFFF)
        parts = counts.groupBy(F.pmod(F.xxhash64(near), F.lit(-(-total // SEQUENCES_AT_ONCE))))
        whole = saved(parts.applyInArrow(lambda part: sequence_ratios(part, discounts, alone), "sequence bigint, n bigint, ratio float, unseen float"), "sequence-ratios")
        # the least count that keeps what tasks hold within its size
        sizes = whole.groupBy(F.least("n", F.lit(1000)).alias("n")).count().orderBy(F.desc("n")).collect()
        held = np.cumsum([r["count"] for r in sizes])
        least = min((r["n"] for r, upto in zip(sizes, held, strict=True) if upto <= sequences), default=1000)
        models = ToxicityModels(ToxicityModel(whole.where(F.col("n") >= least).limit(sequences).toArrow()), whole)

    measured = saved(_with_ratios(rows.where(for_curve), models, F.col("text")).select("ratios", "toxic"), "toxicity-curve")
    if measured.agg(F.count_distinct("toxic")).first()[0] < 2:  # few labels: take those that were counted, too
        measured = saved(_with_ratios(rows, models, F.col("text")).select("ratios", "toxic"), "toxicity-curve")
    models.held.fit_curve(measured)
    return models


def _per_text(model: ToxicityModel, measure, returned: str, spark: SparkSession):
    """A column function that applies a method of a model to texts, slice by slice."""
    shared = spark.sparkContext.broadcast(model)
    kind = {"double": pa.float64(), "array<double>": pa.list_(pa.float64())}.get(returned, _HELD_WORDS)

    @F.arrow_udf(returned)
    def applied(texts: pa.Array) -> pa.Array:
        found = [measure(shared.value, texts[rows].to_pylist()) for rows in slices(texts, SLICE_BYTES)] if len(texts) else []
        return pa.concat_arrays([pa.array(f if isinstance(f, pa.Array) else list(f), kind) for f in found]) if found else pa.array([], kind)

    return applied


def _with_ratios(docs: DataFrame, models: ToxicityModels, text: Column) -> DataFrame:
    """`docs` with what `ToxicityModel.ratios` gives for their texts by the whole models, in `ratios`."""
    held, whole = models
    if whole is None:
        return docs.withColumn("ratios", _per_text(held, ToxicityModel.ratios, "array<double>", docs.sparkSession)(text))
    # equal texts have equal ratios, so a digest of the text tells which row they belong to
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    measured = docs.select(digest.alias("__text"), _per_text(held, ToxicityModel.held_words, "struct<total: double, n: bigint, words: array<array<bigint>>>", docs.sparkSession)(text).alias("found"))
    measured = saved(measured.groupBy("__text").agg(F.first("found").alias("found")).select("__text", "found.*"), "held-words")

    words = measured.select("__text", F.explode("words").alias("word"))
    letters = words.select("word").distinct().select("word", F.explode("word").alias("sequence")).withColumn("context", F.shiftrightunsigned("sequence", 8))
    contexts = whole.select(F.shiftrightunsigned("sequence", 8).alias("context"), "unseen").distinct()
    letters = letters.join(whole.select("sequence", "ratio"), "sequence", "left").join(contexts, "context", "left")
    spoken = letters.groupBy("word").agg(F.sum(F.coalesce("ratio", "unseen", F.lit(0.0))).alias("spoken"))
    others = words.join(spoken, "word").groupBy("__text").agg(F.sum(F.log1p(TOXIC_WORDS * F.expm1(F.least("spoken", F.lit(50.0))))).alias("others"))

    total, n = F.col("total") + F.coalesce("others", F.lit(0.0)), F.greatest("n", F.lit(1))
    ratios = measured.join(others, "__text", "left").select("__text", F.array(F.lit(1.0), F.cbrt(total / n), F.cbrt(total / F.sqrt(n))).alias("ratios"))
    return docs.withColumn("__text", digest).join(ratios, "__text").drop("__text")


def with_toxicity(docs: DataFrame, model: ToxicityModels | float, text: str | Column = "text", score: str = "score") -> DataFrame:
    """`docs` with the probability that each text is toxic in `score`, which is added or replaced."""
    if isinstance(model, float):
        return docs.withColumn(score, F.lit(model))
    if model.whole is None:
        return docs.withColumn(score, _per_text(model.held, ToxicityModel.score, "double", docs.sparkSession)(text))
    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(F.struct("*").alias("__row"), text.alias("__read"))
    found = _with_ratios(rows, model, F.col("__read")).select("__row.*", _probability(F.col("ratios"), model.held.curve).alias("__score"))
    return found.withColumn(score, F.col("__score")).drop("__score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, learnt from the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out())
    if labels.count() <= SHARED_LABELS:
        labels = F.broadcast(labels)
    model = train_toxicity_model(docs.where(~held_out()).join(labels, "doc_id"))
    return with_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
