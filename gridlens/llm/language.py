"""Language identification of whole texts with a small convolutional network over bytes.

A text is lower-cased, cut into fixed-length windows of UTF-8 bytes, and every window is scored: filters of
several widths slide over the bytes, each keeps its strongest response, and a softmax over those gives the
languages' probabilities. A text's score is their mean over all its windows, weighted by their bytes.

The network is trained in numpy on a bounded sample of labelled texts (`sample` windows of `WINDOW` characters, one
per text, picked by a hash of the key). Texts that are null or hold no letter are `und` with score 0; so is every
text when no labelled text exists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_table, slices

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
SAMPLE = 6_000
#: Times the sample that is looked through for texts with letters, in tables that hold more.
SPARE = 4
EPOCHS = 8
BATCH = 64
#: Windows scored at a time.
BLOCK = 96
#: Bytes of text whose windows are held at a time.
SLICE_BYTES = 2_000_000


class ByteNetwork:
    """Filters of WIDTHS bytes, max pooling and a softmax layer.

    A filter's response is the sum of one weight per position and byte, so the layer is a table lookup;
    for prediction two neighbouring positions share one table over byte pairs.
    """

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self.pairs: list[list[np.ndarray]] = []

    @staticmethod
    def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The windows of all texts as rows of bytes, padded with zeros, and how many each text has."""
        raw = [t.lower().encode("utf-8", "replace") for t in texts]
        counts = np.array([max(1, -(-len(r) // WINDOW)) for r in raw], np.int64)
        rows = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts.tolist(), strict=True))
        return np.frombuffer(rows, np.uint8).reshape(-1, WINDOW), counts

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.out + self.bias
        shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shifted / shifted.sum(axis=1, keepdims=True)

    def train(self, texts: list[str], labels: np.ndarray, seed: int = 7) -> None:
        """Adam on the cross entropy, with languages weighted alike; each epoch sees other cuts of the texts."""
        random = np.random.default_rng(seed)
        weight = (len(labels) / len(self.languages) / np.bincount(labels, minlength=len(self.languages)))[labels]
        params = [*self.filters, self.out, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(EPOCHS):
            cut = [t[: random.integers(8, WINDOW + 1)] if random.random() < 0.5 else t for t in texts]
            rows = np.stack([np.frombuffer(t.lower().encode("utf-8", "replace")[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in cut])
            for batch in np.array_split(random.permutation(len(rows)), -(-len(rows) // BATCH)):
                step += 1
                x, n = rows[batch].T.astype(np.intp), len(batch)
                peaks, pooled = [], []
                for filters in self.filters:
                    span = WINDOW - len(filters) + 1
                    response = sum(filters[j].take(x[j : j + span], axis=0, mode="clip") for j in range(len(filters)))
                    pooled.append(response.max(axis=0))
                    peaks.append((response == pooled[-1]).argmax(axis=0))
                pool = np.concatenate(pooled, axis=1)
                slope = self._logits(pool)
                slope[np.arange(n), labels[batch]] -= 1
                slope *= weight[batch, None] / n
                back = (slope @ self.out.T) * (pool > 0)
                grads = []
                for k, filters in enumerate(self.filters):
                    grad, own = np.zeros_like(filters), back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(filters)):
                        np.add.at(grad[j], (x[peaks[k] + j, np.arange(n)[:, None]], np.arange(FILTERS)), own)
                    grads.append(grad)
                grads += [np.maximum(pool, 0).T @ slope, slope.sum(axis=0)]
                for p, g, (mean, square) in zip(params, grads, moments, strict=True):
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    p -= (0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        self.pairs = [[(f[j][:, None] + f[j + 1][None]).reshape(65536, FILTERS) for j in range(0, len(f), 2)] for f in self.filters]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language and its probability."""
        rows, counts = self.windows(texts)
        probabilities = np.empty((len(rows), len(self.languages)))
        for at in range(0, len(rows), BLOCK):
            x = np.ascontiguousarray(rows[at : at + BLOCK].T).astype(np.intp)
            pair = (x[:-1] << 8) | x[1:]
            sums, more = (np.empty((*pair.shape, FILTERS), np.float32) for _ in range(2))
            pooled = []
            for tables in self.pairs:
                span = WINDOW - 2 * len(tables) + 1
                response = tables[0].take(pair[:span], axis=0, out=sums[:span], mode="clip")
                for j, table in enumerate(tables[1:], 1):
                    response += table.take(pair[2 * j : 2 * j + span], axis=0, out=more[:span], mode="clip")
                pooled.append(response.max(axis=0))
            probabilities[at : at + BLOCK] = self._logits(np.concatenate(pooled, axis=1))
        weights = np.maximum((rows != 0).sum(axis=1), 1)[:, None]
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        mean = np.add.reduceat(probabilities * weights, starts) / np.add.reduceat(weights, starts)
        return mean.argmax(axis=1), mean.max(axis=1)


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> ByteNetwork | None:
    """A network for the languages of `labelled`, from at most `sample` of its rows; None if it has none."""
    pick = F.xxhash64(F.col(key).cast("string"))
    known = labelled.where(F.col(lang).isNotNull())
    # each task would send a whole sample; of many rows, only those with the smallest hashes can be in it
    share = min(1.0, SPARE * sample / max(known.count(), 1))
    start = F.lit(1) + F.pmod(pick, F.greatest(F.length(text) - WINDOW + 1, F.lit(1)))
    rows = (
        known.where((pick <= min(int(share * 2**64) - 2**63, 2**63 - 1)) & F.col(text).rlike(r"\p{L}"))
        .select(pick.alias("pick"), F.col(lang).alias("lang"), F.col(text).substr(start.cast("int"), F.lit(WINDOW)).alias("text"))
        .orderBy("pick", "lang", "text")
        .limit(sample)
        .collect()
    )
    if not rows:
        return None
    network = ByteNetwork(sorted({r["lang"] for r in rows}))
    place = {language: i for i, language in enumerate(network.languages)}
    network.train([r["text"] for r in rows], np.array([place[r["lang"]] for r in rows]))
    return network


def with_language(docs: DataFrame, network: ByteNetwork | None, text: str | Column = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """`docs` with the predicted language of each text and its probability, in columns that are added or replaced."""
    text = F.col(text) if isinstance(text, str) else text
    if network is None:
        return docs.withColumns({lang: F.lit(UNKNOWN), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict([t or "" for t in texts[rows].to_pylist()]) for rows in slices(texts, SLICE_BYTES)] if len(texts) else [([], [])]
        best, probability = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.StructArray.from_arrays([pa.array(shared.value.languages).take(pa.array(best, pa.int64())), pa.array(probability, pa.float64())], ["lang", "score"])

    found = "__language"
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn(found, F.when(lettered, predict(text)))
        .withColumns({lang: F.coalesce(F.col(f"{found}.lang"), F.lit(UNKNOWN)), score: F.coalesce(F.col(f"{found}.score"), F.lit(0.0))})
        .drop(found)
    )


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training, which a third of the keys are."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the predicted language, and whether the document was kept from training."""
    network = train_language_model(read_table(spark, data_dir, "documents", "doc_id", "text", "lang").where(~held_out()))
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return with_language(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
