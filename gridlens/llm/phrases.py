"""Phrases of two to four words whose words come together far more often than apart.

Texts are cut at punctuation into pieces and at blanks into words, with A-Z lower-cased. A phrase is counted wherever its
words follow each other in a piece. Everything is counted per language, and over all texts.

1. Words are counted first. A phrase can't be more frequent than its words, so only words with `least` occurrences matter
   from here on. They get numbers, and a phrase is packed into the numbers of its words.
2. Each task counts phrases in quotient filters: an invertible permutation spreads the packed phrases evenly. The leading
   bits of a permuted phrase, the quotient, tell its place in the filter, so only the rest is stored, in full, beside a short
   counter. Nothing is lost: the phrase can be computed back.
3. Pairs are counted first, then longer phrases, which can't be frequent unless all pairs in them are.
4. Filters are cut into ranges of quotients, so those of all tasks merge range by range, in sorted order.
5. A phrase is scored at the cut where its parts come together least. Phrases that mostly occur inside a longer one go.

Null texts have no words; a null language is `und`. Phrases with equal scores and counts are in the order of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.shingles import mixed
from gridlens.llm.tables import read_table, saved, slices
from gridlens.operators.paging import page_assign

LEAST = 30
#: Per cent of a phrase's occurrences that lie inside one longer phrase when it is dropped.
INSIDE = 80
TOP = 2000
#: Bytes of text taken apart at a time.
SLICE_BYTES = 2_000_000
#: Phrases that a task counts before it passes its filters on, and that a range of quotients has at most before merging.
FILTER_PHRASES = 2_000_000
#: Words whose numbers are sent to all tasks; if there are more, texts are joined with the numbers instead. Also, pairs
#: that are sent to rule out longer phrases; if there are more, all longer phrases are counted.
SHARED_WORDS = 32_000_000
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_GAP = _BREAK | np.isin(np.arange(256), [*b" \t"])
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


class Words:
    """The words of some texts: their bytes, a hash of each with its language, its text, and whether it starts a piece."""

    def __init__(self, texts: list[str | None], langs: list[str | None]):
        coded = [(t or "").encode("utf-8", "replace") for t in texts]
        self.raw = _LOWER[np.frombuffer(b"\n".join([*coded, b""]), np.uint8)]
        gap = _GAP[self.raw]
        edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        self.start, self.end = edge[::2], edge[1::2]
        ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) + 1)
        self.text = np.searchsorted(ends, self.start, side="right")
        pieces = np.cumsum(_BREAK[self.raw])[self.start]
        self.first = np.diff(pieces, prepend=-1) != 0
        powers, back = np.full(len(self.raw), _STEP, np.uint64), np.full(len(self.raw), _BACK, np.uint64)
        powers[:1] = back[:1] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.raw + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
        own = (sums[self.end] - sums[self.start]) * np.cumprod(back, dtype=np.uint64)[self.start]
        known = {lang: int.from_bytes(hashlib.blake2b((lang or UNKNOWN).encode(), digest_size=8).digest()) for lang in set(langs)}
        self.key = mixed(mixed(own) ^ np.array([known[lang] for lang in langs], np.uint64)[self.text])

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The text of some of the words."""
        sizes = self.end[which] - self.start[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = self.raw[np.arange(offsets[-1]) + np.repeat(self.start[which] - offsets[:-1], sizes)]
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).cast(pa.string())


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of each slice of texts, and the language of each text."""
    for batch in batches:
        for rows in slices(batch["text"], SLICE_BYTES) if batch.num_rows else ():
            yield Words(batch["text"][rows].to_pylist(), batch["lang"][rows].to_pylist()), batch["lang"][rows]


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) of every slice of texts."""
    for words, lang in _words_of(batches):
        _, first, n = np.unique(words.key, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"lang": lang.take(pa.array(words.text[first])).fill_null(UNKNOWN), "word": words.spelled(first), "n": n.astype(np.int64)})


def permuted(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of packed phrases, of `bits` bits each, scrambled so that no two phrases become equal."""
    mask = np.uint64(2**bits - 1)
    left = left ^ (mixed(right + np.uint64(1)) & mask)
    right = right ^ (mixed(left + np.uint64(2)) & mask)
    return left ^ (mixed(right + np.uint64(3)) & mask), right


def restored(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """What `permuted` was given."""
    mask = np.uint64(2**bits - 1)
    left = left ^ (mixed(right + np.uint64(3)) & mask)
    right = right ^ (mixed(left + np.uint64(2)) & mask)
    return left ^ (mixed(right + np.uint64(1)) & mask), right


def added(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted phrases, each once with the sum of its counts."""
    order = np.lexsort((right, left))
    left, right, n = left[order], right[order], n[order]
    new = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[: len(left)])
    return left[new], right[new], np.add.reduceat(n, new) if len(new) else n


class QuotientFilter:
    """Sorted, permuted phrases of one range of quotients with their counts, as bytes.

    `runs` has the number of phrases of each quotient, `rest` the bits after the quotient, and `counts` one byte per
    phrase; counts from 255 on stand in `large`.
    """

    FIELDS = "shard int, bits int, runs binary, rest binary, counts binary, large binary"

    @staticmethod
    def packed(left: np.ndarray, right: np.ndarray, n: np.ndarray, shard: int, shard_bits: int, half: int) -> dict:
        bits = min(max(len(left).bit_length() - 1, 0), half - shard_bits)
        rest = half - shard_bits - bits
        quotient = (left >> np.uint64(rest)).astype(np.int64) - (shard << bits)
        runs = np.bincount(quotient, minlength=1 << bits).astype("<u4")
        low = (left & np.uint64(2**rest - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
        full = right.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-half // 8)]
        return {
            "shard": shard, "bits": bits, "runs": (runs.astype(np.uint8) if runs.max(initial=0) < 256 else runs).tobytes(),
            "rest": np.concatenate([low, full], axis=1).tobytes(), "counts": np.minimum(n, 255).astype(np.uint8).tobytes(), "large": n[n >= 255].astype("<i8").tobytes(),
        }

    @staticmethod
    def unpacked(row: dict, shard_bits: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits, n = row["bits"], np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        n[n == 255] = np.frombuffer(row["large"], "<i8")
        runs = np.frombuffer(row["runs"], np.uint8 if len(row["runs"]) == 1 << bits else "<u4")
        rest = half - shard_bits - bits
        quotient = np.repeat(np.arange(len(runs)) + (row["shard"] << bits), runs).astype(np.uint64)
        width = -(-rest // 8)
        stored = np.frombuffer(row["rest"], np.uint8).reshape(len(n), width + -(-half // 8))
        low, full = np.zeros((2, len(n), 8), np.uint8)
        low[:, :width], full[:, : stored.shape[1] - width] = stored[:, :width], stored[:, width:]
        return (quotient << np.uint64(rest)) | low.view("<u8")[:, 0], full.view("<u8")[:, 0], n


def packed_phrases(number: np.ndarray, first: np.ndarray, word_bits: int, longer: bool = False, pairs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs, or with `longer` all phrases of 3 and 4 words, in a row of numbered words.

    0 is a word that has no number, and `first` starts a piece. With sorted, packed `pairs`, longer phrases consist of those only.
    The numbers of the first two words are the left half, those of the next two the right one, with 0 where there is no word.
    """
    shift, number = np.uint64(word_bits), number.astype(np.uint64)
    pair = (number[:-1] << shift) | number[1:]
    joined = (number[:-1] > 0) & (number[1:] > 0) & ~first[1:]
    if not longer:
        return pair[joined], np.zeros(joined.sum(), np.uint64)
    if pairs is not None:
        joined &= pairs[np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)] == pair if len(pairs) else False
    three = np.flatnonzero(joined[:-1] & joined[1:])
    four = np.flatnonzero(joined[:-2] & joined[1:-1] & joined[2:])
    return pair[np.append(three, four)], np.append(number[three + 2] << shift, pair[four + 2])


def _filters(parts: Iterator[tuple[np.ndarray, np.ndarray]], word_bits: int, shard_bits: int, longer: bool, pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Quotient filters of the `packed_phrases` in runs of (number, first) of words."""
    half = 2 * word_bits
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flushed() -> Iterator[pa.RecordBatch]:
        left, right, n = added(*map(np.concatenate, zip(*held, strict=True)))
        held.clear()
        cuts = np.searchsorted(left, np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(half - shard_bits))
        rows = [QuotientFilter.packed(left[a:b], right[a:b], n[a:b], s, shard_bits, half) for s, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(left)], strict=True)) if a < b]
        for i in range(0, len(rows), 64):
            yield pa.RecordBatch.from_pylist(rows[i : i + 64], pa.schema([("shard", pa.int32()), ("bits", pa.int32()), *((f, pa.binary()) for f in ("runs", "rest", "counts", "large"))]))

    for number, first in parts:
        left, right = permuted(*packed_phrases(number, first, word_bits, longer, pairs), half)
        held.append(added(left, right, np.ones(len(left), np.int64)))
        if sum(len(h[0]) for h in held) > FILTER_PHRASES:
            yield from flushed()
    if held:
        yield from flushed()


def _joined_numbers(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The numbered words of each piece as (place, id) in `row`, by a join; for more words than tasks should hold."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in _words_of(batches):
            starts = np.append(np.flatnonzero(found.first), len(found.key)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"keys": pa.ListArray.from_arrays(starts, pa.array(found.key.view(np.int64)))})

    rows = saved(docs.mapInArrow(pieces, "keys array<bigint>").withColumn("piece", F.monotonically_increasing_id()), "pieces")
    placed = rows.select("piece", F.posexplode("keys").alias("place", "key")).join(words.select("key", "id"), "key")
    return placed.groupBy("piece").agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("row"))


def phrase_counts(docs: DataFrame, least: int = LEAST, shared_words: int = SHARED_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From texts (text, lang): words with at least `least` occurrences (id, lang, word, n), phrases with as many (ids, a), and all words per language (lang, n)."""

    @F.arrow_udf("bigint")
    def key_of(word: pa.Array, lang: pa.Array) -> pa.Array:
        return pa.array(Words(word.to_pylist(), lang.to_pylist()).key.view(np.int64))

    counted = docs.mapInArrow(_counted_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # rare words become one row per language
    counted = saved(counted.groupBy("lang", F.when(F.col("n") >= least, F.col("word")).alias("word")).agg(F.sum("n").alias("n")), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = page_assign(counted.where("word is not null").withColumn("key", key_of("word", "lang")), ["key", "lang", "word"])
    words = saved(words.select(F.col("row_no").alias("id"), "key", "lang", "word", "n"), "frequent-words")
    size, occurrences = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    word_bits = max(1, size.bit_length())
    shard_bits = min(2 * word_bits, (3 * occurrences // FILTER_PHRASES).bit_length())

    shared = docs.sparkSession.sparkContext.broadcast
    if size <= shared_words:
        rows, numbers = docs, shared(np.sort(words.select("key").toArrow()["key"].to_numpy()))

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for found, _ in _words_of(batches) if len(numbers.value) else ():
                key = found.key.view(np.int64)
                at = np.minimum(np.searchsorted(numbers.value, key), len(numbers.value) - 1)
                yield np.where(numbers.value[at] == key, at + 1, 0), found.first
    else:
        rows = saved(_joined_numbers(docs, words).select("row"), "numbered-pieces")

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                row = batch["row"].flatten()
                first = np.diff(row.field("place").to_numpy(), prepend=-2) != 1
                first[batch["row"].offsets.to_numpy()[:-1] - batch["row"].offsets[0].as_py()] = True
                yield row.field("id").to_numpy(), first

    def merged(rows: pa.Table) -> pa.Table:
        half = 2 * word_bits
        left, right, n = added(*map(np.concatenate, zip(*(QuotientFilter.unpacked(row, shard_bits, half) for row in rows.to_pylist()), strict=True)))
        often = n >= least
        left, right = restored(left[often], right[often], half)
        low = np.uint64(2**word_bits - 1)
        ids = np.stack([left >> np.uint64(word_bits), left & low, right >> np.uint64(word_bits), right & low], axis=1).astype(np.int64)
        sizes = np.concatenate([[0], np.cumsum((ids > 0).sum(axis=1))]).astype(np.int32)
        return pa.table({"ids": pa.ListArray.from_arrays(sizes, pa.array(ids[ids > 0])), "a": n[often]})

    def counted_phrases(longer: bool, pairs=None) -> DataFrame:
        def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _filters(numbered(batches), word_bits, shard_bits, longer, pairs and pairs.value)

        made = rows.mapInArrow(filters, QuotientFilter.FIELDS)
        return saved(made.groupBy("shard").applyInArrow(merged, "ids array<bigint>, a bigint"), "phrases")

    pairs = counted_phrases(longer=False)
    frequent = None
    if pairs.count() <= shared_words:
        packed = pairs.select(F.shiftleft(F.get("ids", F.lit(0)), word_bits).bitwiseOR(F.get("ids", F.lit(1))).alias("pair"))
        frequent = shared(np.sort(packed.toArrow()["pair"].to_numpy().view(np.uint64)))
    return words, pairs.union(counted_phrases(longer=True, pairs=frequent)), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, inside: int = INSIDE, top: int = TOP, shared_words: int = SHARED_WORDS) -> DataFrame:
    """The `top` phrases of each language (lang, rank, phrase, a, l, r, n, score).

    `a` counts the phrase, `l` and `r` its parts at the cut with the lowest score, 2,000,000 * a / (l + r), and `n` all
    words of the language. Phrases with `inside` per cent or more of their occurrences in one longer phrase are left out.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    words, phrases, totals = phrase_counts(texts, least, shared_words)
    known = phrases.select("ids", F.col("a").alias("f")).union(words.select(F.array("id"), "n"))
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("ids", 1, F.col("k")), "tail": F.slice("ids", F.col("k") + 1, F.size("ids"))})
    cuts = cuts.join(known.select(F.col("ids").alias("head"), F.col("f").alias("l")), "head").join(known.select(F.col("ids").alias("tail"), F.col("f").alias("r")), "tail")
    # the product may need more than 64 bits
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))"))
    best = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "a", "cut.*")

    shorter = F.flatten(
        F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.size("ids") - size + 1), lambda i: F.slice("ids", i, size)))
    )
    longer = phrases.where(F.size("ids") > 2).select(F.explode(shorter).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    free = best.join(longer, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))

    order = [F.desc("score"), F.desc("a")]
    found = free.join(words.select(F.col("id").alias("first"), "lang"), F.get("ids", F.lit(0)) == F.col("first"))
    found = saved(found.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top).drop("place", "first", "longer"), "top-phrases")
    spelled = found.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("ids")
    spelled = spelled.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return found.join(spelled, "ids").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of the documents whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents", "text", "lang"))
