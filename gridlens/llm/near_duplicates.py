"""Near-duplicate documents: sets of word shingles whose Jaccard similarity reaches a threshold.

1. Each text becomes its set of shingles, MinHash samples of the set, band keys made of some samples each, and an odd
   sketch: a bitmap in which every sample flips one bit. Texts with equal sets are represented by one of them.
2. Sets that share a band key meet in a block. Each key has a star: its members around the smallest id. Small stars
   share a block and large ones are cut into blocks that meet pairwise, so no task holds a whole group of copies.
3. In a block, the set bits of two sketches' XOR tell how many samples differ. Only texts with a partner that may reach the
   threshold are then sent to the block, and compared on their full sets. A block returns a spanning forest of its links,
   not the pairs.
4. The components of all links are the groups.

Two sets at a similarity of 0.8 miss each other in all bands with a probability of 3 in a million; more similar ones
do so less often. Texts that are null or without words have an empty set and stand alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.shingles import mixed, shingle_sets
from gridlens.llm.stars import blocks_of_shared_keys, first_of_group
from gridlens.llm.tables import mostly_wanted, read_table, saved

BANDS, ROWS = 32, 5
SKETCH_BITS = 256
#: The sketch may understate a similarity; pairs this far below the threshold are still compared in full.
MARGIN = 0.3
#: Shingles that a block holds about.
BLOCK_SHINGLES = 1_000_000
#: Characters whose shingles are sampled at a time.
TEXT_BLOCK = 1_000_000
FEATURES = "struct<n_shingles: bigint, set_id: binary, bands: array<bigint>, sketch: binary>"


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= TEXT_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def set_features(texts: list[str | None], size: int) -> pa.StructArray:
    """Size, digest, band keys and odd sketch of each text's set of shingles."""
    seeds = np.random.default_rng(5).integers(0, 2**32, (2, BANDS * ROWS), np.uint64).astype(np.uint32)
    counts, digests, bands, sketches = [], [], [], []
    for block in _blocks(texts):
        runs, text = shingle_sets(block, size)
        count = np.bincount(text, minlength=len(block))
        ends = np.cumsum(count)
        counts.append(count)
        digests += (hashlib.blake2b(runs[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends - count, ends, strict=True))
        some = np.flatnonzero(count)
        starts, short = (ends - count)[some], (runs >> np.uint64(32)).astype(np.uint32)
        samples = np.zeros((len(block), BANDS * ROWS), np.uint64)
        for k, (step, flip) in enumerate(seeds.T):
            values = (short ^ flip) * (step | np.uint32(1))
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            samples[some, k] = np.minimum.reduceat(values, starts) if len(some) else 0
        keyed = mixed(samples + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)))
        band = keyed.reshape(len(block), BANDS, ROWS)[:, :, 0].copy()
        for i in range(1, ROWS):
            band = mixed(band * np.uint64(3) + keyed.reshape(len(block), BANDS, ROWS)[:, :, i])
        bands.append(band.view(np.int64))
        bit = (keyed % np.uint64(SKETCH_BITS)).astype(np.int64) + SKETCH_BITS * np.arange(len(block))[:, None]
        odd = np.bincount(bit.ravel(), minlength=SKETCH_BITS * len(block)).reshape(-1, SKETCH_BITS) & 1
        sketches += (row.tobytes() for row in np.packbits(odd.astype(np.uint8), axis=1))
    keys = np.concatenate(bands).ravel() if bands else np.empty(0, np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            pa.array(digests, pa.binary()),
            pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, keys),
            pa.array(sketches, pa.binary()),
        ],
        ["n_shingles", "set_id", "bands", "sketch"],
    )


def most_odd_bits(similarity: float) -> int:
    """The set bits expected in the XOR of the sketches of two sets of that similarity."""
    flips = 2 * (1 - similarity) * BANDS * ROWS
    return round(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips))


def alike(sketches: list[bytes], threshold: Fraction) -> np.ndarray:
    """Which pairs of sketches may belong to sets that reach the threshold; each is like itself."""
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    apart = sum(np.bitwise_count(bits[:, None, i] ^ bits[None, :, i]).astype(np.int16) for i in range(bits.shape[1]))
    return apart <= most_odd_bits(float(threshold) - MARGIN)


def linked_groups(texts: list[str], sketches: list[bytes], size: int, threshold: Fraction) -> np.ndarray:
    """For each text of a block, the first text of its group, where links reach the threshold on the full sets."""
    near = alike(sketches, threshold)
    runs, text = shingle_sets(texts, size)
    count = np.bincount(text, minlength=len(texts))
    # only shingles that several sets have can count; their incidence is multiplied in slices
    _, code, often = np.unique(runs, return_inverse=True, return_counts=True)
    shared = often[code] > 1
    code, text = (np.cumsum(often > 1) - 1)[code[shared]], text[shared]
    order = np.argsort(code, kind="stable")
    code, text = code[order], text[order]
    both = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        part = slice(*np.searchsorted(code, [start, start + 4096]))
        incidence = np.zeros((len(texts), 4096), np.float32)
        incidence[text[part], code[part] - start] = 1
        both += incidence @ incidence.T
    both = both.astype(np.int64)
    union = count[:, None] + count[None] - both
    link = near & (threshold.denominator * both >= threshold.numerator * union) & (both > 0)
    return first_of_group(len(texts), *np.nonzero(np.triu(link, 1)))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, threshold: str = "0.8") -> DataFrame:
    """Per row of `docs`: `n_shingles`, and `component_id`, the smallest key of its group of near-duplicates.

    `key` must be unique and an integer. Two texts are linked when the Jaccard similarity of their sets of `size`-word
    shingles is at least `threshold`; groups are the components of those links.
    """

    @F.arrow_udf(FEATURES)
    def features(texts: pa.Array) -> pa.Array:
        return set_features(texts.to_pylist(), size)

    limit = Fraction(threshold)
    sets = saved(docs.select(F.col(key).alias("id"), features(text).alias("f")).select("id", "f.*"), "shingle-sets")
    first = saved(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first")), "equal-sets")
    distinct = sets.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    members = distinct.select(F.explode("bands").alias("key"), "id")
    blocks = blocks_of_shared_keys(members, sets.select("id", F.col("n_shingles").alias("size")), BLOCK_SHINGLES)

    def near_sketches(rows: pa.Table) -> pa.Table:
        """The rows of a block that have a partner with a sketch like their own."""
        near = alike(rows["sketch"].to_pylist(), limit)
        return rows.select(["block", "id"]).filter(pa.array(near.sum(axis=1) > 1))

    blocks = saved(blocks.join(sets.select("id", "sketch"), "id").groupBy("block").applyInArrow(near_sketches, "block string, id bigint"), "near-sketches")

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        order = np.argsort(ids)
        ids, rows = ids[order], rows.take(order)
        group = linked_groups(rows["text"].to_pylist(), rows["sketch"].to_pylist(), size, limit)
        joined = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"a": ids[joined], "b": ids[group[joined]]})

    texts = mostly_wanted(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", blocks)
    found = texts.join(blocks.join(sets.select("id", "sketch"), "id"), "id")
    links = saved(found.groupBy("block").applyInArrow(compare, "a bigint, b bigint"), "links")
    groups = connected_components(links)
    return (
        sets.select("id", "set_id", "n_shingles")
        .join(first, "set_id", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of documents that share at least 80% of its word pairs, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents", "doc_id", "text"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
