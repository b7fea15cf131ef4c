"""Substring search over a saved index, so that a search reads few texts.

The index holds the rows, in folders, and for every piece of PIECE letters the rows in which it occurs. Rows are numbered
in blocks, and a piece has one list per block, so one that every text has isn't a single long list. A search reads the
lists of the phrases' own pieces, intersects them block by block, and checks the texts of the rows that are left.
Pieces at the end of a text are shorter, so a phrase below PIECE letters is found by the pieces that start with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_work_path
from gridlens.sinks.files import snapshot

#: Letters of a piece; three fit into one number.
PIECE = 3
#: Bytes of text whose pieces are listed at a time.
SLICE_BYTES = 1_000_000
BLOCK_BITS = 14
#: Folders of rows; a search opens only those with a possible match.
FOLDERS = 1000


def _folder(row: str) -> Column:
    return F.pmod(F.shiftright(row, BLOCK_BITS), F.lit(FOLDERS)).cast("int")


def listed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every piece of some texts once, with the places of the texts that have it; rows of a block are taken together, up to SLICE_BYTES."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // SLICE_BYTES
        cuts = (np.flatnonzero((np.diff(part) > 0) | (np.diff(blocks) != 0)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(blocks)], strict=True) if len(blocks) else ():
            for names, lists in _pieces_of(batch["text"][start:end].to_pylist(), batch["place"][start:end]):
                yield pa.RecordBatch.from_pydict({"piece": pa.array(names, pa.string()), "block": np.full(len(names), blocks[start]), "places": lists})


def _pieces_of(texts: list[str], places: pa.Array) -> Iterator[tuple[list[str], pa.ListArray]]:
    """Different pieces of texts, and for each the places of the texts that have it."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    if not len(letters):
        return
    used = np.zeros(0x110000, bool)
    used[letters] = True
    base, n = int(used.sum()) + 1, len(texts)
    if base**PIECE * n >= 2**63:  # too many different letters to number pieces and texts together
        yield from _pieces_of(texts[: n // 2], places[: n // 2])
        yield from _pieces_of(texts[n // 2 :], places[n // 2 :])
        return
    # letters as numbers from 1, so that 0 stands for the end of a text
    number = np.cumsum(used)[letters]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, n))
    found = number
    for k in range(1, PIECE):
        following = np.append(number[k:], np.zeros(k, np.int64))[: len(number)]
        for before in range(1, k + 1):
            following[(ends - before)[ends >= before]] = 0
        found = found * base + following
    found = np.sort(found * n + np.repeat(np.arange(n), np.diff(ends, prepend=0)))
    found = found[np.append(True, found[1:] != found[:-1])]
    piece = found // n
    first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
    alphabet = ["", *map(chr, np.flatnonzero(used).tolist())]
    names = ["".join(alphabet[p // base**k % base] for k in range(PIECE - 1, -1, -1)) for p in piece[first].tolist()]
    yield names, pa.ListArray.from_arrays(pa.array(np.append(first, len(found)), pa.int32()), places.take(pa.array(found % n)))


def save_text_index(rows: DataFrame, text: str, path: str) -> None:
    """Save ``rows`` under ``path``, which must not exist, for searches in their column ``text``. Rows without a text are left out."""
    numbered = rows.where(F.length(text) > 0).withColumn("__row", F.monotonically_increasing_id())
    numbered.withColumn("__folder", _folder("__row")).write.partitionBy("__folder").parquet(f"{path}/rows")

    block, place = F.shiftright("__row", BLOCK_BITS), F.col("__row").bitwiseAND(2**BLOCK_BITS - 1).cast("int")
    texts = rows.sparkSession.read.parquet(f"{path}/rows").select(block.alias("block"), place.alias("place"), F.lower(text).alias("text"))
    found = texts.mapInArrow(listed_pieces, "piece string, block bigint, places array<int>")
    lists = found.groupBy("piece", "block").agg(F.flatten(F.collect_list("places")).alias("places"))
    # in order, so that a search can skip most files and parts of files
    lists.repartitionByRange("piece", "block").sortWithinPartitions("piece", "block").write.parquet(f"{path}/pieces")


def search_texts(spark: SparkSession, path: str, text: str, phrases: Iterable[str]) -> DataFrame:
    """The saved rows whose ``text`` contains a phrase, ignoring letter case, once for each such ``phrase``."""
    asked = spark.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string").select("phrase", F.lower("phrase").alias("low")).collect()
    wanted = [(r.phrase, r.low[i : i + PIECE]) for r in asked for i in range(max(1, len(r.low) - PIECE + 1))]
    if not all(piece for _, piece in wanted):
        raise ValueError("a phrase needs at least one character")
    needed = spark.createDataFrame(wanted, "phrase string, start string").distinct()
    sizes = needed.groupBy("phrase").agg(F.count("*").alias("n"))

    whole = [piece for _, piece in wanted if len(piece) == PIECE]
    kept = F.col("piece").isin(whole)
    for _, piece in wanted:
        if len(piece) < PIECE:
            kept = kept | F.startswith("piece", F.lit(piece))
    starts = F.array_distinct(F.array(*(F.left("piece", F.lit(n)) for n in range(1, PIECE + 1))))
    lists = spark.read.parquet(f"{path}/pieces").where(kept).withColumn("start", F.explode(starts))
    # as many rows as the phrases have letters
    lists = lists.join(F.broadcast(needed.join(sizes, "phrase")), "start").groupBy("phrase", "n", "block").agg(F.collect_list("places").alias("lists"))
    in_all = F.when(F.size("lists") == F.col("n"), F.reduce("lists", F.get("lists", F.lit(0)), F.array_intersect))
    places = F.when(F.col("n") == 1, F.array_distinct(F.flatten("lists"))).otherwise(in_all)
    possible = lists.select("phrase", "block", F.explode(places).alias("place")).select("phrase", (F.shiftleft("block", BLOCK_BITS) + F.col("place")).alias("__row"))
    possible = snapshot(possible, fresh_work_path(spark, "possible-matches"))

    folders = [r[0] for r in possible.select(_folder("__row")).distinct().collect()]
    rows = spark.read.parquet(f"{path}/rows").where(F.col("__folder").isin(folders)).drop("__folder")
    return rows.join(possible, "__row").where(F.contains(F.lower(text), F.lower("phrase"))).drop("__row")
