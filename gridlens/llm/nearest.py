"""Approximate nearest neighbours by collision counting.

Vectors are dealt into blocks. A block projects its vectors on random lines and keeps one sorted array per line. Around
a query's own projections, a window on every line widens step by step, so each step reads only the entries that
the last one had not reached. A vector that has fallen into the windows of half of the lines is compared exactly.
The search ends when vectors nearer than the best ones found so far would almost surely have been met.

Every vector is indexed. Null vectors, zero vectors and those with null or non-finite components take no part, and
vectors of different lengths are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import read_table

LINES = 64
#: A vector at distance s falls into a window of half-width s * REACH on 5 lines of 8; half of the lines are enough.
REACH = 0.887
GROWTH = 1.25
#: Widths looked up at a time. The first is an eighth of the places' spread or more, so the last is over three times it.
WIDTHS = 16
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


class SortedLines:
    """The sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(3).normal(size=(vectors.shape[1], lines))
        places = (vectors @ self.lines).T
        order = np.argsort(places, axis=1)
        self.places, self.order = np.take_along_axis(places, order, axis=1), list(order)
        self.spread = self.places.std()

    def windows(self, center: np.ndarray) -> Iterator[tuple[float, list[int], list[int]]]:
        """Ever wider windows around `center`, the first one empty: the half-width, and the start and end on every line."""
        low = np.array([p.searchsorted(c) for p, c in zip(self.places, center, strict=True)])
        yield 0.0, low.tolist(), low.tolist()
        width = np.abs(np.take_along_axis(self.places, np.clip(low, 0, len(self.ids) - 1)[:, None], axis=1)[:, 0] - center).mean() + self.spread / 8
        width = width or np.finfo(float).tiny
        while True:
            widths = np.cumprod([width] + [GROWTH] * (WIDTHS - 1))
            edges = np.concatenate([-widths[::-1], widths])
            found = np.array([p.searchsorted(c + edges) for p, c in zip(self.places, center, strict=True)]).T.tolist()
            yield from zip(widths.tolist(), found[WIDTHS - 1 :: -1], found[WIDTHS:], strict=True)
            width = widths[-1] * GROWTH

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the `k` nearest vectors found, other than the query's own."""
        hits, pending = np.zeros(len(self.ids), np.int64), self.ids != query_id
        best, distance = np.zeros(k, np.int64), np.full(k, np.inf)
        windows = self.windows(query @ self.lines)
        _, low, high = next(windows)
        for width, start, end in windows:
            new = [o[a:b] for o, a, b in zip(self.order, start, low, strict=True)] + [o[a:b] for o, a, b in zip(self.order, high, end, strict=True)]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            low, high = start, end
            met = np.flatnonzero(pending & (2 * hits >= len(self.order)))
            pending[met] = False
            apart = np.sqrt(((self.vectors.take(met, axis=0) - query) ** 2).sum(axis=1))
            near = apart <= distance[-1]
            rows, apart = np.append(best, met[near]), np.append(distance, apart[near])
            first = np.lexsort((self.ids[rows], apart))[:k]
            best, distance = rows[first], apart[first]
            if not pending.any() or distance[-1] * REACH <= width:
                break
        found = np.isfinite(distance)
        return self.ids[best[found]], distance[found]


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, `key`, score): the `k` nearest `vectors` of each query by Euclidean distance, nearest first.

    Both tables have an integer `key`, unique in each, and an array `vector`. A row is no neighbour of a query with its own key. Ties go to the
    smaller key. Every block of queries meets every block of vectors, and each pair of blocks is one group.
    """

    def prepared(table: DataFrame) -> DataFrame:
        return table.where(usable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("size"))

    points, asked = prepared(vectors), prepared(queries)
    parts = max(1, -(-points.count() // BLOCK_VECTORS))
    turns = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        return table.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    def search(questions: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(block) and len(questions):
            matrix = [np.stack(t["v"].to_numpy()) for t in (block, questions)]
            lines = SortedLines(block["id"].to_numpy(), matrix[0])
            found = [(q, *lines.search(q, v, k)) for q, v in zip(questions["id"].to_pylist(), matrix[1], strict=True)]
        return pa.table(
            {
                "query_id": pa.array([q for q, ids, _ in found for _ in ids], pa.int64()),
                "id": pa.array([i for _, ids, _ in found for i in ids], pa.int64()),
                "score": pa.array([s for *_, scores in found for s in scores], pa.float64()),
            }
        )

    groups = ("size", "part", "turn")
    left = dealt(asked, "turn", turns, "part", parts).groupBy(*groups)
    right = dealt(points, "part", parts, "turn", turns).groupBy(*groups)
    found = left.cogroup(right).applyInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
