"""Reading the text tables of a data directory, saving steps on the way, and taking large batches in parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_work_path
from gridlens.sinks.files import snapshot

KEY_BITS = 2**26


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """`<data_dir>/<name>.parquet`, reduced to `columns` when any are given."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the shared work folder and read from there.

    Later steps don't repeat the work when an executor is lost, and Spark plans them by the table's real size.
    """
    return snapshot(df, fresh_work_path(df.sparkSession, name))


def mostly_wanted(docs: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """`docs` without most of the rows whose `key` isn't an `id` of `wanted`, and with all whose key is.

    What is sent to all tasks is a set of KEY_BITS bits, whatever the size of `wanted`. So large rows that would find no
    partner in a join needn't be shuffled.
    """

    def place(c: str) -> Column:
        return F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(KEY_BITS))

    bits = wanted.select(place("id").alias("p")).selectExpr("shiftright(p, 6) as __word", "shiftleft(1L, cast(p & 63 as int)) as bit").groupBy("__word").agg(F.bit_or("bit").alias("__bits"))
    # KEY_BITS / 64 rows at most
    marked = docs.withColumn("__place", place(key)).join(F.broadcast(bits), F.shiftright("__place", 6) == F.col("__word"))
    return marked.where("shiftright(__bits, cast(__place & 63 as int)) & 1 = 1").select(docs.columns)


def slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Runs of rows whose texts have about `size` bytes; a longer text ends its run."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(texts)])
