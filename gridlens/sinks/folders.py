"""Tables that grow by whole batches: folders of Parquet files, and a manifest of those that count.

Every batch is written to folders of its own. A manifest lists the folders of the table, by kind, and the labels of the merged
batches. It is written last, under the next free version number, so a batch is either wholly in the table or not at
all; one that stops before leaves folders that no reader sees. One writer works at a time; a second one fails on the number.

When FANOUT folders of a kind have the same level, they are merged into one of the next level. So a row is rewritten only as
often as the table grows FANOUT-fold. Merged folders stay, as earlier manifests may still be read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 8
#: Batches whose folders are written in one pass.
BATCHES = 32


def _fs(spark: SparkSession, path: str):
    """The Hadoop path and file system for ``path`` (local, HDFS or an object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_manifest(spark: SparkSession, target: str) -> dict:
    """The newest manifest: its ``version``, the table's ``folders`` and the merged ``labels``."""
    folder, fs = _fs(spark, f"{target}/manifests")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
    if not versions:
        return {"version": 0, "folders": [], "labels": []}
    path, fs = _fs(spark, f"{target}/manifests/{max(versions)}.json")
    file = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
    finally:
        file.close()


def write_folder(rows: DataFrame, target: str, kind: str, level: int = 0) -> str:
    """Write rows to a new folder, which counts once a manifest lists it."""
    folder = f"{kind}/{level}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{target}/{folder}")
    return folder


def numbered(records: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """The records that meet one of the conditions, with its number as ``batch``."""
    return records.withColumn("batch", F.coalesce(*(F.when(c, n) for n, c in enumerate(conditions)))).where("batch is not null")


def write_parts(rows: DataFrame, target: str, kind: str, by: str, count: int) -> tuple[DataFrame, list[str]]:
    """Write rows once, to a new folder for each value of ``by``, a whole number under ``count``; the saved rows, and the folders."""
    folder = f"{kind}/0-{uuid.uuid4().hex}"
    path, fs = _fs(rows.sparkSession, f"{target}/{folder}")
    rows.write.mode("errorifexists").partitionBy(by).parquet(f"{target}/{folder}")
    filled = {s.getPath().getName() for s in fs.listStatus(path)}
    parts = [f"{folder}/{p}" if p in filled else write_folder(rows.drop(by).limit(0), target, kind) for p in (f"{by}={n}" for n in range(count))]
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{target}/{folder}"), parts


def read_folders(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{target}/{f}" for f in folders))


def folders_of(manifest: dict, kind: str) -> list[str]:
    return [f for f in manifest["folders"] if f.startswith(f"{kind}/")]


def commit(spark: SparkSession, target: str, manifest: dict, added: list[str], merges: dict[str, Callable[[DataFrame], DataFrame]], label: str | None = None) -> None:
    """Make ``added`` folders part of the table that ``manifest`` describes.

    ``merges`` tells per kind how the rows of several folders become those of one.
    """
    folders = [*manifest["folders"], *added]
    for kind, merge in merges.items():
        level = 0
        while len(alike := [f for f in folders if f.startswith(f"{kind}/{level}-")]) >= FANOUT:
            folders = [f for f in folders if f not in alike]
            folders.append(write_folder(merge(read_folders(spark, target, alike)), target, kind, level := level + 1))
    labels = sorted({*manifest["labels"], *([label] if label else [])})
    _publish(spark, target, {"version": manifest["version"] + 1, "folders": folders, "labels": labels})


def add_folder(rows: DataFrame, target: str, kind: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write rows to a new folder and make it part of the table."""
    manifest = read_manifest(rows.sparkSession, target)
    commit(rows.sparkSession, target, manifest, [write_folder(rows, target, kind)], {kind: merge})


def _publish(spark: SparkSession, target: str, manifest: dict) -> None:
    """Write the manifest beside its final name, then rename it, which fails if that version exists."""
    name = f"{target}/manifests/{manifest['version']}.json"
    draft, fs = _fs(spark, f"{name}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    final, _ = _fs(spark, name)
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer has committed version {manifest['version']} of {target}")
