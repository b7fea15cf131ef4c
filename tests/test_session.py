"""Session helpers: partition sizing and the shared work folder."""

from __future__ import annotations

import os

from gridlens.session import checkpoint_root, fresh_work_path, input_bytes, scale_conf


def test_scale_conf_sizes_partitions():
    conf = scale_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"


def test_input_bytes_counts_files(spark, odd_dir):
    path = os.path.join(odd_dir, "conn_profiles.parquet")
    assert input_bytes(spark, path) == os.path.getsize(path)


def test_work_paths_are_fresh_and_under_the_checkpoint_root(spark):
    a, b = fresh_work_path(spark, "x"), fresh_work_path(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark)) and not os.path.exists(a)
