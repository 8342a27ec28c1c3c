"""Work folders: under the checkpoint root, fresh per run."""

from __future__ import annotations

from meridian.session import checkpoint_root, fresh_dir, path_exists, table_path


def test_fresh_dirs_are_unique_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)
    spark.range(3).write.parquet(a)
    assert path_exists(spark, a)


def test_table_path():
    assert table_path("/data/tables/", "matches") == "/data/tables/matches.parquet"
