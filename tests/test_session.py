"""Tests for shared storage, scoped Spark settings and size-based broadcast joins."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logweir import session
from logweir.operators import joins
from logweir.session import (
    materialize_with_metrics,
    create_scratch_folder,
    settings,
    shared_folder,
    staged,
)
from logweir.sources import filesystem


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    folders = {create_scratch_folder(spark, "trial") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(shared_folder(spark)) and filesystem.is_folder(spark, folder)
        for folder in folders
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert shared_folder(cluster_session) == "hdfs:///shared"


def test_staging_cleans_up_only_its_own_files_on_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other").write_text("stays")
    with pytest.raises(KeyError), staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
        assert len(list(tmp_path.iterdir())) == 2
        raise KeyError
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]


def test_metrics_are_collected_during_checkpointing(spark):
    checkpointed_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_settings_are_restored_on_exit(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.logweir.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.logweir.unset", None) is None


def test_broadcast_depends_on_byte_size_not_row_count(
    spark, unusual_session, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    for text_length, should_broadcast in ((10, True), (5000, False)):
        lookup_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), text_length))
        for right_df in (
            joins.broadcast_if_small(lookup_df),
            joins.as_lookup(lookup_df),
        ):
            spark.range(100).join(right_df, "id").explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == should_broadcast
