"""Tests for scratch directories, checkpoints and session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from registry_mart.session import overridden, run_concurrently, clone_session
from registry_mart.workspace import (
    checkpoint,
    create_scratch_dir,
    shared_folder,
    checkpoint_to_parquet,
)
from tests.support.runs import get_data_file_mtimes


def test_scratch_dirs_are_unique_and_created_in_shared_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first_dir, second_dir = (
        Path(create_scratch_dir(session, "trial")) for _ in range(2)
    )
    assert set(tmp_path.iterdir()) == {first_dir, second_dir}


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_checkpoint_is_written_to_disk(spark):
    checkpointed_df = checkpoint(spark.range(10))
    assert checkpointed_df.count() == 10
    assert get_data_file_mtimes(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    )


def test_config_is_restored_after_error(spark):
    config = {"spark.sql.shuffle.partitions": "3", "spark.registry_mart.unset": "1"}
    with pytest.raises(KeyError), overridden(spark, config):
        raise KeyError
    assert [spark.conf.get(key, None) for key in config] == ["8", None]


def test_concurrent_action_completes_when_another_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        cloned_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (cloned_session, spark)
    ] == ["false", "true"]


def test_parquet_checkpoint_preserves_dotted_and_duplicate_column_names(spark):
    checkpointed_df = checkpoint_to_parquet(
        spark.sql("SELECT 1 AS `a.b`, 2 AS same, 3 AS same")
    )
    assert (checkpointed_df.columns, checkpointed_df.collect()) == (
        ["a.b", "same", "same"],
        [(1, 2, 3)],
    )
