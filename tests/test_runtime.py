"""Test checkpoint directories, cleanup of intermediate data and default session settings."""

from types import SimpleNamespace

import pytest

from quizcrate.runtime import (
    checkpoint,
    default_settings,
    job_scope,
    materialize,
    scratch_tables,
    shared_folder,
)


def create_fake_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda folder: checkpoint_dirs.append(
            f"file:{folder}/application-{len(checkpoint_dirs)}"
        ),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_configured_checkpoint_dir_is_set_once_and_reused():
    session = create_fake_session("yarn", "/mnt/shared/")
    assert [shared_folder(session).uri for _ in range(2)] == [
        "file:///mnt/shared/application-1"
    ] * 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_fake_session(master))


def test_scratch_tables_are_deleted_on_exit(spark):
    before = set(shared_folder(spark).children())
    with scratch_tables(spark) as write_scratch_table:
        assert write_scratch_table(spark.range(3)).count() == 3
    assert set(shared_folder(spark).children()) == before


def test_job_scope_deletes_only_its_own_checkpoints_and_tables(spark):
    existing_df = checkpoint(spark.range(2))
    shared_dir = shared_folder(spark)
    before = set(shared_dir.walk())
    with job_scope(spark):
        assert (
            materialize(checkpoint(spark.range(3))).count() == 3
            and set(shared_dir.walk()) > before
        )
    assert set(shared_dir.walk()) == before and checkpoint(existing_df).count() == 2


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(name) for name in defaults] == ["3", "7"]
    assert [spark.conf.get(name, None) for name in defaults] == ["3", None]
