from pathlib import Path
from unittest.mock import Mock

import pytest

from kerbstone.filesystem import SharedPath
from kerbstone.runtime import run_concurrently, create_scratch_dir, get_shared_dir
from kerbstone.sources.database import embedded_database
from tests.support import InjectedFailure, stop


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    assert get_shared_dir(session("yarn", "hdfs:///scratch")) == "hdfs:///scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master, None))
    with pytest.raises(RuntimeError, match="supply a database"):
        with embedded_database(session(master, None)):
            pass


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_dir(session("local[4]", None))).is_dir()


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = create_scratch_dir(spark, "test")
    second = create_scratch_dir(spark, "test")
    assert first != second
    assert first.startswith(get_shared_dir(spark))


def test_existing_dir_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        SharedPath(spark, str(tmp_path)).make_temporary_folder()


def test_concurrent_jobs_preserve_order_and_propagate_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "night shift")
    results = run_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(12)
    )
    assert results == [(n, "night shift") for n in range(12)]
    with pytest.raises(InjectedFailure):
        run_concurrently(spark, stop, range(2))
