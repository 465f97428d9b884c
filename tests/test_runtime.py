from __future__ import annotations

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starmart.errors import LoadError
from starmart.runtime.scratch import (
    checkpointed,
    scratch_scope,
    get_scratch_root,
    spilled,
    spill_compact,
)
from starmart.runtime.session import clone_session
from starmart.runtime.threads import run_concurrently


def make_session_stub(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_stub(master, {}))


@pytest.mark.parametrize("materialise", [checkpointed, spilled])
def test_materialised_dataframe_is_unaffected_by_source_overwrite(
    spark, tmp_path, materialise
):
    scratch_root = Path(urlparse(get_scratch_root(spark)).path)
    paths_before = set(scratch_root.iterdir())
    spark.range(5).write.parquet(str(tmp_path / "input"))
    materialised_df = materialise(spark.read.parquet(str(tmp_path / "input")))
    spark.range(0).write.parquet(str(tmp_path / "input"), mode="overwrite")
    assert materialised_df.count() == 5
    assert set(scratch_root.iterdir()) - paths_before


def test_scratch_scope_deletes_only_its_own_temporary_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_df = spilled(spark.range(1))
    with scratch_scope(spark) as scope:
        (temp_df,) = run_concurrently(spark, [lambda: spilled(spark.range(2))])
        retained_dfs = [
            scope.keep(temp_df.limit(1)),
            scope.keep(spilled(spark.range(3))),
        ]
    assert [
        get_first_input_file(df).exists()
        for df in (existing_df, temp_df, *retained_dfs)
    ] == [True, False, True, True]


def test_clones_reused_session_with_different_executor_memory(spark):
    # Simulate how ``getOrCreate`` applies options to an already running session.
    options = {
        "spark.executor.memory": "3g",
        "spark.sql.shuffle.partitions": "5",
        "shop.region": "north",
    }
    reused_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    df = spill_compact(reused_session.range(3))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "5"
    assert df.sparkSession.conf.get("shop.region") == "north"
    with pytest.raises(AnalysisException, match="spark.executor.cores"):
        clone_session(reused_session, {"spark.executor.cores": "2"})


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert run_concurrently(
        spark, [lambda: (barrier.wait(), "a")[1], lambda: (barrier.wait(), "b")[1]]
    ) == ["a", "b"]


def test_run_concurrently_waits_for_remaining_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
