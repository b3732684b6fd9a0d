"""Test extracts, the ledger journal and the append-only stores."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from billrelay.runtime import (
    ScratchSpace,
    run_in_parallel,
    materialize,
    materialized,
    new_scratch_path,
    workspace,
)
from billrelay.sources import lease
from billrelay.sources.extracts import Extracts
from billrelay.sources.layout import SchemaMismatch
from billrelay.sources.stores import StagingStore


def test_schema_mismatch_reports_missing_columns_and_wrong_types(spark, tmp_path):
    spark.sql("SELECT 'staff' AS kind, 7 AS code, '' AS name").write.parquet(
        str(tmp_path / "code_lists.parquet")
    )
    with pytest.raises(
        SchemaMismatch,
        match="code should be string but is int; dydm_si21 .* is missing",
    ):
        Extracts(spark, str(tmp_path))["code_lists"]


def test_open_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StagingStore.open(spark, str(tmp_path))


def test_materialized_writes_to_shared_scratch_dir_and_cleans_up(spark):
    with materialized(spark.range(5)) as df:
        output_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert (
            output_dir.parent.name == Path(new_scratch_path(spark, "other")).parent.name
        )
        assert df.count() == 5
    assert not output_dir.exists() and output_dir.parent.exists()


def test_scratch_removes_only_its_own_superseded_tables(spark, tmp_path):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    spark.range(1).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    with ScratchSpace(spark) as scratch:
        intermediate_df = scratch.keep(input_df, instead_of=input_df)
        result_df = scratch.hand_over(
            scratch.keep(intermediate_df, instead_of=intermediate_df)
        )
        assert not exists(intermediate_df)
    assert exists(input_df) and exists(result_df)


def test_workspace_cleans_up_only_data_materialized_in_its_scope(spark):
    external_df = materialize(spark.range(1))
    with workspace(spark):
        workspace_dfs = [
            materialize(spark.range(1)),
            *run_in_parallel(spark, [lambda: materialize(spark.range(1))]),
        ]
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (external_df, *workspace_dfs)
    ]
    assert files_exist == [True, False, False]


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}), "step")


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(10).count())]
        )
    assert counts == [10]
