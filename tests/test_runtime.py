"""Tests for the CLI and the shared working directory."""

from types import SimpleNamespace

import pytest

from tonemill import cli, storage
from tonemill.catalog import discover_tasks


def test_list_describes_every_task(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_tasks()
    )


@pytest.mark.parametrize(
    ("name", "table"), [("top_terms", "top_terms"), ("score_reviews", "scores")]
)
def test_run_writes_to_output_dir(spark, small_data, tmp_path, name, table):
    cli.main(["run", name, "--input", small_data, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/{table}").count() > 0


def test_run_forwards_parameters_to_task(spark, small_data, tmp_path):
    path_args = ["--input", small_data, "--output", str(tmp_path)]
    cli.main(["run", "lookup_rows", *path_args, "--parameters", '{"positions": [5]}'])
    assert [
        row.pos for row in spark.read.parquet(f"{tmp_path}/lookup_rows").collect()
    ] == [5, 5]


def test_workspace_cleans_up_its_staged_tables_on_error(spark):
    def exists_in_storage(df):
        return storage.StoragePath(spark, df.inputFiles()[0]).exists()

    with pytest.raises(ZeroDivisionError), storage.Workspace(spark) as workspace:
        first_df = workspace.stage(spark.range(3))
        second_df = workspace.stage(spark.range(4))
        result = storage.stage(second_df)
        workspace.discard(first_df)
        assert (exists_in_storage(first_df), exists_in_storage(second_df)) == (
            False,
            True,
        )
        raise ZeroDivisionError
    assert not exists_in_storage(second_df) and result.count() == 4


def test_write_table_preserves_column_names_that_need_quoting(spark, tmp_path):
    df = spark.createDataFrame([("x", 1, 2)], ["part", "a.b", "c`d"])
    written_df = storage.write_table(df, f"{tmp_path}/table", ["part"])
    assert (written_df.columns, written_df.collect()) == (df.columns, df.collect())


def _fake_cluster_session(conf):
    """Return a minimal stub of a cluster session and a list recording its checkpoint dirs."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_working_dirs_resolve_under_shared_root():
    session, checkpoint_dirs = _fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.resolve_output_dir(session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(_fake_cluster_session({})[0])
