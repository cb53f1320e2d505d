"""Tests for the CLI and the shared workspace directory."""

from types import SimpleNamespace

import pytest

from cohortgate import cli, files, workspace


def test_cli_runs_job_with_typed_options(spark, small_dir, tmp_path):
    options = ["--output", f"{tmp_path}/out", "--release-date", "2020-03-01"]
    options += ["--result", f"{tmp_path}/result"]
    assert cli.main(["release_genomes_only", small_dir, *options]) == 0
    assert (tmp_path / "out/Cedar-genomes/2020-03-01/_COMPLETE").exists()
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_refused_release_sets_exit_code(spark, awkward_dir, capsys):
    assert cli.main(["release_with_excluded_extracts", awkward_dir]) == cli.REFUSED
    assert "Birch is not released" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def _make_fake_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_folder(
            _make_fake_session({"spark.checkpoint.dir": "hdfs:/c/"})
        )
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(_make_fake_session({}))


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, n_even = workspace.materialize_counted(
        spark.range(5), "id % 2 = 0"
    )
    folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert n_even == 3 and all(folder in path for path in materialized_df.inputFiles())


def test_discard_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = workspace.materialize(spark.range(5))
    paths = [df.inputFiles()[0] for df in (input_df, materialized_df)]
    workspace.discard(input_df, materialized_df)
    assert [files.exists(spark, path) for path in paths] == [True, False]
