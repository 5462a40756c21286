import json
from types import SimpleNamespace

import pytest

from clickyield import cli, folders, workspace
from clickyield.session import run_in_parallel
from tests.building import with_settings


def test_every_job_has_cli_command_and_docstring():
    parser = cli.build_parser()
    assert all(
        name in parser.format_help() and job.__doc__
        for name, job in cli.discover_jobs().items()
    )


def test_cli_accepts_json_feature_specs(spark, odd_dir, capsys):
    spec = {
        "name": "mean_os",
        "statistic": "mean",
        "keys": ["ip", "hour"],
        "column": "os",
    }
    cli.main(["spec_driven_features", odd_dir, "--specs", json.dumps(spec)])
    assert "mean_os" in capsys.readouterr().out


def test_cli_requires_output_dir_for_jobs_that_write(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["standard_features", odd_dir])
    assert "--output-dir" in capsys.readouterr().err


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with with_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with with_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    outer_dir = workspace.scratch_folder(spark)
    with workspace.scratch_scope():
        scoped_dirs = run_in_parallel(spark, workspace.scratch_folder, [spark, spark])
        assert all(folders.exists(spark, path) for path in scoped_dirs)
    assert [folders.exists(spark, path) for path in (outer_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_scratch_scope_cleanup_preserves_shipped_package(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_shipped_to", set())
    with workspace.scratch_scope():
        workspace.ship_package(spark)
    shipped_files = spark.sparkContext.listFiles
    assert shipped_files and all(folders.exists(spark, path) for path in shipped_files)
