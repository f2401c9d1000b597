"""End-to-end tests for the CLI."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import quizcrate
from quizcrate.cli import main
from tests.helpers import read_files, unzip


def test_export_from_another_working_directory(small_bank, tmp_path):
    """Simulate a cluster, where the package is not already on the workers' import path."""
    small_bank.lay_out(tmp_path / "snapshot")
    (tmp_path / "images").mkdir()
    for row in small_bank.rows("FROM asset WHERE content IS NOT NULL"):
        (tmp_path / "images" / row["asset_name"]).write_bytes(row["content"])
    repo_root = str(Path(quizcrate.__file__).parents[1])
    script = f"import runpy, sys; sys.path.append({repo_root!r}); runpy.run_module('quizcrate')"
    args = (
        "export --snapshot snapshot --images images --output out --more-than 9".split()
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[4] --conf spark.ui.enabled=false pyspark-shell"
    )

    result = subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        timeout=600,
    )

    assert result.returncode == 0, result.stderr.decode()
    assert b"created: 4" in result.stdout
    assert unzip(tmp_path / "out/zipped/ada.zip") == read_files(
        tmp_path / "out/unzipped/ada"
    )
    assert set(read_files(tmp_path / "out/unzipped/ada/images")) == {
        "fig-1.png",
        "_x-3.png",
        "empty-4.png",
    }


@pytest.fixture
def run(small_bank, tmp_path, capsys):
    """Provide a function that runs a CLI command on the small bank and returns its exit code and stdout lines."""

    def run_command(*command):
        exit_code = main(
            [
                *map(str, command),
                "--tables",
                str(small_bank.folder),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        return exit_code, capsys.readouterr().out.splitlines()

    return run_command


def test_verify_repair_and_import(run, tmp_path, capsys):
    assert run("verify") == (1, ["absent: 3"])
    assert run("export", "--no-folders", "--only", tmp_path / "out/export_again") == (
        0,
        ["created: 3"],
    )
    assert run("verify") == (0, ["ok: 3"])
    assert (
        main(
            [
                "import",
                "--archives",
                str(tmp_path / "out/zipped"),
                "--output",
                str(tmp_path / "tables"),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines() == ["imported: 3", "quarantined: 0"]


@pytest.mark.parametrize(
    "command, printed",
    [
        ("volumes --records 5", ["volumes: 6"]),
        ("documents --more-than 12", ["documents: 1"]),
        ("profiles", ["inserted: 3"]),
        ("records --from-month 2024-01", ["2024-01: 2"]),
        ("mailing-list", ["email: 1", "none: 2"]),
    ],
)
def test_commands_print_output_counts(run, command, printed):
    assert run(*command.split()) == (0, printed)


def test_stream_processes_available_data_and_stops(run, spark, small_bank, tmp_path):
    small_bank.snapshot["challenge_item"].write.parquet(
        str(tmp_path / "feeds/challenge_item")
    )
    assert run("stream", "placement_intake", "--feeds", tmp_path / "feeds") == (0, [])
    assert spark.read.parquet(str(tmp_path / "out/accepted")).count() == 4


def test_named_query_writes_parquet(spark, small_bank, tmp_path):
    assert (
        main(
            [
                "query",
                "owner_profiles",
                "--tables",
                str(small_bank.folder),
                "--output",
                str(tmp_path / "q"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "q")).count() == 3


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["clean", "--snapshot", str(tmp_path), "--output", str(tmp_path / "out")])
    assert "app_user" in capsys.readouterr().err
