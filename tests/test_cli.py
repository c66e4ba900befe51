"""Tests for the command-line interface."""

import pytest

from dimhistory.catalog import discover_jobs
from dimhistory.cli import main
from tests.support import collect_sorted_tuples


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_describe_shows_parameters(capsys):
    main(["describe", "scd_rollback"])
    assert "--set year=2010" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_result(spark, small_data, tmp_path):
    path_args = [
        "--data",
        small_data,
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--output",
        f"{tmp_path}/result",
    ]
    main(["run", "scd_rollback", *path_args, "--set", "year=1995"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "max(end_year)"
    ) == [(1995,)]
    assert (tmp_path / "warehouse/actors_scd").is_dir()


@pytest.mark.parametrize(
    "extra", [["--set", "season=1"], ["--set", "year"], ["--warehouse", "somewhere"]]
)
def test_run_rejects_unsupported_parameters(small_data, extra):
    with pytest.raises(SystemExit):
        main(["run", "actor_history_elements", "--data", small_data, *extra])


def test_rejected_load_prints_one_line_error(spark, small_data, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "run",
                "actors_scd_upsert_year",
                "--data",
                small_data,
                "--set",
                "year=2021",
            ]
        )
    assert (
        "refused: actors_scd needs period 2019 before 2021" in capsys.readouterr().err
    )
