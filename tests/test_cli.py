"""Test the CLI commands against CSV files on disk. The export data is synthetic."""

import pytest

from playtally.cli import main
from playtally.plans.listing import discover_jobs
from playtally.schemas import CSV_HEADER
from playtally.storage.tables import read_published


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    lines = [
        f"{n},Game {n},Orb,200{n % 3},Kart,Studio {n % 4},0,0,0,0,{n % 4}"
        for n in range(30)
    ]
    path.write_text(
        "\n".join([",".join(CSV_HEADER[:-1]), *lines, "30,Undated,Orb,N/A,Opera"])
    )
    return ["--export", str(path)]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_stages_run_individually_and_end_to_end(spark, run, export, tmp_path):
    common_args = [
        "--home",
        str(tmp_path / "home"),
        "--table",
        "command_line.predictions",
    ]

    def count_predictions():
        return spark.table("command_line.predictions").count()

    run("train", *export, *common_args)
    run(
        "publish",
        *export,
        *common_args,
        "--sample-seed",
        "1",
        "--time",
        "2025-05-01 10:00:00",
    )
    run("score", *common_args, "--once")
    assert count_predictions() == 10
    assert run("console", *common_args, "--once").count("2025-05-01 10:00:00") == 10
    assert "prediction_text" in run("live-report", *common_args)

    run("publish", *export, *common_args)
    assert run("run", *export, *common_args).count("Game ") == 25
    assert count_predictions() == 40
    run("score", *common_args, "--once", "--reset")
    assert count_predictions() == 40


def test_market_report_is_printed_or_written(run, export, folder):
    stdout = run("market-report", *export, "--genre", "Kart")
    assert "$43M" in stdout and "Undated" not in stdout
    run("market-report", *export, "--output", folder.uri)
    assert read_published(folder / "cards").count() == 3


def test_job_accepts_options_and_writes_output(run, awkward_dir, folder):
    run(
        "job",
        "genre_selection",
        "--data",
        awkward_dir,
        "--genre",
        "Kart",
        "--output",
        folder.uri,
    )
    assert {row.genre for row in read_published(folder).collect()} == {"Kart"}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_missing_model_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["score", "--home", str(tmp_path), "--once"]) == 1
    assert "Train one first" in capsys.readouterr().err
