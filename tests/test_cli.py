"""Tests for the command-line interface."""

from pathlib import Path

import pandas as pd
import pytest

from lagwright.cli import find_jobs, main


def test_runs_job_with_options_and_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "target_histogram",
            odd_dir,
            "--set",
            "bins=4",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "result").bin) == [0, 1, 2, 3]


def test_rejects_unsupported_job_argument(capsys):
    with pytest.raises(SystemExit):
        main(["time_range", "data", "--output-dir", "out"])
    assert (
        "time_range: got an unexpected keyword argument 'output_dir'"
        in capsys.readouterr().err
    )


def test_reports_missing_table_in_one_line(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["time_range", str(tmp_path)])
    (line,) = capsys.readouterr().err.splitlines()
    assert "panel_train.parquet" in line


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in find_jobs():
        assert f"  {name}\n" in usage and f"`{name}`" in readme
