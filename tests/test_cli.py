import csv
import re
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from bookwarden.cli import build_parser, find_jobs, main

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job_as_a_command():
    help_text = build_parser().format_help()
    assert {
        "dq_scorecard",
        "stream_loss_ratio",
        "generate_warehouse",
    } <= find_jobs().keys()
    assert all(name in help_text for name in find_jobs())
    assert "read_table" not in find_jobs()


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"\[`(\w+)`\]", (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    )
    assert sorted(documented_jobs) == list(find_jobs())


def test_options_are_parsed_as_job_parameter_types():
    history_args = build_parser().parse_args(
        ["dq_history", "book", "--run-dates", "2026-01-01", "--first-run-id", "4"]
    )
    assert (history_args.run_dates, history_args.first_run_id, history_args.target) == (
        [date(2026, 1, 1)],
        4,
        None,
    )
    results_args = build_parser().parse_args(
        ["dq_results", "book", "--checked-at=2026-07-01T08:00", "--as-of=2026-07-02"]
    )
    assert (results_args.checked_at, results_args.as_of) == (
        datetime(2026, 7, 1, 8, tzinfo=UTC),
        date(2026, 7, 2),
    )


def test_generate_validate_and_publish_end_to_end(target, capsys):
    main(["generate_warehouse", target, "--customers", "400", "--policies", "500"])
    assert "|policies  |513 " in capsys.readouterr().out
    main(["dq_scorecard", target, "--target", target, "--as-of", "2026-07-01"])
    assert "Monthly premium is positive" in capsys.readouterr().out.splitlines()[3]
    main(["metric_views_publish", target, "--target", target, "--show", "500"])
    assert "overall_loss_ratio_pct" in capsys.readouterr().out


def test_export_preserves_text_and_never_overwrites(source, tmp_path):
    # Synthetic malformed value with a quote and leading and trailing spaces.
    book = source(customers=[{"province": ' "Gauteng '}])
    output_dir = tmp_path / "export"
    command = ["province_repair", book, "--output", str(output_dir), "--format", "csv"]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    [csv_path] = output_dir.glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines()))[1:] == [
        [' "Gauteng ', "1", "Gauteng", "1"]
    ]


def test_invalid_source_exits_with_one_line_error(tmp_path):
    with pytest.raises(SystemExit, match="holds no table policies"):
        main(["lapse_rate", str(tmp_path)])
