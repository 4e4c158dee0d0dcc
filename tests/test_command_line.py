from datetime import date

from riskframes.__main__ import build_parser, discover_jobs, main
from tests.inputs import parse_utc


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert {"risk_refresh_job", "book_margins", "stream_clean_prices"} <= set(
        discover_jobs()
    )
    assert all(name in help_text for name in discover_jobs())


def test_options_match_job_parameters():
    options = build_parser().parse_args(
        ["margin_snapshot_history", "in", "--dates", "2025-01-31", "2025-02-28"]
    )
    assert (options.output_dir, options.dates) == (
        None,
        [date(2025, 1, 31), date(2025, 2, 28)],
    )


def test_parses_cutoff_as_utc():
    options = build_parser().parse_args(
        ["margin_model_scoring", "in", "--cutoff", "2024-07-01"]
    )
    assert options.cutoff == parse_utc("2024-07-01")


def test_runs_job_and_saves_result(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("riskframes.__main__.build_session", lambda _: spark)
    main(
        [
            "market_snapshot",
            awkward_dir,
            "--as-of",
            "2024-05-01",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).filter(
        "code = 'USD'"
    ).first().quote_date == date(2024, 5, 1)
