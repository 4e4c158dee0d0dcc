"""Tests for jobs that run sequentially against a shared output directory."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframes.plans import (
    closes,
    closes_sql,
    csv_drops,
    incremental,
    incremental_sql,
    layers,
    layers_sql,
    margins,
    portfolio_var,
    portfolio_var_sql,
)
from riskframes.sources import tables
from riskframes.streaming import replay, replay_sql
from tests.comparison import assert_matches_sql, collect_sorted_tuples
from tests.inputs import parse_utc, day, write_inputs

VAR_JOBS = [
    (portfolio_var.parametric_var, portfolio_var_sql.PARAMETRIC_VAR),
    (portfolio_var.rolling_historical_var, portfolio_var_sql.ROLLING_HISTORICAL_VAR),
    (portfolio_var.var_summary, portfolio_var_sql.VAR_SUMMARY),
    (portfolio_var.var_breach_history, portfolio_var_sql.VAR_BREACH_HISTORY),
    (portfolio_var.rolling_parametric_var, portfolio_var_sql.ROLLING_PARAMETRIC_VAR),
    (portfolio_var.historical_var, portfolio_var_sql.HISTORICAL_VAR),
]
# Each job in a sequence must return the same result as it does with an empty output directory.
JOB_SEQUENCES = {
    "contract risk twice": [
        (incremental.contract_risk_upsert, incremental_sql.CONTRACT_RISK_CHANGES)
    ]
    * 2,
    "volatility twice": [
        (incremental.gold_volatility_upsert, incremental_sql.VOLATILITY_CHANGES)
    ]
    * 2,
    "value-at-risk forwards": VAR_JOBS,
    "value-at-risk backwards": VAR_JOBS[::-1],
    "on stored prices": [
        (layers.silver_prices, layers_sql.SILVER_PRICES),
        (replay.stream_clean_prices, replay_sql.ON_TIME_PRICES),
        (closes.portfolio_risk_job, closes_sql.VAR_CLOSES),
    ],
    "on stored loads and contracts": [
        (layers.bronze_ingest, layers_sql.BRONZE_INGEST),
        (replay.stream_bronze_ingest, replay_sql.DAILY_INGESTION),
        (layers.silver_contracts, layers_sql.SILVER_CONTRACTS),
        (replay.stream_contract_risk, replay_sql.RATED_CONTRACTS),
    ],
}


@pytest.fixture(scope="module")
def sequences(spark, awkward_dir, tmp_path_factory):
    """Run all job sequences concurrently, since a single one leaves most cores idle."""

    def run_sequence(steps, output_dir):
        for job, sql in steps:
            assert_matches_sql(
                job(spark, awkward_dir, str(output_dir)), awkward_dir, sql
            )

    with ThreadPoolExecutor(len(JOB_SEQUENCES)) as pool:
        yield {
            name: pool.submit(run_sequence, steps, tmp_path_factory.mktemp("shared"))
            for name, steps in JOB_SEQUENCES.items()
        }


@pytest.mark.parametrize("name", JOB_SEQUENCES)
def test_results_are_independent_of_earlier_jobs(sequences, name):
    sequences[name].result()


def test_all_margin_jobs_respect_call_threshold(spark, awkward_dir, warehouse):
    def count_margin_calls(margins_df):
        return margins_df.filter(
            "margin_call_triggered and calculation_date = '2025-06-30'"
        ).count()

    job_args = (spark, awkward_dir, warehouse.root)
    baseline_count, lenient_count = (
        count_margin_calls(margins.book_margins(*job_args, threshold=threshold))
        for threshold in (0.05, 1.0)
    )
    assert lenient_count < baseline_count
    assert (
        margins.exposure_summary(*job_args, threshold=1.0).first().margin_calls
        == lenient_count
    )
    assert (
        count_margin_calls(margins.margin_snapshot_history(*job_args, threshold=1.0))
        == lenient_count
    )


def test_archived_lines_are_quarantined_with_original_file_names(
    spark, tmp_path, warehouse
):
    lines = [(1, "fx", "für/you 100%.csv", 1, "cut,short"), (2, "fx", "", 1, "END")]
    csv_drops.csv_load_fx(
        spark, write_inputs(tmp_path / "inputs", {"csv_lines": lines}), warehouse.root
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.FX_CSV.quarantine), "file_name"
    ) == [("",), ("für/you 100%.csv",)]
