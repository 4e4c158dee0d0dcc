import pytest

from riskframes.llm import queries, queries_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_copies, queries_sql.NEAR_COPIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)
