"""Tests for query plan properties that determine scalability on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from riskframes.operators.joins import lookup_join, salted_join
from riskframes.plans import margins, market_risk, physical_risk, portfolio_var
from riskframes.plans.desk import Desk

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact table in which a third of the rows share one join key."""
    return spark.range(0, 90_000, numPartitions=16).withColumn(
        "k", expr("if(id % 3 = 0, 0, id % 1000)")
    )


def test_quotes_are_partially_deduplicated_before_first_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(Desk(spark, awkward_dir).unit_var())
    assert plan.count("Exchange") == 2
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])


def test_lookup_join_splits_skewed_partition_when_lookup_is_not_broadcast(
    spark, configure, plan_of, hot_facts
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    lookup = spark.range(5_000).groupBy((col("id") % 1000).alias("k")).count()
    joined = lookup_join(hot_facts, lookup, "k")
    assert len(joined.collect()) == 90_000
    assert "skew=true" in plan_of(joined)


def test_salted_join_distributes_hot_key_across_partitions(spark, configure, hot_facts):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    lookup = spark.range(3_000).selectExpr("id % 1000 as k", "id as value")
    partition_counts = (
        salted_join(hot_facts, lookup, "k", spread_by="id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts.agg(F.max("count") / F.sum("count")).first()[0] < 0.2


def test_scan_uses_date_filter_pushdown_and_column_pruning(
    spark, awkward_dir, configure, plan_of
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    snapshot_plan = plan_of(margins.market_snapshot(spark, awkward_dir))
    assert "LessThanOrEqual(price_date,2025-06-30)" in snapshot_plan
    assert "open_usd" not in snapshot_plan
    assert "GreaterThanOrEqual(date,2025-05-31)" in plan_of(
        market_risk.fx_rate_summary(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        market_risk.ewma_volatility,
        market_risk.metal_proxy_betas,
        physical_risk.contract_entry_risk,
        physical_risk.physical_book_daily_pnl,
        portfolio_var.var_backtest,
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, awkward_dir, plan_of, job):
    assert not re.search(
        r"Cartesian|NestedLoop|Python|InArrow|InPandas",
        plan_of(job(spark, awkward_dir)),
    )
