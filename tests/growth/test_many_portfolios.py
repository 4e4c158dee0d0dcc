"""Test that each task processes about 1,000 portfolio histories, even when many portfolios hold the same few commodities."""

import re

import pytest

from riskframes.operators import portfolios
from riskframes.plans import layers
from riskframes.plans.desk import Desk
from riskframes.sources import storage, tables
from riskframes.sources.sizing import TASK_BYTES_SETTING
from tests.inputs import parse_utc, day, write_inputs

SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
NUM_PORTFOLIOS = 5_000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Return an input directory with four tin quotes and synthetic portfolios that all hold tin."""
    names = [f"P{n}" for n in range(NUM_PORTFOLIOS)]
    rows_by_table = {
        "commodity_prices": [
            (str(day(n)), "Tin", 100.0 + n, "USD/t", "dealer", parse_utc("2025-01-01"))
            for n in range(4)
        ],
        "portfolio_weights": [(name, "Tin", 1.0) for name in names],
        "portfolios": [(name, 0.99, 1, 1e6) for name in names],
    }
    return write_inputs(tmp_path_factory.mktemp("crowded"), rows_by_table)


@pytest.fixture
def session(spark):
    """Return a session with one shuffle partition, and with auto-broadcast disabled to simulate large-table joins."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_CONF_KEY, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_salted_join_repartitions_instead_of_broadcasting(spark, crowded_dir, plan_of):
    plan = plan_of(Desk(spark, crowded_dir).portfolio_returns())
    assert not re.search(r"BroadcastHashJoin \[commodity_upper#\d+, _salt", plan)
    assert re.search(
        r"Exchange hashpartitioning\(commodity_upper#\d+, _salt.*REPARTITION_BY_NUM",
        plan,
    )


def test_zero_task_size_leaves_shuffle_partitions_unchanged(session, crowded_dir):
    session.conf.set(TASK_BYTES_SETTING, "0")
    Desk(session, crowded_dir).portfolio_returns()
    assert session.conf.get(SHUFFLE_PARTITIONS_CONF_KEY) == "1"


def test_shuffle_partitions_scale_with_silver_prices_size(
    spark, session, crowded_dir, warehouse
):
    layers.silver_prices(spark, crowded_dir, warehouse.root)
    session.conf.set(
        TASK_BYTES_SETTING,
        str(storage.size(spark, warehouse.path(tables.SILVER_PRICES)) // 5),
    )
    assert Desk(session, crowded_dir, warehouse.root).returns().count() == 4
    assert int(session.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)) >= 10
