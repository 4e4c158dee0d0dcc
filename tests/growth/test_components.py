import re

from riskframes.operators import portfolios
from tests.growth.rows import make_returns_with_gaps, holdings


def test_history_aggregation_and_salted_join_share_one_shuffle(
    spark, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(
        portfolios.collect_recent_windows(
            make_returns_with_gaps(spark), holdings(spark), 70
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(commodity_upper#\d+, _salt.*\n.*partial_collect_list",
        plan,
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(commodity_upper#\d+, _salt", plan))
        == 2
    )
