from riskframes.operators.changes import compare_versions
from tests.comparison import collect_sorted_tuples
from tests.inputs import make_df


def test_compare_versions_uses_one_shuffle_and_no_joins(spark, plan_of):
    schema = "name string, day int, x double"
    before_df = make_df(spark, schema, [("a", 1, None), ("a", 2, 1.0), ("a", 3, 1.0)])
    after_df = make_df(
        spark, schema, [("a", 1, None), ("a", 2, None), ("a", 4, 1.0), ("b", 1, None)]
    )
    diff_df = compare_versions(before_df, after_df, ["name", "day"], ["x"])
    assert plan_of(diff_df).count("Exchange") == 1 and "Join" not in plan_of(diff_df)
    assert collect_sorted_tuples(diff_df, "name", "day", "change_kind") == [
        ("a", 1, "unchanged"),
        ("a", 2, "updated"),
        ("a", 4, "inserted"),
        ("b", 1, "inserted"),
    ]
