from riskframes.operators.changes import get_changed_keys
from riskframes.sources.storage import materialize
from tests.comparison import collect_sorted_tuples
from tests.inputs import make_df


def test_get_changed_keys_detects_null_swapped_between_columns(spark):
    stored_df = make_df(
        spark,
        "id string, x int, y int",
        [("same", 1, None), ("moved", 1, None), ("gone", 1, 1)],
    )
    incoming_df = make_df(
        spark,
        "id string, x int, y int",
        [("same", 1, None), ("moved", None, 1), ("new", 1, 1)],
    )
    changed_keys_df = get_changed_keys(stored_df, incoming_df, ["id"], ["x", "y"])
    assert collect_sorted_tuples(changed_keys_df) == [
        ("gone", True),
        ("moved", False),
        ("new", False),
    ]


def test_materialize_uses_zstd_compression(spark):
    assert {
        file.split(".")[-2] for file in materialize(spark.range(3)).inputFiles()
    } == {"zstd"}
