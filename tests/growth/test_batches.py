from riskframes.sources import tables
from riskframes.streaming.runner import append_idempotent
from tests.comparison import collect_sorted_tuples
from tests.growth.rows import make_price_feed


def test_append_idempotent_joins_on_distinct_write_id(spark, warehouse, monkeypatch):
    table = tables.PRICE_FEED.bronze
    batch_df = make_price_feed(spark, range(50))
    right_row_counts = []
    original_join = type(batch_df).join

    def count_and_join(left, right, *args):
        right_row_counts.append(right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(type(batch_df), "join", count_and_join)
    for write_id in ("first", "second", "second"):
        append_idempotent(warehouse, table, batch_df, write_id)
    assert set(right_row_counts) == {1}
    assert collect_sorted_tuples(warehouse.read(table).groupBy("write_id").count()) == [
        ("first", 50),
        ("second", 50),
    ]
