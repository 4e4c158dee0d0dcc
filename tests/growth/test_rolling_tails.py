import math

from riskframes.operators.rolling_var import _compute_rolling_tails
from tests.comparison import collect_sorted_tuples


def test_tail_shared_by_consecutive_windows_is_computed_once(spark):
    values = [round(math.sin(n * n), 3) for n in range(750)]
    schema = "values array<double>, observations int, confidence_level double"
    samples_df = spark.createDataFrame([(values, 500, 0.99)], schema)
    runs = collect_sorted_tuples(
        _compute_rolling_tails(samples_df), "start", "windows", "tail"
    )
    assert len(runs) < 50
    tails = [
        (start + offset, tail)
        for start, num_windows, tail in runs
        for offset in range(num_windows)
    ]
    assert sorted(tails) == [
        (start, sorted(values[start : start + 500])[:6]) for start in range(251)
    ]
