import pytest
from pyspark.ml import PipelineModel

from riskframes.operators.encoding import MeanEncoder
from tests.comparison import collect_sorted_tuples
from tests.inputs import make_df


def test_reloaded_encoder_joins_smoothed_means_without_udf(spark, tmp_path, plan_of):
    train_df = make_df(spark, "name int, label double", [(1, 1.0), (1, 3.0), (2, 8.0)])
    PipelineModel([MeanEncoder.learn(train_df, "label", {"name": "mean"}, 2.0)]).save(
        str(tmp_path / "model")
    )
    encoded_df = PipelineModel.load(str(tmp_path / "model")).transform(
        make_df(spark, "name int", [(1,), (2,), (3,)])
    )
    assert "Join" in plan_of(encoded_df) and "UDF" not in plan_of(encoded_df)
    assert dict(collect_sorted_tuples(encoded_df)) == pytest.approx(
        {1: 3.0, 2: 16 / 3, 3: 4.0}
    )
