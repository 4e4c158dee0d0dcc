import numpy as np
import pytest
from pyspark.sql.functions import col

from riskframes.operators import regression
from riskframes.operators.margin_models import CHALLENGER, LINEAR, predict, with_holdout
from riskframes.plans import modelling
from riskframes.plans.desk import Desk
from riskframes.sources import tables
from riskframes.sources.models import load_model
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import make_df

SCHEMA = "quantity_mt double, contract_price double, margin_pct double"


def build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf.quantity_mt, pdf.contract_price])


def predict_least_squares(train_pdf, pdf):
    return (
        build_design_matrix(pdf)
        @ np.linalg.lstsq(
            build_design_matrix(train_pdf), train_pdf.margin_pct, rcond=None
        )[0]
    )


def rmse(pdf, prediction_col="predicted_margin_pct"):
    return np.sqrt(((pdf.margin_pct - pdf[prediction_col]) ** 2).mean())


def test_training_uses_80_20_split_and_saves_loadable_model(
    spark, awkward_dir, warehouse
):
    result = modelling.margin_model_training(spark, awkward_dir, warehouse.root)
    pdf = predict(load_model(warehouse, LINEAR.name), result, "reloaded").toPandas()
    holdout_pdf = pdf[pdf.is_test]
    assert abs(len(holdout_pdf) - len(pdf) / 5) <= 2 * np.sqrt(len(pdf))
    np.testing.assert_allclose(
        pdf.predicted_margin_pct, predict_least_squares(pdf[~pdf.is_test], pdf)
    )
    np.testing.assert_array_equal(pdf.reloaded, pdf.predicted_margin_pct)
    np.testing.assert_allclose(pdf.rmse, rmse(holdout_pdf))
    np.testing.assert_allclose(
        pdf.r2, 1 - rmse(holdout_pdf) ** 2 / holdout_pdf.margin_pct.var(ddof=0)
    )
    runs = collect_sorted_tuples(
        warehouse.read(tables.MODEL_RUNS), "model_type", "features", "rmse", "r2"
    )
    assert runs == [
        ("LinearRegression", "quantity_mt,contract_price", pdf.rmse[0], pdf.r2[0])
    ]


def test_holdout_split_is_independent_of_partitioning(spark):
    contracts = spark.range(500).select(col("id").cast("string").alias("contract_id"))
    assert collect_sorted_tuples(
        with_holdout(contracts.coalesce(1))
    ) == collect_sorted_tuples(with_holdout(contracts.repartition(7)))


def test_load_model_raises_for_unknown_model(warehouse):
    with pytest.raises(LookupError):
        load_model(warehouse, LINEAR.name)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, 3), (2, 7, 5)],
        [(n, 5, n % 3) for n in range(9)],
        [(n, 0.1 * n + 3, n % 3) for n in range(9)],
    ],
    ids=["empty", "two rows", "constant feature", "collinear features"],
)
def test_linear_fit_returns_none_without_unique_solution(spark, rows):
    assert LINEAR.fit(make_df(spark, SCHEMA, rows)) is None


@pytest.fixture
def constants(spark):
    """Return 40 groups with one constant each, partitioned so that their merged variances are slightly above 0."""
    df = spark.range(0, 3_080, numPartitions=7)
    return df.selectExpr(
        "string(id % 40) as commodity",
        "0.1D + id % 40 * 7.3D as fixed",
        "sin(id) a",
        "cos(id) b",
    )


def test_detects_constant_feature_across_partitions(constants):
    contracts = constants.toDF(
        "commodity", "contract_price", "quantity_mt", "margin_pct"
    )
    assert set(
        collect_sorted_tuples(
            regression.fit_models_by_commodity(contracts), "intercept", "rmse"
        )
    ) == {(None, None)}


def test_detects_constant_label_across_partitions(constants):
    contracts = constants.toDF(
        "commodity", "margin_pct", "quantity_mt", "contract_price"
    )
    assert set(
        collect_sorted_tuples(
            regression.fit_models_by_commodity(contracts), "rmse", "r2"
        )
    ) == {(0, None)}
    metrics = contracts.groupBy("commodity").agg(
        *regression.build_error_metrics("quantity_mt")
    )
    assert set(collect_sorted_tuples(metrics, "r2")) == {(None,)}


def test_cross_validation_excludes_validation_fold_from_training(spark, awkward_dir):
    pdf = modelling.margin_model_cross_validation(spark, awkward_dir).toPandas()
    assert set(pdf.fold) == set(range(5))
    for fold, fold_pdf in pdf.groupby("fold"):
        assert abs(len(fold_pdf) - len(pdf) / 5) <= 2 * np.sqrt(len(pdf))
        np.testing.assert_allclose(
            fold_pdf.predicted_margin_pct,
            predict_least_squares(pdf[pdf.fold != fold], fold_pdf),
        )
        np.testing.assert_allclose(fold_pdf.fold_rmse, rmse(fold_pdf))


def assert_minimizes_huber_loss(fit, pdf):
    def compute_huber_loss(errors):
        return np.where(errors <= 2, errors**2 / 2, 2 * errors - 2).mean()

    x = build_design_matrix(pdf)
    y = pdf.margin_pct.to_numpy()
    reference_errors = np.ones(len(pdf))
    for _ in range(3_000):
        sqrt_weights = np.maximum(reference_errors, 2) ** -0.5
        reference_errors = np.abs(
            y
            - x
            @ np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights, rcond=None)[
                0
            ]
        )
    fit_errors = np.abs(y - x @ [fit.intercept, fit.quantity_coef, fit.price_coef])
    assert (fit.contracts, fit.outliers) == (len(pdf), (fit_errors > 6).sum())
    assert fit.mean_loss == pytest.approx(compute_huber_loss(fit_errors), rel=1e-9)
    assert fit.mean_loss <= compute_huber_loss(reference_errors) * (1 + 1e-8) + 1e-15


def test_robust_model_minimizes_huber_loss(spark, awkward_dir):
    pdf = Desk(spark, awkward_dir).contracts().toPandas()
    assert_minimizes_huber_loss(
        modelling.margin_model_robust(spark, awkward_dir).first(), pdf
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 2, 3)],
        [(n, n * n, 1 + 2 * n) for n in range(9)],
        [(n, 5, 50 if n == 4 else n % 3) for n in range(12)],
        np.random.default_rng(10).normal(0, 500, (25, 3)).tolist(),
    ],
    ids=["one row", "exact fit", "constant feature", "nearly all outliers"],
)
def test_robust_model_handles_degenerate_input(spark, rows):
    contracts = make_df(spark, SCHEMA, rows)
    assert_minimizes_huber_loss(
        regression.fit_huber_regression(contracts).first(), contracts.toPandas()
    )


def test_robust_model_handles_empty_input(spark):
    assert collect_sorted_tuples(
        regression.fit_huber_regression(make_df(spark, SCHEMA, []))
    ) == [(0, None, None, None, None, 0)]


def test_challenger_outperforms_linear_model_on_later_contracts(
    spark, sample_dir, warehouse
):
    pdf = modelling.margin_model_challenger(
        spark, sample_dir, warehouse.root
    ).toPandas()
    runs = collect_by_key(warehouse.read(tables.MODEL_RUNS))
    assert runs[CHALLENGER.name].rmse == pytest.approx(
        rmse(pdf, "challenger_margin_pct")
    )
    assert runs[LINEAR.name].rmse == pytest.approx(rmse(pdf, "linear_margin_pct"))
    assert runs[CHALLENGER.name].rmse < 0.9 * runs[LINEAR.name].rmse
    predictions = collect_by_key(
        modelling.score(warehouse, Desk(spark, sample_dir).contracts(), CHALLENGER.name)
    )
    assert [
        predictions[contract_id].predicted_margin_pct for contract_id in pdf.contract_id
    ] == list(pdf.challenger_margin_pct)


@pytest.mark.parametrize("training_rows", [1, 5, 300])
def test_challenger_predictions_are_deterministic_and_finite_on_unseen_values(
    spark, awkward_dir, training_rows
):
    contracts = Desk(spark, awkward_dir).contracts()
    train_df = (
        contracts.where("commodity != 'Tin'")
        .orderBy("contract_id")
        .limit(training_rows)
    )
    first_model, second_model = (
        CHALLENGER.fit(df) for df in (train_df, train_df.repartition(3))
    )
    pdf = predict(
        second_model, predict(first_model, contracts, "first"), "second"
    ).toPandas()
    assert np.isfinite(pdf["first"]).all()
    np.testing.assert_allclose(pdf["first"], pdf["second"])
