import math

import numpy as np
import pytest

from farecast.operators.regression import (
    LinearModel,
    fit_linear,
    fit_linear_by_group,
    min_norm_solve,
    predict,
    regression_metrics,
)


def test_three_row_collinear_table_gets_the_minimum_norm_fit(spark):
    df = spark.createDataFrame(
        [(1, 4, 5, 120), (2, 5, 6, 290), (3, 6, 7, 30)], "engines long, crew long, passenger_capacity long, price long"
    )
    model = fit_linear(df, ["engines", "passenger_capacity", "crew"], "price")
    assert model.intercept == pytest.approx(341.6666667, abs=1e-6)
    assert model.coefficients == pytest.approx((-15.0, -15.0, -15.0), abs=1e-9)


def test_proportional_features_with_different_scales(spark):
    rows = [(float(a), 10.0 * a, 2.0 * a + 1) for a in [1, 2, 3, 4, 5, 2, 3]]
    model = fit_linear(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    assert model.coefficients == pytest.approx((2 / 101, 20 / 101), rel=1e-9)
    assert model.intercept == pytest.approx(1.0, abs=1e-9)


def test_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 4)) * np.array([1.0, 100.0, 0.01, 5.0])
    flag = rng.integers(0, 2, size=400).astype(bool)
    y = 3 + x @ np.array([2.0, -0.5, 40.0, 1.0]) + 7 * flag + rng.normal(size=400)
    rows = [(*map(float, x[i]), bool(flag[i]), float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, f boolean, y double").repartition(6)
    model = fit_linear(df, ["a", "b", "c", "d", "f"], "y")
    design = np.column_stack([np.ones(400), x, flag.astype(float)])
    expected = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [model.intercept, *model.coefficients] == pytest.approx(expected.tolist(), rel=1e-8, abs=1e-8)
    residual = predict(df, model).selectExpr("avg(y - prediction) AS r").collect()[0]["r"]
    assert abs(residual) < 1e-8


def test_min_norm_solve_matches_pseudo_inverse():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(50, 3))
    x = np.column_stack([base, base[:, 0] * 3 - base[:, 1], np.full(50, 2.0)])
    y = rng.normal(size=50)
    xc, yc = x - x.mean(0), y - y.mean()
    cov, cy = xc.T @ xc / 50, xc.T @ yc / 50
    assert min_norm_solve(cov, cy) == pytest.approx((np.linalg.pinv(xc) @ yc).tolist(), abs=1e-9)


def test_missing_feature_values_fail_the_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (2.0, 5.0)], "a double, y double")
    with pytest.raises(ValueError, match="missing"):
        fit_linear(df, ["a"], "y")


def test_group_fits_match_separate_fits(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g, n in (("big", 300), ("small", 5), ("one", 1), ("flat", 20)):
        for _ in range(n):
            a, b = float(rng.normal()), float(rng.normal())
            if g == "flat":
                b = 4.0
            rows.append((g, a, b, 2 * a - b + float(rng.normal())))
    df = spark.createDataFrame(rows, "g string, a double, b double, y double").repartition(4)
    got = {(r["g"], r["term"]): r["coefficient"] for r in fit_linear_by_group(df, "g", ["a", "b"], "y").collect()}
    assert len(got) == 12
    for g in ("big", "small", "flat"):
        sub = [r for r in rows if r[0] == g]
        x = np.array([[r[1], r[2]] for r in sub])
        y = np.array([r[3] for r in sub])
        xc, yc = x - x.mean(0), y - y.mean()
        beta = np.linalg.pinv(xc) @ yc
        assert [got[(g, "a")], got[(g, "b")]] == pytest.approx(beta.tolist(), abs=1e-8)
        assert got[(g, "intercept")] == pytest.approx(y.mean() - beta @ x.mean(0), abs=1e-8)
    one = [r for r in rows if r[0] == "one"][0]
    assert got[("one", "a")] == 0.0 and got[("one", "b")] == 0.0
    assert got[("one", "intercept")] == pytest.approx(one[3])
    assert got[("flat", "b")] == 0.0


def test_metrics_edge_cases(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "y double, prediction double")
    r = regression_metrics(one, "y").collect()[0]
    assert math.isnan(r["r2_score"]) and r["n"] == 1 and r["mae"] == 1.0
    exact = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "y double, prediction double")
    assert regression_metrics(exact, "y").collect()[0]["r2_score"] == 1.0
    missed = spark.createDataFrame([(3.0, 3.0), (3.0, 4.0)], "y double, prediction double")
    r = regression_metrics(missed, "y").collect()[0]
    assert r["r2_score"] == 0.0 and r["max_error"] == 1.0 and r["mae"] == 0.5


def test_metrics_match_their_definitions(spark):
    rng = np.random.default_rng(5)
    y, p = rng.normal(size=200) * 10, rng.normal(size=200) * 10
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, prediction double")
    r = regression_metrics(df, "y").collect()[0]
    assert r["r2_score"] == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-10)
    assert r["mae"] == pytest.approx(np.abs(y - p).mean(), rel=1e-12)
    assert r["max_error"] == pytest.approx(np.abs(y - p).max(), rel=1e-12)


def test_model_round_trips_through_its_table(spark):
    model = LinearModel(("a", "b"), 1.5, (2.0, -3.0))
    back = LinearModel.from_frame(model.to_frame(spark))
    assert back == model


def test_rounding_noise_variance_counts_as_constant():
    cov = np.array([[1.9e-34, 1e-18], [1e-18, 4.0]])
    cy = np.array([3e-18, 12.0])
    assert min_norm_solve(cov, cy, means=np.array([0.1, 4.0])).tolist() == [0.0, 3.0]


def test_constant_feature_with_inexact_mean_gets_zero(spark):
    rows = [(0.1, float(a), 3.0 * a + 2.0 + (0.5 if a % 2 else -0.5)) for a in range(1, 11)]
    df = spark.createDataFrame(rows, "c double, a double, y double").coalesce(1)
    assert df.selectExpr("avg(c)").first()[0] != 0.1
    model = fit_linear(df, ["c", "a"], "y")
    assert model.coefficients[0] == 0.0
    design = np.column_stack([np.ones(10), [r[1] for r in rows]])
    expected = np.linalg.lstsq(design, [r[2] for r in rows], rcond=None)[0]
    assert [model.intercept, model.coefficients[1]] == pytest.approx(expected.tolist(), rel=1e-9)
    groups = fit_linear_by_group(df.selectExpr("'g' AS g", "*"), "g", ["c", "a"], "y").collect()
    assert {r["term"]: r["coefficient"] for r in groups}["c"] == 0.0
