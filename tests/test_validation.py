"""Retraining, cross-validation and feature ablation against plain least squares on the same rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farecast.operators.regression import fit_linear, moments_by_group, regression_metrics
from farecast.plans.validation import cross_validate, feature_ablation, group_folds, retrain_by_period, utc_month
from farecast.sources.versions import list_versions, load_all_versions, load_version

FEATURES = ("a", "b", "flag", "same")


def _least_squares(rows):
    design = np.array([[1.0, *map(float, r[:4])] for r in rows])
    return np.linalg.lstsq(design, np.array([r[4] for r in rows]), rcond=None)[0]


def _priced(rows, weights):
    return [float(weights @ np.array([1.0, *map(float, r[:4])])) for r in rows]


def _quality(rows, predictions):
    y, e = np.array([r[4] for r in rows]), np.array([r[4] for r in rows]) - np.array(predictions)
    r2 = 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean())) if len(rows) > 1 else math.nan
    return r2, abs(e).mean(), abs(e).max()


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a, b, flag, a constant feature, price, group, submission time; some repeat."""
    draw = np.random.default_rng(8)
    made = []
    for i in range(300):
        a, b, flag = float(draw.normal()), float(draw.integers(0, 5)), bool(draw.integers(0, 2))
        month = 1 + min(int(draw.integers(0, 40)) // 10, 3)
        group = None if i % 50 == 0 else int(draw.integers(0, 23)) if i % 3 else 7
        made.append((a, b, flag, 0.1, 3 * a - b + 5 * flag + 40 + float(draw.normal()), group, f"2026-{month:02d}-{i % 27 + 1:02d} 00:30:00"))
    return made + made[:5]


@pytest.fixture(scope="module")
def table(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, flag boolean, same double, price double, grp long, at string")
    return df.withColumn("at", F.to_timestamp("at")).repartition(5)


def test_each_month_is_scored_by_the_model_of_the_months_before(spark, rows, table, tmp):
    found = {r["period"]: r for r in retrain_by_period(table, utc_month("at"), f"{tmp}/models", FEATURES).collect()}
    months = sorted({r[6][:7] for r in rows})
    assert sorted(found) == months == ["2026-01", "2026-02", "2026-03", "2026-04"]
    before = []
    for month in months:
        new = [r for r in rows if r[6].startswith(month)]
        got = found[month]
        assert (got["n_train"], got["n_new"]) == (len(before), len(new))
        if before:
            assert tuple(got)[3:] == pytest.approx(_quality(new, _priced(new, _least_squares(before))), rel=1e-9)
        else:
            assert tuple(got)[3:] == (None, None, None)
        before += new
    versions = list_versions(spark, f"{tmp}/models")
    assert len(versions) == 4
    latest = {r["term"]: r["coefficient"] for r in load_version(spark, f"{tmp}/models")[1].collect()}
    assert latest == pytest.approx(dict(fit_linear(table, FEATURES, "price").terms()), abs=1e-9)
    assert load_all_versions(spark, f"{tmp}/models").count() == 20


def test_rows_without_a_month_are_an_error(table, tmp):
    with pytest.raises(ValueError, match="no period"):
        retrain_by_period(table, F.lit(None).cast("string"), f"{tmp}/models", FEATURES)


def test_no_row_is_priced_by_a_model_that_knows_its_group(spark, rows, table, tmp):
    found = cross_validate(table, "grp", f"{tmp}/report", features=FEATURES).collect()
    assert sorted(tuple(r)[:6] for r in found if r["grp"] is not None) == sorted(r[:6] for r in rows if r[5] is not None)
    assert len(found) == len(rows)
    folds = {}
    for r in found:
        folds.setdefault(r["grp"], set()).add(r["fold"])
    assert all(len(f) == 1 for f in folds.values())
    sizes = [sum(fold in f for f in folds.values()) for fold in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 24
    report = {r["fold"]: tuple(r)[1:] for r in load_version(spark, f"{tmp}/report")[1].collect()}
    for fold in range(1, 6):
        inside, outside = [r for r in found if r["fold"] == fold], [r for r in found if r["fold"] != fold]
        expected = _priced(inside, _least_squares(outside))
        assert [r["prediction"] for r in inside] == pytest.approx(expected, rel=1e-9)
        assert report[fold] == pytest.approx((len(inside), *_quality(inside, expected)), rel=1e-9)


def test_folds_depend_on_groups_and_seed_alone(table):
    first = {tuple(r) for r in group_folds(table, "grp").collect()}
    assert first == {tuple(r) for r in group_folds(table.union(table).repartition(2, "a"), "grp").collect()}
    assert first != {tuple(r) for r in group_folds(table, "grp", seed=4).collect()}


def test_one_group_leaves_nothing_to_train_on(table, tmp):
    with pytest.raises(ValueError, match="no rows to train on"):
        cross_validate(table.where("grp = 7"), "grp", f"{tmp}/report", features=FEATURES)


def test_ablation_refits_without_each_feature(rows, table):
    found = {r["left_out"]: tuple(r)[1:] for r in feature_ablation(table, FEATURES).collect()}
    for i, name in enumerate(("none", *FEATURES)):
        kept = [(*(0.0 if j == i - 1 else r[j] for j in range(4)), r[4]) for r in rows]
        assert found[name] == pytest.approx(_quality(kept, _priced(kept, _least_squares(kept))), rel=1e-9)
    assert found["same"] == pytest.approx(found["none"])


def test_moments_of_parts_add_up_to_those_of_the_whole(table):
    parts = moments_by_group(table, "flag", FEATURES, "price")
    whole = moments_by_group(table.withColumn("one", F.lit(1)), "one", FEATURES, "price")[1]
    added = parts[True] + parts[False]
    assert added.n == whole.n and np.allclose(added.means, whole.means) and np.allclose(added.products, whole.products)
    assert regression_metrics(table.withColumn("prediction", F.col("price")), "price").first()["r2_score"] == 1.0
