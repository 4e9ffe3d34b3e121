from farecast.operators.aggregate import cross_counts, cross_counts_wide, group_means, with_positions


def test_group_means_skip_nulls_and_nan_and_count_booleans(spark):
    rows = [("a", 1.0, True, 1), ("a", float("nan"), False, 3), ("b", None, None, 2), (None, 5.0, True, 9)]
    df = spark.createDataFrame(rows, "k string, x double, f boolean, n long")
    out = {r["k"]: r for r in group_means(df, "k").collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["x"] == 1.0 and out["a"]["f"] == 0.5 and out["a"]["n"] == 2.0
    assert out["b"]["x"] is None and out["b"]["f"] is None and out["b"]["n"] == 2.0
    assert group_means(df, "k").columns == ["k", "x", "f", "n"]


def test_group_keys_are_exact_text(spark):
    df = spark.createDataFrame([("Model K-7", 1), ("model k-7", 3), ("Model K-7 ", 5)], "k string, n long")
    assert group_means(df, "k").count() == 3


def test_cross_counts_fill_zero_cells_and_drop_null_pairs(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (None, 1)], "a int, p int")
    long = {(r["actual"], r["predicted"]): r["n"] for r in cross_counts(df, "a", "p").collect()}
    assert long == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 1}
    wide = {r["actual"]: (r["predicted_0"], r["predicted_1"]) for r in cross_counts_wide(df, "a", "p").collect()}
    assert wide == {0: (1, 1), 1: (0, 1)}


def test_positions_follow_code_point_order_across_partitions(spark):
    keys = ["b", "B", " a", "a", "Z", "é", "aa", "A "] + [f"k{i:03d}" for i in range(200)]
    df = spark.createDataFrame([(k, float(i)) for i, k in enumerate(keys)], "k string, v double").repartition(7)
    out = with_positions(df, ["k"]).collect()
    got = [r["k"] for r in sorted(out, key=lambda r: r["position"])]
    assert got == sorted(keys, key=lambda s: [ord(c) for c in s])
    assert sorted(r["position"] for r in out) == list(range(1, len(keys) + 1))
