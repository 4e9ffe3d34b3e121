from farecast.operators.joins import inner_join


def _sides(spark):
    shuttles = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 20), (None, "c", 30)], "id long, name string, company_id long"
    )
    reviews = spark.createDataFrame(
        [(100, 1, 5.0), (101, 1, 4.0), (102, None, 3.0), (103, 9, 2.0)], "review_id long, shuttle_id long, score double"
    )
    return shuttles, reviews


def test_inner_join_fans_out_and_drops_unmatched_and_null_keys(spark):
    shuttles, reviews = _sides(spark)
    out = inner_join(shuttles, reviews, "id", "shuttle_id")
    assert out.columns == ["id", "name", "company_id", "review_id", "shuttle_id", "score"]
    assert sorted(r["review_id"] for r in out.collect()) == [100, 101]


def test_null_safe_join_matches_null_keys(spark):
    shuttles, reviews = _sides(spark)
    out = inner_join(shuttles, reviews, "id", "shuttle_id", null_safe=True)
    assert sorted(r["review_id"] for r in out.collect()) == [100, 101, 102]


def test_clashing_names_get_suffixes(spark):
    left = spark.createDataFrame([(1, "x")], "k long, name string")
    right = spark.createDataFrame([(1, "y")], "k2 long, name string")
    out = inner_join(left, right, "k", "k2")
    assert out.columns == ["k", "name_x", "k2", "name_y"]
