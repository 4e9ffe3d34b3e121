"""Physical-plan properties: pushed-down scans, no cartesian products, no Python in the hot path."""

from farecast.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_input_plan_has_no_cartesian_product_or_python(spark, sf001):
    plan = _plan(jobs.model_input(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flag_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.shuttle_flags(spark, sf001))
    assert "ReadSchema: struct<id:bigint,d_check_complete:string,moon_clearance_complete:string>" in plan


def test_capacity_plan_uses_partial_aggregation(spark, sf001):
    plan = _plan(jobs.shuttle_type_capacity(spark, sf001))
    assert "partial_avg" in plan
    assert "IsNotNull(shuttle_type)" in plan or "isnotnull(shuttle_type" in plan


def test_exact_split_needs_no_window_or_global_sort(spark, sf001):
    from farecast.plans import model as model_plan

    stored = jobs.stored_model_input(spark, sf001)
    plan = _plan(model_plan.split_model_input(stored))
    assert "Window" not in plan and "Sort " not in plan and "CartesianProduct" not in plan


def test_model_input_scans_reviews_once_and_filters_before_shuffling(spark, sf001):
    plan = _plan(jobs.model_input(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3 and sum("review_text" in line for line in scans) == 1
    assert all("isnotnull" in line.lower() for line in scans)


def test_reviews_are_joined_last_so_they_are_shuffled_once(spark, sf001):
    plan = jobs.rated_shuttles_with_companies(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and "shuttle_id" in joins[0] and "company_id" in joins[1]


def test_latest_model_scoring_runs_from_the_saved_version(spark, sf001, tmp):
    scored = jobs.score_latest(spark, sf001, f"{tmp}/score")
    rows = scored.collect()
    assert len({r["version"] for r in rows}) == 1
    assert len(rows) == jobs.model_input(spark, sf001).count()
    summary = jobs.evaluate_latest(spark, sf001, f"{tmp}/eval").collect()[0]
    assert summary["n"] == len(rows) and 0 < summary["r2_score"] < 1
