"""Physical plans: shuffles, pruning and pushdown are what the operators promise."""

from collections import Counter

from pyspark.sql import functions as F

from lakestrata.operators import rules as R
from lakestrata.plans import jobs
from lakestrata.session import source_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_keep_latest_is_one_exchange_with_top1_limit(spark, sf_small):
    df = R.keep_latest(source_table(spark, sf_small, "cust_updates"), ["cst_id"], ["changed_at", "change_id"])
    plan = _optimized(spark, df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _optimized(spark, jobs.check_grain(spark, sf_small))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "sls_ord_num" in schema and "sls_prd_key" in schema and "sls_sales" not in schema


def test_point_in_time_filter_reaches_the_scan(spark, sf_small):
    plan = _optimized(spark, jobs.point_in_time_customers(spark, sf_small))
    assert "PushedFilters: [IsNotNull(changed_at), LessThanOrEqual(changed_at" in plan


def test_filter_on_key_moves_below_the_window(spark, sf_small):
    df = R.keep_latest(source_table(spark, sf_small, "cust_updates"), ["cst_id"], ["changed_at"])
    plan = _optimized(spark, df.filter(F.col("cst_id") == "10000"))
    assert "EqualTo(cst_id,10000)" in plan


def test_no_python_evaluation_in_built_in_jobs(spark, sf_small):
    for job in (jobs.quarantine_rows, jobs.enforce_schema, jobs.version_history, jobs.parse_landing_files,
                jobs.profile_columns, jobs.quality_report):
        plan = _optimized(spark, job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_repeated_rows_are_removed_after_rows_are_dealt_out(spark):
    """No task holds the distinct rows of a whole file part, and only rows with a copy are dealt out."""
    rows = spark.createDataFrame([(i % 3, "a") for i in range(9)] + [(None, None)] * 2, "n int, `a.part` string")
    found = R.dedupe_exact_rows(rows)
    plan, dealt = _optimized(spark, found), "Exchange hashpartitioning"
    assert plan.count(dealt) == 1 and "HashAggregate" in plan and "HashAggregate" not in plan.split(dealt)[1]
    alone, copies = plan.split(dealt)
    assert "LeftAnti" in alone and "LeftSemi" not in alone and "LeftSemi" in copies
    assert Counter(map(tuple, found.collect())) == Counter([(0, "a"), (1, "a"), (2, "a"), (None, None)])


def test_rows_without_a_copy_stay_in_place_however_many_others_repeat(spark, monkeypatch):
    """Sizes that Spark would not broadcast by itself; then more repeats than fit an executor."""
    rows = spark.range(3000).selectExpr("id % 2000 AS n", "'a' AS part")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        few = R.dedupe_exact_rows(rows)
        plan = _optimized(spark, few)
        assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
        monkeypatch.setattr(R, "MOST_HASHES", 999)
        many = R.dedupe_exact_rows(rows)
        plan = _optimized(spark, many)
        assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
        for found in (few, many):
            assert sorted(r.n for r in found.collect()) == list(range(2000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_rows_of_every_kind_of_value_are_removed(spark):
    """Rows that are all copies, and values that are equal but stored differently."""
    nan = float("nan")
    rows = spark.createDataFrame([(0.0, ["a"]), (-0.0, ["a"]), (nan, None), (nan, None), (None, [None]), (None, None)], "x double, y array<string>")
    found = R.dedupe_exact_rows(rows.unionByName(rows))
    assert sorted(map(repr, map(tuple, found.selectExpr("x + 0.0 AS x", "y").collect()))) == sorted(
        ["(0.0, ['a'])", "(nan, None)", "(None, [None])", "(None, None)"]
    )
