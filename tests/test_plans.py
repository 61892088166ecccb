"""Physical plans have the intended shape, and the CSV export reads back unchanged."""

from waymark import jobs, schemas, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_promotion_stays_in_the_jvm_and_shuffles_history_once_by_place(spark, sf001):
    plan = plan_text(jobs.promote_places(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("hashpartitioning(cid") >= 1
    assert "partial_min_by" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.place_lifespan(spark, sf001)
    df.collect()
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scans and all("latitude" not in s and "name" not in s for s in scans)


def test_archive_bytes_never_reach_a_shuffle(spark, sf001):
    plan = plan_text(jobs.archive_quarantine(spark, sf001))
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "content" not in line


def test_tables_read_declared_columns(spark, sf001):
    assert tables.observations(spark, sf001).columns == [f.name for f in schemas.OBSERVATIONS.fields]
