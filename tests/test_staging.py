"""Staging moves each record once, and only what a batch touches."""

import pytest

from waymark import schemas
from waymark.operators import staging


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def log(spark):
    rows = [(str(i % 3), "saved", "x", 1.0, 2.0, 10, i % 2, "Saved Places.json", i) for i in range(12)]
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def test_records_are_not_sorted_before_their_shuffle(log):
    staged = staging.dedupe_observations(log)
    assert staged.count() == 6
    steps = plan(staged)
    assert steps.count("Exchange ") == 1 and steps.rindex("SortAggregate") < steps.index("Exchange ")


def test_repaired_records_are_not_sorted_before_their_shuffle(log):
    staged, _ = staging.repair_keys(log)
    steps = plan(staged)
    assert steps.count("Exchange ") == 1 and steps.rindex("SortAggregate") < steps.index("Exchange ")


def test_the_history_of_touched_places_stays_where_it_is(spark, log):
    history = staging.dedupe_observations(log).checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        places = staging.of_places(history, log.where("cid = '1'"))
        archives = staging.of_archives(history, log.where("archive_id = 1"))
        assert all("BroadcastHashJoin" in plan(df) and "SortMergeJoin" not in plan(df) for df in (places, archives))
        assert {r.cid for r in places.collect()} == {"1"} and places.count() == 2
        assert {r.archive_id for r in archives.collect()} == {1} and archives.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
