"""Streams give the batch results, whatever the batch boundaries, and replays add nothing."""

import datetime

from pyspark.sql import functions as F

from waymark import jobs, schemas, tables
from waymark.operators import reports
from waymark.streaming.staging import StagingStream


def canonical(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def land(spark, folder, path, parts):
    tables.observations(spark, folder).repartition(parts, F.rand(3)).write.parquet(path)


def test_staging_stream_equals_batch_and_survives_restart(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, sf0001, landing, 4)
    stream = StagingStream(spark, str(tmp_path / "state"), multi_list=True)
    stream.start(landing, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    batch_history = jobs.history(spark, sf0001)
    assert canonical(stream.history()) == canonical(batch_history)
    assert canonical(stream.multi_list_places()) == canonical(reports.multi_list_places(batch_history))

    # A restart on the same checkpoint with more copies of already-seen rows changes nothing.
    tables.observations(spark, sf0001).limit(200).write.mode("append").parquet(landing)
    stream.start(landing, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    assert canonical(stream.history()) == canonical(batch_history)


def test_staging_stream_takes_smaller_ordinal_from_later_batch(spark, tmp_path):
    first = [("5", "saved", "later", 1.0, 1.0, 10, 1, "Saved Places.json", 9)]
    second = [("5", "saved", "earlier", 2.0, 2.0, 10, 1, "Saved Places.json", 3)]
    landing = tmp_path / "landing"
    spark.createDataFrame(first, schemas.OBSERVATIONS).write.parquet(str(landing))
    stream = StagingStream(spark, str(tmp_path / "state"))
    stream.start(str(landing), str(tmp_path / "ck")).awaitTermination()
    spark.createDataFrame(second, schemas.OBSERVATIONS).write.mode("append").parquet(str(landing))
    stream.start(str(landing), str(tmp_path / "ck")).awaitTermination()
    assert [(r.name, r.latitude) for r in stream.history().collect()] == [("earlier", 2.0)]


def test_a_batch_rewrites_only_the_buckets_of_its_archives(spark, tmp_path):
    landing, stream = str(tmp_path / "landing"), StagingStream(spark, str(tmp_path / "state"), multi_list=True)
    rows = [(str(i), "saved", "x", 1.0, 2.0, 10, i, "Saved Places.json", 0) for i in range(200)]
    spark.createDataFrame(rows, schemas.OBSERVATIONS).write.parquet(landing)
    stream.start(landing, str(tmp_path / "ck")).awaitTermination()
    before = set(stream.staged.read().inputFiles())
    spark.createDataFrame([("new", *rows[7][1:])], schemas.OBSERVATIONS).write.mode("append").parquet(landing)
    stream.start(landing, str(tmp_path / "ck")).awaitTermination()
    after = set(stream.staged.read().inputFiles())
    assert len(before - after) == 0 and len(after - before) == 1
    assert stream.history().count() == 201


def test_stream_writes_every_row_once_however_many_batches(spark, tmp_path):
    landing, stream = str(tmp_path / "landing"), StagingStream(spark, str(tmp_path / "state"), multi_list=True)
    for i in range(4):
        rows = [(str(c), kind, "x", 1.0, 2.0, 10, i, "Saved Places.json", c) for c in range(50) for kind in ("saved", "wishlist")]
        spark.createDataFrame(rows, schemas.OBSERVATIONS).coalesce(1).write.mode("append").parquet(landing)
    stream.start(landing, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()

    def written(table):
        return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.parquet").schema("cid string").parquet(
            str(tmp_path / "state" / table)
        ).where("cid is not null").count()

    assert (written("staged"), written("multi_list")) == (400, 200)
    assert stream.multi_list_places().count() == 200


def test_report_leaves_archives_between_those_of_a_batch(spark, tmp_path):
    landing, stream = str(tmp_path / "landing"), StagingStream(spark, str(tmp_path / "state"), multi_list=True)
    for archives in (range(50), (0, 49)):  # the second batch extracts the first and the last archive again
        rows = [("5", kind, "x", 1.0, 2.0, 10, i, "Saved Places.json", 0) for i in archives for kind in ("saved", "wishlist")]
        spark.createDataFrame(rows, schemas.OBSERVATIONS).write.mode("append").parquet(landing)
        stream.start(landing, str(tmp_path / "ck")).awaitTermination()
    assert stream.multi.read().count() == 52
    assert stream.multi_list_places().count() == 50


def test_report_follows_a_name_that_an_earlier_record_replaces(spark, tmp_path):
    landing, stream = str(tmp_path / "landing"), StagingStream(spark, str(tmp_path / "state"), multi_list=True)
    batches = [
        [("5", "saved", "a", 1.0, 1.0, 10, 1, "Saved Places.json", 9), ("5", "wishlist", "c", 1.0, 1.0, 10, 1, "Saved Places.json", 8)],
        [("5", "saved", "b", 1.0, 1.0, 10, 1, "Saved Places.json", 3)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.OBSERVATIONS).write.mode("append").parquet(landing)
        stream.start(landing, str(tmp_path / "ck")).awaitTermination()
    assert [tuple(r) for r in stream.multi_list_places().collect()] == [(1, 2, "5", "b", "saved,wishlist")]


def test_golden_refresh_holds_the_final_candidates(spark, sf0001, tmp_path):
    from waymark.operators import survivorship
    from waymark.plans.storage import BucketedTable

    landing = str(tmp_path / "landing")
    land(spark, sf0001, landing, 3)
    table = BucketedTable(spark, str(tmp_path / "golden"), schemas.GOLDEN, "cid")
    published = tables.published_places(spark, sf0001)
    table.publish(published)
    entries = tables.coordinate_entries(spark, sf0001)
    stream = StagingStream(spark, str(tmp_path / "state"), golden_table=table, entries=entries)
    stream.start(landing, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()

    final = {
        (r.cid, r.type): (r.name, r.latitude, r.longitude)
        for r in survivorship.promote(jobs.history(spark, sf0001), entries).where(F.col("name").isNotNull()).collect()
    }
    golden = {(r.cid, r.type): (r.name, r.latitude, r.longitude) for r in table.read().collect()}
    assert {k: golden.get(k) for k in final} == final
    assert {(r.cid, r.type) for r in published.collect()} <= set(golden)
    assert table.current_version()[0] >= 3
