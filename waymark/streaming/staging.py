"""Staging the extraction log as a stream, and what hangs off it.

Each micro-batch appends its first row per (cid, type, archive_id) to the
stored log, and nothing stored is written again. Readers take the first row
over all batches by member position and ordinal, so a smaller ordinal arriving
in a later batch still wins and copies never add anything. Appending the same
batch again changes nothing, so a restart or a replay is harmless, and the
stream itself keeps no state.

Two consumers run after each append:

* the places-on-several-lists report, to which the present rows of the
  batch's archives are added; the newest row of a place and archive counts;
* the golden table, promoted for the places the batch touched.

No watermark is used: late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from waymark import schemas
from waymark.operators import reports, survivorship
from waymark.operators.staging import HISTORY_COLUMNS, HISTORY_KEY, first_per_key, member_position, normalize_missing, of_archives, of_places
from waymark.plans.publish import publish_upsert
from waymark.plans.storage import AppendTable, BucketedTable, VersionedTable
from waymark.session import checkpoint_dir

# The history with the place of each row in its archive, by which a later batch may come first.
STAGED = T.StructType([*schemas.HISTORY.fields, T.StructField("member_pos", T.IntegerType()), T.StructField("ordinal", T.LongType())])
MULTI_LIST = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("occurrence_count", T.LongType()),
        T.StructField("cid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("place_types", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of an extraction-log folder as a stream with the log's fixed schema."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def first_rows(rows: DataFrame) -> DataFrame:
    """The first row per history key, with its place in the archive."""
    values = [c for c in STAGED.fieldNames() if c not in HISTORY_KEY]
    dealt = rows.select(*STAGED.fieldNames()).repartition("archive_id")
    return first_per_key(dealt, HISTORY_KEY, ["member_pos", "ordinal"], values).select(*STAGED.fieldNames())


class StagingStream:
    """Checkpointed staging of an extraction-log folder, with optional report and golden refresh."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        multi_list: bool = False,
        golden_table: VersionedTable | BucketedTable | None = None,
        entries: DataFrame | None = None,
    ):
        self.spark = spark
        self.staged = AppendTable(spark, f"{root.rstrip('/')}/staged", STAGED)
        self.multi = AppendTable(spark, f"{root.rstrip('/')}/multi_list", MULTI_LIST) if multi_list else None
        self.golden = golden_table
        self.entries = entries

    def process(self, batch: DataFrame, _batch_id: int) -> None:
        checkpoint_dir(self.spark)
        self.staged.append(first_rows(normalize_missing(batch).withColumn("member_pos", member_position("member"))))
        if self.multi is not None:
            self._report(batch)
        if self.golden is not None:
            places = first_rows(of_places(self.staged.read(), batch))
            publish_upsert(self.golden, survivorship.promote(places, self.entries).checkpoint(), on_invalid="skip")

    def _report(self, batch: DataFrame) -> None:
        """Add the present report rows of the batch's archives."""
        first, last = batch.agg(F.min("archive_id"), F.max("archive_id")).first()
        archive = F.col("archive_id")
        # By this range the scan skips the files of batches with other archives.
        near = self.staged.read().where(archive.between(first, last) | archive.isNull())
        # Dealt by archive and place, the rows need no second shuffle for the report.
        dealt = of_archives(near, batch).select(*HISTORY_KEY, "name", "member_pos", "ordinal").repartition("archive_id", "cid")
        rows = first_per_key(dealt, HISTORY_KEY, ["member_pos", "ordinal"], ["name"])
        version = (self.multi.read().agg(F.max("version")).first()[0] or 0) + 1
        self.multi.append(reports.multi_list_places(rows).withColumn("version", F.lit(version).cast("long")))

    def start(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        return (
            observation_stream(self.spark, source, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def history(self) -> DataFrame:
        return first_rows(self.staged.read()).select(*HISTORY_COLUMNS)

    def multi_list_places(self) -> DataFrame:
        """The newest report row per archive and place; a place never leaves the report, as lists are only added."""
        values = [c for c in MULTI_LIST.fieldNames() if c not in ("archive_id", "cid", "version")]
        newest = first_per_key(self.multi.read(), ["archive_id", "cid"], [-F.col("version")], values)
        return newest.select("archive_id", "occurrence_count", "cid", "name", "place_types")
