"""Running work over whole texts inside Spark tasks, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.session import work_dir
from waymark.tables import table_path

#: Documents handed to a function at once, and the text that ends such a slice early.
SLICE_ROWS = 256
SLICE_BYTES = 4 << 20


def documents(spark, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def identified_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, named ``doc_id`` and ``text``, so that no other column can clash."""
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], text_column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds few rows and little text; a very long text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_column)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and (i - start >= SLICE_ROWS or held + (size or 0) > SLICE_BYTES):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if len(sizes) > start:
            yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[str | None]], dict[str, list]],
    added: str,
    text_column: str = "text",
    dropped: tuple[str, ...] = (),
) -> DataFrame:
    """Append columns that ``compute`` derives from lists of whole texts.

    ``added`` is the schema of the new columns. All other columns stay, except
    those in ``dropped`` (left out after use, so texts need not travel back)
    and those that a new column replaces under its name.
    """
    new = StructType.fromDDL(added)
    names = {f.name for f in new.fields}
    kept = [f for f in docs.schema.fields if f.name not in names and f.name not in dropped]
    out = StructType(kept + new.fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            made = compute(part.column(text_column).to_pylist())
            columns = [part.column(f.name) for f in kept] + [made[f.name] for f in new.fields]
            yield pa.RecordBatch.from_arrays(
                [c.cast(t.type) if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(columns, arrow, strict=True)],
                schema=arrow,
            )

    return docs.mapInArrow(run, out)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows under the shared checkpoint folder and read them back, which cuts the lineage."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
