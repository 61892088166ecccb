"""Executor-side readers for ZIP archives and CSV members.

A ZIP archive cannot be split, so each archive is read whole by one Python
task through ``mapInArrow``. One pass over the bytes yields the SHA-256 and
the text of every requested member; the bytes are dropped right there, so
nothing larger than member text ever reaches a shuffle. The same pass splits
CSV text into records (quoted fields may hold line breaks, which Spark's CSV
expressions cannot follow inside a column). Everything after that --
validation, key parsing, joins -- is JVM-side.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from waymark import schemas

# Ship these worker functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = (
    "path string, hash string, zip_ok boolean, member string, member_pos int, entry string, text string,"
    " json_ok boolean, rows array<struct<title: string, url: string>>"
)
ENTRY_SCHEMA = "path string, zip_ok boolean, entry_pos int, entry string, size long"
_BOM = "\ufeff"
_FLUSH_BYTES = 8 << 20


def _open_zip(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


def decode_member(raw: bytes) -> str:
    """Member bytes as UTF-8 text, with one leading byte-order mark removed."""
    text = raw.decode("utf-8", errors="replace")
    return text[1:] if text.startswith(_BOM) else text


def _read_entry(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> str | None:
    """Text of an entry; None when it is damaged, encrypted or packed in an unknown way."""
    try:
        return decode_member(archive.read(info))
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError):
        return None


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def is_json(text: str) -> bool:
    """Whether the whole text is one JSON document; NaN and Infinity are not JSON."""
    try:
        json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    return True


def first_matching_entries(names: Sequence[str], requested: Sequence[str]) -> list[int | None]:
    """For each requested name, the index of the first entry (directory order) ending with it."""
    found: list[int | None] = []
    for want in requested:
        found.append(next((i for i, n in enumerate(names) if n.endswith(want)), None))
    return found


def _member_rows(requested: tuple[str, ...], split: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols: dict[str, list] = {k: [] for k in MEMBER_ARROW.names}
        held = 0
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                content = contents[i].as_py()
                digest = hashlib.sha256(content).hexdigest()
                archive = _open_zip(content)
                infos = archive.infolist() if archive is not None else []
                matches = first_matching_entries([z.filename for z in infos], requested)
                for pos, (want, idx) in enumerate(zip(requested, matches)):
                    entry = text = None
                    if idx is not None:
                        entry = infos[idx].filename
                        text = _read_entry(archive, infos[idx])
                    held += len(text or "")
                    rows = split_csv(text) if split and text is not None and want.endswith(".csv") else None
                    cols["rows"].append(rows)
                    cols["path"].append(path)
                    cols["hash"].append(digest)
                    cols["zip_ok"].append(archive is not None)
                    cols["member"].append(want)
                    cols["member_pos"].append(pos)
                    cols["entry"].append(entry)
                    cols["text"].append(text if rows is None else None)
                    cols["json_ok"].append(is_json(text) if text is not None and want.endswith(".json") else None)
                if held >= _FLUSH_BYTES:
                    yield _batch(cols, MEMBER_ARROW)
                    cols = {k: [] for k in cols}
                    held = 0
        yield _batch(cols, MEMBER_ARROW)

    return scan


MEMBER_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("hash", pa.string()),
        ("zip_ok", pa.bool_()),
        ("member", pa.string()),
        ("member_pos", pa.int32()),
        ("entry", pa.string()),
        ("text", pa.string()),
        ("json_ok", pa.bool_()),
        ("rows", pa.list_(pa.struct([("title", pa.string()), ("url", pa.string())]))),
    ]
)
ENTRY_ARROW = pa.schema(
    [("path", pa.string()), ("zip_ok", pa.bool_()), ("entry_pos", pa.int32()), ("entry", pa.string()), ("size", pa.int64())]
)


def _batch(cols: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(cols[f.name], type=f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def scan_members(
    files: DataFrame, requested: Sequence[str] = schemas.REQUESTED_MEMBERS, split: bool = False
) -> DataFrame:
    """One row per archive file and requested member: its hash, the matching entry and its text.

    ``zip_ok`` is false when the bytes are not a readable ZIP; ``entry`` and
    ``text`` are NULL when no entry name ends with the requested name; an entry
    without text could not be read. ``json_ok`` tells of JSON members whether
    the text is one complete document. With ``split``, a CSV member that parses
    has its records in ``rows`` instead of a text. Each
    input record is a whole archive, so sessions running this should keep
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` small (see
    :data:`waymark.session.ARCHIVES_PER_ARROW_BATCH`).
    """
    scan = _member_rows(tuple(requested), split)
    return files.select("path", "content").mapInArrow(scan, MEMBER_SCHEMA)


def _entry_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols: dict[str, list] = {k: [] for k in ("path", "zip_ok", "entry_pos", "entry", "size")}
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            archive = _open_zip(contents[i].as_py())
            if archive is None:
                for k, v in (("path", path), ("zip_ok", False), ("entry_pos", None), ("entry", None), ("size", None)):
                    cols[k].append(v)
                continue
            for pos, info in enumerate(archive.infolist()):
                for k, v in (("path", path), ("zip_ok", True), ("entry_pos", pos), ("entry", info.filename), ("size", info.file_size)):
                    cols[k].append(v)
        yield _batch(cols, ENTRY_ARROW)


def scan_entries(files: DataFrame) -> DataFrame:
    """One row per entry of every archive, in directory order; one ``zip_ok = false`` row for unreadable files."""
    return files.select("path", "content").mapInArrow(_entry_rows, ENTRY_SCHEMA)


def split_csv(text: str, url_column: str = "URL", title_column: str = "Title"):
    """Records of a headered CSV text as ``title`` and ``url``, in order.

    Returns None when the text cannot be parsed or its header has no URL
    column. Fields bind by header name; a missing field reads as ''. Blank
    lines are not records. Fields may be of any length.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error:
        return None
    if not rows or url_column not in rows[0]:
        return None
    header = rows[0]
    url_at = header.index(url_column)
    title_at = header.index(title_column) if title_column in header else None
    out = []
    for fields in rows[1:]:
        if not fields:
            continue
        title = fields[title_at] if title_at is not None and title_at < len(fields) else ""
        url = fields[url_at] if url_at < len(fields) else ""
        out.append({"title": title, "url": url})
    return out
