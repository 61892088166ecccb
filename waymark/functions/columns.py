"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. The one exception is :func:`name_key`, which needs Unicode
normalisation; Spark has no built-in for it, so it is an Arrow-batched pandas
UDF over one column.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waymark import schemas

SNAPSHOT_PATTERN = r"takeout-(\d{8}T\d{6}Z)"
SNAPSHOT_FORMAT = "yyyyMMdd'T'HHmmssX"  # X reads the trailing Z as UTC
# A CSV list URL ends in two lower-case hex numbers; the second is the place id.
HEX_PAIR_PATTERN = r"0x[0-9a-f]+:0x([0-9a-f]+)\z"
# A GeoJSON feature carries a place key when its URL contains this text.
CID_URL_MARKER = "://maps.google.com/?cid="
# Canonical place key: an unsigned 64-bit decimal without leading zeros.
CANONICAL_CID_PATTERN = r"^(0|[1-9][0-9]{0,19})\z"
MAX_UNSIGNED_64 = "18446744073709551615"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_time(path: str | Column) -> Column:
    """Epoch milliseconds of the first ``takeout-yyyyMMddTHHmmssZ`` in a path; NULL if none or invalid."""
    stamp = F.regexp_extract(col(path), SNAPSHOT_PATTERN, 1)
    parsed = F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit(SNAPSHOT_FORMAT))
    return F.unix_millis(parsed)


def classify_list(name: str | Column, rules: Sequence[tuple[str, str]] = schemas.LIST_RULES) -> Column:
    """List type of an entry name by the first case-sensitive substring rule; NULL if none matches."""
    expr = None
    for needle, list_type in rules:
        cond = col(name).contains(needle)
        expr = F.when(cond, F.lit(list_type)) if expr is None else expr.when(cond, F.lit(list_type))
    return expr.otherwise(F.lit(None).cast("string"))


def priority_rank(type_col: str | Column, priority: Sequence[str]) -> Column:
    """1-based position of a list type in ``priority``; any other type ranks after all of them."""
    expr = None
    for i, list_type in enumerate(priority, start=1):
        cond = col(type_col) == F.lit(list_type)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(priority) + 1))


def is_cid_url(url: str | Column) -> Column:
    """True when a GeoJSON feature URL carries a place key; a NULL URL is false."""
    return F.coalesce(col(url).contains(CID_URL_MARKER), F.lit(False))


def cid_from_url(url: str | Column) -> Column:
    """The text between the first and second ``=`` of a URL (to its end if there is no second)."""
    return F.split_part(col(url), F.lit("="), F.lit(2))


def is_hex_row(url: str | Column) -> Column:
    """True when a CSV URL ends in a lower-case ``0x<hex>:0x<hex>`` pair with nothing after it."""
    return F.coalesce(col(url).rlike(HEX_PAIR_PATTERN), F.lit(False))


def cid_from_hex(url: str | Column) -> Column:
    """Second hex number of a valid CSV URL as unsigned decimal text; NULL if invalid or above 2^64-1."""
    digits = F.regexp_extract(col(url), HEX_PAIR_PATTERN, 1)
    significant = F.regexp_replace(digits, r"^0+", "")
    return (
        F.when(~is_hex_row(url), F.lit(None).cast("string"))
        .when(significant == "", F.lit("0"))
        .when(F.length(significant) <= 16, F.conv(significant, 16, 10))
        .otherwise(F.lit(None).cast("string"))
    )


def is_canonical_cid(cid: str | Column) -> Column:
    """True for one or more ASCII digits, no leading zero, value at most 2^64-1."""
    c = col(cid)
    shape = c.rlike(CANONICAL_CID_PATTERN)
    fits = (F.length(c) < 20) | ((F.length(c) == 20) & (c <= F.lit(MAX_UNSIGNED_64)))
    return F.coalesce(shape & fits, F.lit(False))


def null_if_nan(c: str | Column) -> Column:
    """A NaN double becomes NULL; every other value is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def both_present(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Promotion's notion of a position: both axes non-NULL, zero counting as present."""
    return col(lat).isNotNull() & col(lon).isNotNull()


def name_missing(name: str | Column = "name") -> Column:
    """Diagnostic notion of a missing name: NULL or empty."""
    return F.coalesce(col(name) == F.lit(""), F.lit(True))


def coordinate_missing(c: str | Column) -> Column:
    """Diagnostic notion of a missing coordinate: NULL, NaN or zero."""
    return F.coalesce(F.isnan(col(c)) | (col(c) == F.lit(0.0)), F.lit(True))


def place_url(cid: str | Column = "cid") -> Column:
    return F.concat(F.lit(schemas.PLACE_URL_PREFIX), col(cid))


def decimal_text(c: str | Column) -> Column:
    """A double as plain decimal text with 7 decimals, rounded half up, e.g. ``-9.0000000``; infinities by name.

    A double of 1e20 or more is whole. Its own digits are filled up with zeros, as no decimal type could hold them all.
    """
    value = col(c)
    digits = F.abs(value).cast("string")  # such as 1.25E31
    mantissa = F.split_part(digits, F.lit("E"), F.lit(1))
    decimals = F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
    exponent = F.split_part(digits, F.lit("E"), F.lit(2)).try_cast("int")
    whole = F.concat(F.replace(mantissa, F.lit("."), F.lit("")), F.repeat(F.lit("0"), exponent - decimals))
    huge = F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("")), whole, F.lit(".0000000"))
    return (
        F.when(F.abs(value) == F.lit(float("inf")), value.cast("string"))
        .when(F.abs(value) >= F.lit(1e20), huge)
        .otherwise(F.when(F.abs(value) < F.lit(1e20), value).cast(T.DecimalType(38, 7)).cast("string"))
    )


def search_url(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Coordinate search link; NULL when either axis is NULL."""
    return F.concat(F.lit(schemas.SEARCH_URL_PREFIX), decimal_text(lat), F.lit(","), decimal_text(lon))


def display_name(name: str | Column = "name", width: int = 30) -> Column:
    """First ``width`` code points of a name, or ``n/a`` when it is NULL or empty."""
    return F.coalesce(F.nullif(F.substring(col(name), 1, width), F.lit("")), F.lit("n/a"))


def display_coordinate(c: str | Column) -> Column:
    """``n/a`` for a NULL or zero coordinate, else its 7-decimal text."""
    return F.when(col(c).isNull() | (col(c) == F.lit(0.0)), F.lit("n/a")).otherwise(decimal_text(c))


def sorted_joined(values: Column, sep: str = ",") -> Column:
    """Distinct values of an array, sorted in code-point order and joined."""
    return F.array_join(F.array_sort(F.array_distinct(values)), sep)


_SPACE_RUN = re.compile(r"\s+")

# Ship the UDF below by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form(text: str | None) -> str | None:
    """NFC, trimmed, inner white-space runs as one space, then default lower case."""
    if text is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", text).strip()).lower()


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_form, na_action="ignore")


def name_key(name: str | Column = "name") -> Column:
    """Normal form of a name, so case, spacing and Unicode form do not matter."""
    return _name_key_udf(col(name))
