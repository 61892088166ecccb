"""The jobs' results stated in plain SQL, for checking them with DuckDB.

Each constant is a standalone DuckDB query over the stored tables registered
as views under their table names (``place_observations``,
``coordinate_entries``, ``published_places``, ``manual_places``,
``archive_registry``). They spell out with windows and self-joins what the
Spark jobs compute with aggregations and blocked scans, so the tests can
compare the two. Rankings are written exactly as the jobs document them.
"""

from __future__ import annotations

# Shared building blocks ----------------------------------------------------

_OBSERVATIONS = """
obs AS (
  SELECT cid, type, name,
         CASE WHEN lower(CAST(latitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE latitude END AS latitude,
         CASE WHEN lower(CAST(longitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE longitude END AS longitude,
         created_at, archive_id, member, ordinal
  FROM place_observations
)"""

_HISTORY = (
    _OBSERVATIONS
    + """,
h AS (
  SELECT cid, type, name, latitude, longitude, created_at, archive_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cid, type, archive_id ORDER BY ordinal) AS rn FROM obs
  ) WHERE rn = 1
)"""
)

_LOOKUP = """
l AS (
  SELECT cid, latitude, longitude, entry_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY entry_id) AS rn FROM coordinate_entries
  ) WHERE rn = 1
)"""

_DISPLAY_NAME = "coalesce(nullif(substring({c}, 1, 30), ''), 'n/a')"

def _display_coordinate(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = 0 THEN 'n/a' ELSE CAST(CAST({c} AS DECIMAL(18,7)) AS VARCHAR) END"

# Staging -------------------------------------------------------------------

NORMALIZED_OBSERVATIONS_SQL = "WITH " + _OBSERVATIONS + "\nSELECT * FROM obs"

STAGED_HISTORY_SQL = "WITH " + _HISTORY + "\nSELECT * FROM h"

LOAD_COUNTS_SQL = """
SELECT o.archive_id, o.member, o.offered, k.inserted, o.offered - k.inserted AS skipped
FROM (SELECT archive_id, member, count(*) AS offered FROM place_observations GROUP BY archive_id, member) o
JOIN (SELECT archive_id, member, count(*) AS inserted
      FROM (SELECT DISTINCT archive_id, member, cid, type FROM place_observations)
      GROUP BY archive_id, member) k
USING (archive_id, member)
"""

LOOKUP_LOAD_SQL = (
    "WITH "
    + _LOOKUP
    + """
SELECT l.cid, l.latitude, l.longitude, l.entry_id, 1::BIGINT AS inserted, n.n - 1 AS skipped
FROM l JOIN (SELECT cid, count(*) AS n FROM coordinate_entries GROUP BY cid) n USING (cid)
"""
)

LOCATED_HISTORY_SQL = "WITH " + _HISTORY + "\nSELECT * FROM h WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

# Golden table ----------------------------------------------------------------

MANUAL_INSERT_SQL = """
WITH m AS (
  SELECT * FROM manual_places mp
  WHERE cid IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM published_places pp WHERE pp.cid = mp.cid AND pp.type = mp.type)
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cid, type ORDER BY created_at ASC NULLS LAST, name, latitude, longitude) AS rn FROM m
  ) WHERE rn = 1
)
SELECT cid, type, name, latitude, longitude FROM published_places
UNION ALL
SELECT cid, type, name, latitude, longitude FROM w
"""

GOLDEN_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY name, cid, type) AS row_no, cid, type, name, latitude, longitude
FROM published_places
"""

EXPORT_ROWS_SQL = """
SELECT type, cid, latitude AS lat, longitude AS lon, name FROM published_places
WHERE type IN ('favourite', 'saved', 'wishlist')
"""

# Reports ---------------------------------------------------------------------

_MULTI = (
    "WITH "
    + _HISTORY
    + """,
m AS (
  SELECT archive_id, count(*) AS occurrence_count, cid, min(name) AS name,
         string_agg(DISTINCT type, ',' ORDER BY type) AS place_types
  FROM h GROUP BY archive_id, cid HAVING count(*) > 1
)
"""
)

MULTI_LIST_SQL = _MULTI + "SELECT * FROM m"

MULTI_LIST_NUMBERED_SQL = (
    _MULTI
    + """SELECT row_number() OVER (ORDER BY archive_id, occurrence_count DESC, cid) AS row_no,
       archive_id, occurrence_count, cid, name, place_types FROM m"""
)

MULTI_LIST_DISPLAY_SQL = (
    _MULTI
    + f"""SELECT row_number() OVER (ORDER BY archive_id, occurrence_count DESC, cid) AS row_no,
       archive_id, occurrence_count, 'https://maps.google.com/?cid=' || cid AS cid_link,
       {_DISPLAY_NAME.format(c="name")} AS name, place_types AS types FROM m"""
)

LINKS_SQL = (
    "WITH "
    + _HISTORY
    + """
SELECT cid, type, archive_id, 'https://maps.google.com/?cid=' || cid AS place_url,
       'https://www.google.com/maps/search/?api=1&query='
         || CAST(CAST(latitude AS DECIMAL(18,7)) AS VARCHAR) || ','
         || CAST(CAST(longitude AS DECIMAL(18,7)) AS VARCHAR) AS search_url
FROM h"""
)

DISPLAY_SQL = (
    "WITH "
    + _HISTORY
    + f"""
SELECT cid, type, archive_id, {_DISPLAY_NAME.format(c="name")} AS name_display,
       {_display_coordinate("latitude")} AS latitude_display,
       {_display_coordinate("longitude")} AS longitude_display
FROM h"""
)

_RECORDS = """
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY archive_id, member, ordinal) AS rn FROM place_observations
  ) WHERE rn = 1
)"""
_NO_NAME = "(name IS NULL OR name = '')"
_NAN = "lower(CAST({c} AS VARCHAR)) LIKE '%nan'"
_NO_COORDS = (
    "(latitude IS NULL OR " + _NAN.format(c="latitude") + " OR latitude = 0"
    " OR longitude IS NULL OR " + _NAN.format(c="longitude") + " OR longitude = 0)"
)

COMPLETENESS_SQL = (
    "WITH "
    + _RECORDS
    + f"""
SELECT archive_id, count(*) AS extracted, count_if({_NO_NAME}) AS without_name,
       count_if({_NO_COORDS}) AS without_coordinates
FROM r GROUP BY archive_id"""
)

INCOMPLETE_RECORDS_SQL = (
    "WITH "
    + _RECORDS
    + f"""
SELECT archive_id, member, ordinal, 'no_name' AS issue, cid, type, name,
       'https://maps.google.com/?cid=' || cid AS place_url FROM r WHERE {_NO_NAME}
UNION ALL
SELECT archive_id, member, ordinal, 'no_coordinates' AS issue, cid, type, name,
       'https://maps.google.com/?cid=' || cid AS place_url FROM r WHERE {_NO_COORDS}"""
)

LIFESPAN_SQL = (
    "WITH "
    + _HISTORY
    + """
SELECT cid, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(DISTINCT archive_id) AS n_archives, count(DISTINCT type) AS n_lists,
       string_agg(DISTINCT type, ',' ORDER BY type) AS lists
FROM h GROUP BY cid"""
)

MEMBERSHIP_CHANGES_SQL = (
    "WITH "
    + _HISTORY
    + """,
a AS (SELECT archive_id, max(created_at) AS created_at FROM h GROUP BY archive_id),
e AS (
  SELECT h.cid, h.archive_id, a.created_at, string_agg(DISTINCT h.type, ',' ORDER BY h.type) AS types
  FROM h JOIN a USING (archive_id) GROUP BY h.cid, h.archive_id, a.created_at
),
s AS (SELECT *, lag(types) OVER (PARTITION BY cid ORDER BY created_at, archive_id) AS previous_types FROM e)
SELECT cid, archive_id, created_at, previous_types, types FROM s
WHERE previous_types IS NOT NULL AND previous_types <> types"""
)

ARCHIVE_GROWTH_SQL = (
    "WITH "
    + _HISTORY
    + """,
a AS (SELECT archive_id, max(created_at) AS created_at FROM h GROUP BY archive_id),
s AS (SELECT *, row_number() OVER (ORDER BY created_at, archive_id) AS seq FROM a),
p AS (SELECT DISTINCT h.cid, s.seq FROM h JOIN s USING (archive_id)),
per AS (
  SELECT seq, count(*) AS places,
         count_if(NOT EXISTS (SELECT 1 FROM p q WHERE q.cid = p.cid AND q.seq = p.seq - 1)) AS added,
         count_if(NOT EXISTS (SELECT 1 FROM p q WHERE q.cid = p.cid AND q.seq = p.seq + 1)) AS leaving
  FROM p GROUP BY seq
)
SELECT s.archive_id, s.created_at, sp.archive_id AS previous_archive_id,
       coalesce(per.places, 0) AS places, coalesce(per.added, 0) AS added, coalesce(prev.leaving, 0) AS removed
FROM s LEFT JOIN per USING (seq) LEFT JOIN per prev ON prev.seq = s.seq - 1 LEFT JOIN s sp ON sp.seq = s.seq - 1"""
)

RETURNING_PLACES_SQL = (
    "WITH "
    + _HISTORY
    + """,
a AS (SELECT archive_id, max(created_at) AS created_at FROM h GROUP BY archive_id),
s AS (SELECT *, row_number() OVER (ORDER BY created_at, archive_id) AS seq FROM a),
p AS (SELECT DISTINCT h.cid, s.seq, s.created_at FROM h JOIN s USING (archive_id)),
e AS (
  SELECT cid, count_if(NOT EXISTS (SELECT 1 FROM p q WHERE q.cid = p.cid AND q.seq = p.seq - 1)) AS entries,
         min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM p GROUP BY cid
)
SELECT cid, entries - 1 AS n_returns, first_seen, last_seen FROM e WHERE entries > 1"""
)

_MONTH = "strftime(epoch_ms(created_at), '%Y-%m')"

LIST_SIZES_SQL = (
    "WITH "
    + _HISTORY
    + f"""
SELECT {_MONTH} AS month, type, count(DISTINCT archive_id) AS n_archives, count(*) AS n_rows,
       count(DISTINCT cid) AS n_places
FROM h GROUP BY ALL"""
)

MALFORMED_KEYS_SQL = (
    "WITH "
    + _HISTORY
    + """
SELECT cid, count(*) AS n_rows, count(DISTINCT archive_id) AS n_archives FROM h
WHERE NOT (regexp_full_match(cid, '0|[1-9][0-9]{0,19}')
           AND (length(cid) < 20 OR cid <= '18446744073709551615'))
GROUP BY cid"""
)

LOOKUP_CONFLICTS_SQL = (
    "WITH "
    + _LOOKUP
    + """
SELECT ce.cid, count(*) AS n_entries, count(DISTINCT (ce.latitude, ce.longitude)) AS n_positions,
       any_value(l.entry_id) AS kept_entry_id, any_value(l.latitude) AS latitude, any_value(l.longitude) AS longitude
FROM coordinate_entries ce JOIN l USING (cid) GROUP BY ce.cid HAVING count(*) >= 2"""
)

UNLOADED_ARCHIVES_SQL = """
SELECT id, path, hash, created_at FROM archive_registry ar
WHERE NOT EXISTS (SELECT 1 FROM place_observations po WHERE po.archive_id = ar.id)
"""

LATE_ARCHIVES_SQL = """
SELECT id, path, created_at, newest_earlier, newest_earlier - created_at AS lag_ms FROM (
  SELECT *, max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier
  FROM archive_registry
) WHERE newest_earlier > created_at
"""

