"""Fixed schemas of the stored tables and of the archive members.

Schemas are never inferred: every reader binds to one of these.
"""

from pyspark.sql import types as T

# The three lists a place can be saved to.
SAVED, FAVOURITE, WISHLIST = "saved", "favourite", "wishlist"

# Requested archive members, in the order their records are gathered.
SAVED_PLACES_JSON = "Saved Places.json"
FAVOURITE_PLACES_CSV = "Favourite places.csv"
WANT_TO_GO_CSV = "Want to go.csv"
REQUESTED_MEMBERS = (SAVED_PLACES_JSON, FAVOURITE_PLACES_CSV, WANT_TO_GO_CSV)

# Default list priority: favourite, wishlist, saved, then any other list. It only breaks ties in snapshot time.
DEFAULT_PRIORITY = (FAVOURITE, WISHLIST, SAVED)
# Alternative list priority: favourite, then saved, then any other list.
ALTERNATE_PRIORITY = (FAVOURITE, SAVED)

# Entry-name rules that map an archive entry to its list, first match wins.
LIST_RULES = (
    ("Saved Places", SAVED),
    ("Favourite places", FAVOURITE),
    ("Want to go", WISHLIST),
)

# Link templates used by the reports.
PLACE_URL_PREFIX = "https://maps.google.com/?cid="
SEARCH_URL_PREFIX = "https://www.google.com/maps/search/?api=1&query="

# Export dataset name per list (favourites is plural on purpose).
EXPORT_FILES = (
    (FAVOURITE, "favourites.csv"),
    (SAVED, "saved.csv"),
    (WISHLIST, "wishlist.csv"),
)

ARCHIVES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("hash", T.StringType(), False),
        T.StructField("created_at", T.LongType(), False),
    ]
)

# One row per (cid, type, archive_id): the staged history.
HISTORY = T.StructType(
    [
        T.StructField("cid", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("created_at", T.LongType(), False),
        T.StructField("archive_id", T.LongType(), False),
    ]
)

# The extraction log: history rows before deduplication, with their origin.
OBSERVATIONS = T.StructType(
    HISTORY.fields
    + [
        T.StructField("member", T.StringType(), False),
        T.StructField("ordinal", T.LongType(), False),
    ]
)

GOLDEN = T.StructType(
    [
        T.StructField("cid", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
    ]
)

LOOKUP = T.StructType(
    [
        T.StructField("cid", T.StringType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
    ]
)

COORDINATE_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), False),
        T.StructField("cid", T.StringType(), False),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("entered_at", T.TimestampType(), True),
    ]
)

MANUAL_PLACES = T.StructType(
    [
        T.StructField("cid", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

TAKEOUT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

# GeoJSON document of the saved-places member; coordinates are [lon, lat], read as text so that
# one odd value does not lose the array.
GEOJSON_DOCUMENT = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [T.StructField("coordinates", T.ArrayType(T.StringType()))]
                            ),
                        ),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("google_maps_url", T.StringType()),
                                    T.StructField(
                                        "location",
                                        T.StructType([T.StructField("name", T.StringType())]),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

# Columns of the two list CSV members, bound by header name.
CSV_COLUMNS = ("Title", "Note", "URL", "Comment")

EXPORT = T.StructType(
    [
        T.StructField("cid", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)
