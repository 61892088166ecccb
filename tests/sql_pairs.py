"""Jobs paired with the SQL statement of their expected result."""

from waymark import jobs
from waymark.operators import sql_equivalents as q

PAIRS = {
    "normalize_missing": (jobs.normalize_missing, q.NORMALIZED_OBSERVATIONS_SQL),
    "stage_places": (jobs.stage_places, q.STAGED_HISTORY_SQL),
    "load_counts": (jobs.load_counts, q.LOAD_COUNTS_SQL),
    "load_coordinates": (jobs.load_coordinates, q.LOOKUP_LOAD_SQL),
    "filter_located": (jobs.filter_located, q.LOCATED_HISTORY_SQL),
    "insert_manual_places": (jobs.insert_manual_places, q.MANUAL_INSERT_SQL),
    "valid_places_by_name": (jobs.valid_places_by_name, q.GOLDEN_BY_NAME_SQL),
    "export_projection": (jobs.export_projection, q.EXPORT_ROWS_SQL),
    "multi_list_places": (jobs.multi_list_places, q.MULTI_LIST_SQL),
    "multi_list_sorted": (jobs.multi_list_sorted, q.MULTI_LIST_NUMBERED_SQL),
    "multi_list_report": (jobs.multi_list_report, q.MULTI_LIST_DISPLAY_SQL),
    "place_links": (jobs.place_links, q.LINKS_SQL),
    "display_fields": (jobs.display_fields, q.DISPLAY_SQL),
    "completeness_counts": (jobs.completeness_counts, q.COMPLETENESS_SQL),
    "incomplete_places": (jobs.incomplete_places, q.INCOMPLETE_RECORDS_SQL),
    "place_lifespan": (jobs.place_lifespan, q.LIFESPAN_SQL),
    "list_membership_changes": (jobs.list_membership_changes, q.MEMBERSHIP_CHANGES_SQL),
    "list_sizes_by_month": (jobs.list_sizes_by_month, q.LIST_SIZES_SQL),
    "malformed_cids": (jobs.malformed_cids, q.MALFORMED_KEYS_SQL),
    "lookup_conflicts": (jobs.lookup_conflicts, q.LOOKUP_CONFLICTS_SQL),
    "late_archives": (jobs.late_archives, q.LATE_ARCHIVES_SQL),
    "unloaded_archives": (jobs.unloaded_archives, q.UNLOADED_ARCHIVES_SQL),
    "archive_growth": (jobs.archive_growth, q.ARCHIVE_GROWTH_SQL),
    "returning_places": (jobs.returning_places, q.RETURNING_PLACES_SQL),
}
