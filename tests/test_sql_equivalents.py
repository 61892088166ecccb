"""Every job with a plain-SQL statement of its result agrees with DuckDB on the stored tables."""

import pytest

from frames import differences
from sql_pairs import PAIRS
from waymark import jobs
from waymark.operators.staging import LoadRejected


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_at_sf001(spark, sf001, name):
    job, sql = PAIRS[name]
    assert differences(job(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("name", sorted(set(PAIRS) - {"load_coordinates"}))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = PAIRS[name]
    assert differences(job(spark, odd), odd, sql) == []


def test_lookup_load_fails_whole_on_missing_coordinate(spark, odd):
    with pytest.raises(LoadRejected):
        jobs.load_coordinates(spark, odd)
