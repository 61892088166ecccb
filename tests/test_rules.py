"""The declared rules of the written tables, on a small made-up data folder."""

from folders import write_folder

from waymark import jobs

JSON = "Saved Places.json"


def test_every_broken_rule_is_reported(spark, tmp_path):
    folder = write_folder(
        spark,
        tmp_path / "data",
        archive_registry=[(1, "a.zip", "h1", 10), (1, "b.zip", "h2", 20), (3, "c.zip", "h1", 30)],
        place_observations=[
            ("5", "saved", None, 1.0, 2.0, 10, 1, JSON, 0),  # nameless winner
            ("6", "saved", "x", 1.0, 2.0, 10, 9, JSON, 0),  # archive 9 is not registered
            ("7", "saved", "x", 1.0, 2.0, 10, 9, JSON, 1),
        ],
        published_places=[("8", "saved", "a", 1.0, 2.0), ("8", "saved", "b", 1.0, 2.0)],
        coordinate_entries=[(1, "5", 1.0, 2.0, None), (2, "5", None, 2.0, None), (3, "5", None, None, None)],
    )
    found = {tuple(r) for r in jobs.constraint_violations(spark, folder).collect()}
    assert found == {
        ("archive_registry", "unique", "1", 2),
        ("archive_registry", "unique", "h1", 2),
        ("stage_places", "foreign_key", "9", 2),
        ("valid_places", "not_null", "5", 1),
        ("published_places", "unique", "8|saved", 2),
        ("load_coordinates", "not_null", "5", 2),
    }
