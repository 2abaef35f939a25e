"""Test that the level report shuffles each measure's keys separately rather than their combinations."""

from playmart.maintenance.queries import _LEVEL_REPORT_SQL
from tests.support import collect_multiset, measured

VIEWS = {
    "songplays": """SELECT CAST(NULL AS string) AS level, id % 50 AS user_id, id div 50 AS song_id,
        id div 500 AS artist_id, id % 7 AS start_time FROM range(0, 5000, 1, 1)""",
    "time": "SELECT id AS start_time, 2021 AS year, 1 AS month, int(id % 3 + 1) AS day FROM range(7)",
    "users": "SELECT id % 40 AS id FROM range(80)",
    "songs": "SELECT id % 90 AS id FROM range(180)",
    "artists": "SELECT id % 8 AS id FROM range(16)",
}


def test_level_report_shuffles_far_fewer_rows_than_fact_count(spark):
    session = spark.newSession()
    for name, statement in VIEWS.items():
        session.sql(statement).createTempView(name)
    with measured(spark) as metrics:
        assert collect_multiset(session.sql(_LEVEL_REPORT_SQL)) == {
            (None, 5000, 50, 40, 90, 8, 3): 1
        }
    assert metrics["shuffled"] < 1000
