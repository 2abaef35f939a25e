"""Test that the number of recommendation candidates per partition is bounded regardless of the total."""

from pyspark.sql.functions import spark_partition_id

from playmart.models import recommendations
from playmart.operators.rows import top_per_group
from tests.support import collect_multiset, make_event, make_log_df


def test_partition_count_scales_with_candidate_count(spark, monkeypatch):
    partition_sizes = []

    def top_per_group_spy(candidates_df, *ranking_args):
        partition_sizes.extend(
            collect_multiset(candidates_df.select(spark_partition_id())).values()
        )
        return top_per_group(candidates_df, *ranking_args)

    monkeypatch.setattr(recommendations, "_OFFERS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(recommendations, "top_per_group", top_per_group_spy)
    log_df = make_log_df(
        spark,
        [make_event(user_id=n, artist=f"artist {n}", song="song") for n in range(100)],
    )
    assert collect_multiset(recommendations.recommend(log_df), "user_id") == {
        (n,): 10 for n in range(100)
    }
    assert sum(partition_sizes) >= 1000 and max(partition_sizes) <= 100
