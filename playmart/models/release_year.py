"""Imputation of missing release years in the song catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, median, nullif, when

from playmart.functions.text import normalize_text
from playmart.operators.joins import salted_lookup_join
from playmart.operators.rows import filled
from playmart.storage.scratch import checkpoint, spill

# Used only when the training set is empty.
_FALLBACK_YEAR = 2000.0


def estimate_years(catalog: DataFrame, held_out: Column) -> DataFrame:
    """Return an ``estimate`` for each song that has no ``known_year`` or is in the ``held_out`` test set.

    Releases by one artist or local scene tend to span only a few years. The estimate is the median
    year of the most specific group with training data: artist id, artist name, artist location, then
    the whole catalog. The median's aggregation state is one count per year, regardless of group size.
    """
    group_keys = {
        "act": col("artist_id"),
        "name": normalize_text("artist_name"),
        "town": normalize_text("artist_location"),
    }
    songs = checkpoint(
        filled(catalog, "song_id")
        .groupBy("song_id")
        .agg(
            F.min(when(col("year") > 0, col("year"))).alias("known_year"),
            *(
                F.min(nullif(value, lit(""))).alias(name)
                for name, value in group_keys.items()
            ),
        )
    )
    is_training = isnotnull("known_year") & ~held_out
    train_df = songs.where(is_training)
    predict_df = songs.where(~is_training)
    for name in group_keys:
        # Salting also handles skew from the many songs with a null join key.
        medians = spill(
            train_df.groupBy(name).agg(median("known_year").alias(f"by_{name}"))
        )
        predict_df = salted_lookup_join(
            predict_df,
            medians,
            [name],
            by="song_id",
            sample_from=songs.where(~is_training),
        )
    global_median = train_df.agg(median("known_year")).scalar()
    estimate = coalesce(
        *(f"by_{name}" for name in group_keys), global_median, lit(_FALLBACK_YEAR)
    )
    return predict_df.select("song_id", "known_year", estimate.alias("estimate"))
