"""Top-k bigram and trigram collocation mining using best-first branch and bound.

A single pass counts all unigrams and bigrams. Trigrams are far more numerous, so they are counted
only for promising prefixes. The counts of a bigram ``w x`` bound every score its trigrams can affect:

- ``w x y`` scores at most f(w x) / f(w), which follows from splitting it after the first word;
- a bigram ``x y`` absorbed by ``w x y`` cannot be much more frequent than ``w x``, so it scores at
  most f(w x) / f(x), divided by the absorption ratio.

The bigrams form a frontier ordered by the larger of these bounds. Each iteration lowers a language's
score threshold and expands the prefixes whose bound meets it. This finalizes every phrase scoring at or
above the threshold, including ties. A language is complete once enough of those remain after absorption.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from playmart.llm.phrases import extract_ngrams, count_unigrams_and_bigrams
from playmart.llm.tasks import eager_shuffle_cleanup, sanitize_utf8
from playmart.operators.bloom import bloom_prune
from playmart.operators.joins import lookup_join
from playmart.operators.rows import top_per_group
from playmart.session import configured
from playmart.storage.scratch import release_spills, spill

SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

_PAIR_KEYS = ["lang", "first", "second"]

# Initial number of bigrams to consider per requested phrase, and its growth factor per iteration.
_FIRST_REACH, _GROWTH = 2, 8


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for selecting the ``top`` phrases per language with at least ``min_count`` occurrences.

    A bigram is absorbed (excluded) if one such trigram covers at least ``absorbing_percent`` of its occurrences.
    """

    top: int = 2000
    min_count: int = 10
    absorbing_percent: int = 50

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.absorbing_percent) < 1:
            raise ValueError("top, min_count and absorbing_percent must be at least 1")


def mine_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top phrases per ``lang``, with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Each ``text`` is lowercased (ASCII only), split into clauses on ``.,;:!?`` and line breaks, and
    tokenized on spaces and tabs. ``a`` is the phrase count and ``n`` is the language's total word count.
    Splitting a phrase in two gives parts with counts ``l`` and ``r``, and a score of
    floor(SCALE * a * a / (l * r)), computed exactly. The lowest-scoring split is used, or the earlier
    one on a tie. Ranking ties are broken by ``a`` and then by phrase.

    A null ``lang`` becomes 'und'. Null and empty texts contribute no words, long texts are not truncated,
    and duplicate rows are counted each time. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        sanitize_utf8().alias("text"),
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        search = PhraseSearch(texts, settings)
        while not search.is_settled():
            search.expand()
        return search.finish()


class PhraseSearch:
    """Search state backed by materialized tables. ``triples`` holds one DataFrame of trigrams per iteration."""

    def __init__(self, texts: DataFrame, settings: CollocationSettings):
        self._texts = texts
        self._settings = settings
        self._reach = _FIRST_REACH * settings.top
        self._counts = spill(count_unigrams_and_bigrams(texts, settings.min_count))
        self._pairs = spill(self._scored_pairs())
        # Pending languages. Prefixes with a bound of at least expanded_from have already been expanded.
        self._open = spill(
            self._pairs.select("lang", lit(SCALE + 1).alias("expanded_from")).distinct()
        )
        self._survivors: DataFrame | None = None
        self.triples: list[DataFrame] = []

    def is_settled(self) -> bool:
        return self._survivors is not None and self._open.isEmpty()

    def expand(self) -> None:
        """Lower each pending language's threshold and count the trigrams of the newly eligible prefixes."""
        thresholds = spill(
            self._open.join(
                _score_at_rank(self._pairs, self._reach), "lang", "left"
            ).fillna(0, "floor")
        )
        prefixes = lookup_join(self._pairs, thresholds, ["lang"], "inner").where(
            "bound >= floor AND bound < expanded_from"
        )
        self.triples.append(spill(self._scored_triples(prefixes)))

        stale_spills = [
            self._open,
            thresholds,
            *([] if self._survivors is None else [self._survivors]),
        ]
        self._survivors = spill(self._unabsorbed())
        finalized_counts = (
            lookup_join(self._survivors, thresholds, ["lang"], "inner")
            .where("score >= floor")
            .groupBy("lang")
            .count()
        )
        pending_langs = thresholds.where("floor > 0").join(
            finalized_counts.where(col("count") >= self._settings.top),
            "lang",
            "left_anti",
        )
        self._open = spill(
            pending_langs.select("lang", col("floor").alias("expanded_from"))
        )
        self._reach *= _GROWTH
        release_spills(*stale_spills)

    def finish(self) -> DataFrame:
        """Return the final ranking. Unresolved phrases score below a threshold that enough finalized phrases meet."""
        top_k = self._settings.top
        sort_order = [desc("score"), desc("a"), "phrase"]
        totals = self._counts.where(isnull("first")).select("lang", col("a").alias("n"))
        thresholds = spill(_score_at_rank(self._survivors, top_k))
        candidates = lookup_join(self._survivors, thresholds, ["lang"]).where(
            "floor IS NULL OR score >= floor"
        )
        top_phrases = top_per_group(candidates, ["lang"], sort_order, top_k).join(
            totals, "lang"
        )
        # By default, Spark only pushes a window group limit below the shuffle for limits of up to 1,000 rows.
        with configured(
            top_phrases.sparkSession,
            "spark.sql.optimizer.windowGroupLimitThreshold",
            str(top_k),
        ):
            ranking = spill(
                top_phrases.select(
                    "lang",
                    col("rank").cast("long"),
                    "phrase",
                    "a",
                    "l",
                    "r",
                    "n",
                    "score",
                )
            )
        release_spills(
            thresholds,
            self._counts,
            self._pairs,
            self._open,
            self._survivors,
            *self.triples,
        )
        return ranking

    def _scored_pairs(self) -> DataFrame:
        unigrams = self._counts.where("first IS NOT NULL AND second IS NULL").select(
            "lang", "first", "a"
        )
        bigrams = self._counts.where(isnotnull("second"))
        for word_col, count_col in (("first", "l"), ("second", "r")):
            bigrams = lookup_join(
                bigrams,
                unigrams.toDF("lang", word_col, count_col),
                ["lang", word_col],
                "inner",
            )
        prefix_bound = _scaled_ratio(["a"], ["l"])
        absorption_bound = _scaled_ratio(
            ["a", "100"], ["r", str(self._settings.absorbing_percent)]
        )
        upper_bound = least(greatest(prefix_bound, absorption_bound), lit(SCALE))
        return bigrams.withColumns(
            {"score": _scaled_ratio(["a", "a"], ["l", "r"]), "bound": upper_bound}
        )

    def _scored_triples(self, prefixes: DataFrame) -> DataFrame:
        """Score the trigrams of these prefixes, filtering map-side and aggregating before joins to avoid hot keys."""
        candidates = bloom_prune(
            extract_ngrams(self._texts, "first", "second", "third"),
            prefixes,
            _PAIR_KEYS,
        )
        counts = candidates.groupBy(*_PAIR_KEYS, "third").agg(count("*").alias("a"))
        prefix_counts = prefixes.select(*_PAIR_KEYS, "a", "l").toDF(
            *_PAIR_KEYS, "head", "start"
        )
        suffix_counts = self._pairs.select(*_PAIR_KEYS, "a", "r").toDF(
            "lang", "second", "third", "tail", "end"
        )
        trigrams = lookup_join(
            counts.where(col("a") >= self._settings.min_count),
            prefix_counts,
            _PAIR_KEYS,
            "inner",
        )
        trigrams = lookup_join(
            trigrams, suffix_counts, ["lang", "second", "third"], "inner"
        )
        splits = [
            struct(
                _scaled_ratio(["a", "a"], [left, right]).alias("score"),
                lit(position).alias("place"),
                col(left).alias("l"),
                col(right).alias("r"),
            )
            for position, (left, right) in enumerate(
                [("start", "tail"), ("head", "end")]
            )
        ]
        return trigrams.withColumn("cut", least(*splits)).select(
            *_PAIR_KEYS, "third", "a", "cut.l", "cut.r", "cut.score"
        )

    def _unabsorbed(self) -> DataFrame:
        """Return the trigrams counted so far, plus the bigrams not absorbed by any of them."""
        trigrams = reduce(DataFrame.unionByName, self.triples)
        contained_bigrams = trigrams.selectExpr(
            "lang", "a", "stack(2, first, second, second, third) AS (first, second)"
        )
        max_trigram_counts = contained_bigrams.groupBy(*_PAIR_KEYS).agg(
            F.max("a").alias("longer")
        )
        is_unabsorbed = isnull("longer") | (
            100 * col("longer") < self._settings.absorbing_percent * col("a")
        )
        bigrams = lookup_join(self._pairs, max_trigram_counts, _PAIR_KEYS).where(
            is_unabsorbed
        )
        phrase = concat_ws(" ", "first", "second", "third").alias("phrase")
        return bigrams.unionByName(trigrams, allowMissingColumns=True).select(
            "lang", phrase, "a", "l", "r", "score"
        )


def _score_at_rank(phrases: DataFrame, rank: int) -> DataFrame:
    """Return the score at ``rank`` as ``floor`` for each language with enough phrases.

    The window runs over a score histogram, so ``SCALE`` bounds its partition size.
    """
    histogram = phrases.groupBy("lang", "score").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("score"))
    )
    eligible_scores = histogram.withColumn("at_least", cumulative_count).where(
        col("at_least") >= rank
    )
    return eligible_scores.groupBy("lang").agg(F.max("score").alias("floor"))


def _scaled_ratio(numerator: list[str], denominator: list[str]) -> Column:
    """Compute floor(SCALE * product(numerator) / product(denominator)) using 38-digit decimals."""
    numerator_sql, denominator_sql = (
        " * ".join(f"CAST({term} AS decimal(38,0))" for term in terms)
        for terms in (numerator, denominator)
    )
    return expr(f"({SCALE} * {numerator_sql}) div ({denominator_sql})")
