"""Personalized item recommendations based on each shopper's category affinity.

The model assumes a shopper picks a category, then an item by its popularity in that category:

    score = (shopper's items in the category + prior * category's share) / (shopper's items + prior)
            * item's share of the category

Popularity counts distinct viewers, so repeat views have no effect. Items rank the same for all
shoppers within a category, and likewise across all categories they have not visited. A shopper's
top n items are therefore among the top n unseen items of each visited category and of the whole
catalogue. This gives exact results without a cross join of shoppers and items.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_view, all_not_null
from footfall.functions.time import start_of_day
from footfall.operators.ranking import top_n
from footfall.operators.skew import lookup, repartition_for_sort
from footfall.operators.timeline import Timeline, nearest_non_null, total
from footfall.storage import materialize

NUM_RECOMMENDATIONS = 10
# Weight of the global category distribution, as a pseudo-count of items viewed by the shopper.
PRIOR = 15.0

# The ``shelf`` column identifies a popularity ranking, one per category. These two sentinel ids
# are outside the int range to avoid colliding with real category ids.
_ALL_CATEGORIES_ID = 2**32
_NULL_CATEGORY_ID = 2**32 + 1


def _filter_valid_views(events: DataFrame) -> DataFrame:
    return events.where(is_view() & all_not_null("user_id", "item_id"))


def _build_popularity_rankings(seen_items: DataFrame) -> DataFrame:
    """Compute each item's zero-based rank (``place``) in its latest category and overall."""
    items = seen_items.groupBy("item_id").agg(
        F.count("*").alias("viewers"),
        F.coalesce(F.max("latest")["category_id"], F.lit(_NULL_CATEGORY_ID)).alias(
            "category"
        ),
    )
    ranking_items = materialize(
        items.withColumn(
            "shelf", F.explode(F.array("category", F.lit(_ALL_CATEGORIES_ID)))
        )
    )
    by_popularity = Timeline.of(
        ranking_items, ["shelf"], [-F.col("viewers"), F.col("item_id")]
    )
    viewer_totals = ranking_items.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_viewers")
    )
    ranked = lookup(
        by_popularity.before(place=total(F.lit(1))).rows, viewer_totals, ["shelf"]
    )
    share = F.col("viewers") / F.col("shelf_viewers")
    return ranked.select("shelf", "place", "item_id", "viewers", share.alias("share"))


def _find_unseen_ranks(seen_ranks: DataFrame, n: int) -> DataFrame:
    """Find the top ``n`` unseen ranks for each shopper and ranking in ``seen_ranks``.

    Returns them as the array ``free``, with the number of seen ranks as ``taken``. They are derived
    from the gaps between seen ranks, so the cost does not depend on their depth in the ranking.
    """
    group_keys = ("user_id", "shelf")
    ordered = Timeline.of(seen_ranks, group_keys, [F.col("place")]).before(
        previous=nearest_non_null(F.col("place")), passed=total(F.lit(1))
    )
    gap_start = F.coalesce(F.col("previous") + 1, F.lit(0))
    # Cap the gap at the n-th unseen rank, assuming no seen items from the start of this gap on.
    gap_end = F.least(F.col("place") - 1, F.col("passed") + n - 1)
    gap = F.when(gap_start <= gap_end, F.sequence(gap_start, gap_end))
    trailing_ranks = F.sequence(F.max("place") + 1, F.max("place") + n)
    unseen_ranks = F.slice(
        F.sort_array(F.concat(F.flatten(F.collect_list(gap)), trailing_ranks)), 1, n
    )
    return ordered.rows.groupBy(*group_keys).agg(
        F.count("*").alias("taken"), unseen_ranks.alias("free")
    )


def _lookup_candidate_items(
    unseen_ranks: DataFrame, rankings: DataFrame, n: int
) -> DataFrame:
    """Look up the items at the unseen ranks, keeping each shopper's candidates in one partition.

    Nearly all shoppers need the same few ranks. Those items are joined as a small lookup table,
    which avoids shuffling the much larger set of candidates.
    """
    join_keys = ["shelf", "place"]
    rank = F.explode("free").alias("place")
    required_ranks = materialize(unseen_ranks.select("shelf", rank).distinct())
    required_count = required_ranks.count()
    candidate_items = materialize(
        lookup(rankings, required_ranks, join_keys, "left_semi", required_count)
    )
    by_shopper = repartition_for_sort(
        unseen_ranks, ["user_id"], n * unseen_ranks.count()
    )
    candidate_ranks = by_shopper.select("user_id", "shelf", "taken", rank)
    return lookup(
        candidate_ranks, candidate_items, join_keys, table_rows=required_count
    )


def score_candidates(
    events: DataFrame, cutoff: date, n: int = NUM_RECOMMENDATIONS, prior: float = PRIOR
) -> DataFrame:
    """Score the unseen items that could be in a shopper's top ``n``.

    ``is_popular`` marks the ``n`` with the most viewers overall. Any of these may appear a second
    time with its full score, from its category ranking. ``score`` omits the model's denominator,
    which is constant per shopper.
    """
    latest_category = F.max(
        F.when(all_not_null("category_id"), F.struct("ts", "category_id"))
    ).alias("latest")
    past_views = _filter_valid_views(events).where(F.col("ts") < start_of_day(cutoff))
    seen_items = materialize(
        past_views.groupBy("user_id", "item_id").agg(latest_category)
    )
    rankings = materialize(_build_popularity_rankings(seen_items))
    ranking_row_count = rankings.count()

    item_ranks = rankings.select("item_id", "shelf", "place")
    seen_ranks = lookup(
        seen_items.select("user_id", "item_id"),
        item_ranks,
        ["item_id"],
        table_rows=ranking_row_count,
    )
    candidates = _lookup_candidate_items(
        materialize(_find_unseen_ranks(materialize(seen_ranks), n)), rankings, n
    )
    is_popular = F.col("shelf") == _ALL_CATEGORIES_ID
    affinity_score = F.when(is_popular, 0.0).otherwise(F.col("taken") * F.col("share"))
    popularity_score = F.col("viewers") * (prior / max(seen_items.count(), 1))
    score = (affinity_score + popularity_score).alias("score")
    scored = candidates.select(
        "user_id", "item_id", score, is_popular.alias("is_popular")
    )
    return top_n(scored, ["user_id", "is_popular"], "score", "item_id", n).select(
        *scored.columns
    )


def rank_top_candidates(scored: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Deduplicate each shopper's candidates and rank the top ``n``."""
    shortlist = top_n(scored, ["user_id"], "score", "item_id", 2 * n)
    deduplicated = shortlist.groupBy("user_id", "item_id").agg(
        F.max("score").alias("score")
    )
    return top_n(deduplicated, ["user_id"], "score", "item_id", n)


def evaluate_hits(
    recommendations: DataFrame, scored: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Count recommendations viewed from ``cutoff`` on, for the model and a popularity baseline."""
    join_keys = ["user_id", "item_id"]
    holdout_views = (
        _filter_valid_views(events)
        .where(F.col("ts") >= start_of_day(cutoff))
        .select(*join_keys)
        .distinct()
    )
    all_recommendations = recommendations.select(
        *join_keys, F.lit(True).alias("is_personal")
    ).union(scored.where("is_popular").select(*join_keys, F.lit(False)))
    return all_recommendations.join(holdout_views, join_keys).agg(
        F.count_if("is_personal").alias("hits"),
        F.count_if(~F.col("is_personal")).alias("baseline_hits"),
    )
