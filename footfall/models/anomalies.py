"""Unsupervised anomaly detection for client IP addresses.

The baseline is each feature's empirical distribution over all IPs. An IP's score is the sum of its
per-feature surprisals, ``-ln(fraction of IPs with at least its value)``, as in ECOD (Li et al.,
2022). Only high values are anomalous. The method is non-parametric, a few outliers cannot distort
the baseline, and the largest term explains the score.
"""

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.logins import filter_known_ips
from footfall.functions.events import is_failure, is_get, is_success
from footfall.functions.time import MINUTE, period_index
from footfall.functions.urls import is_static_file, strip_query_string
from footfall.operators.timeline import with_global_rank
from footfall.storage import keeps_only_result, materialize

FEATURES = (
    "requests",
    "other_methods",
    "distinct_pages",
    "pages_per_static_file",
    "peak_requests_per_minute",
    "logins",
    "failures",
    "accounts",
    "accounts_only_failed",
    "peak_failures_per_minute",
)

# Values are binned on a log scale, so a feature has at most a few hundred bins.
_BINS_PER_DOUBLING = 4
_SCORE_DECIMALS = 6


def _compute_peak_per_minute(events: DataFrame, output_col: str) -> DataFrame:
    minute_counts = events.groupBy("ip", period_index("ts", MINUTE)).count()
    return minute_counts.select("ip", F.col("count").alias(output_col))


@keeps_only_result
def client_traits(requests: DataFrame, logins: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every IP with a request or login attempt."""
    path = strip_query_string("url").alias("path")
    requests = materialize(
        filter_known_ips(requests).select("ip", "ts", "method", path)
    )
    logins = filter_known_ips(logins)
    is_static = is_static_file(F.col("path"))
    path_stats = requests.groupBy("ip", "path").agg(
        F.count("*").alias("requests"),
        F.count_if(~is_get()).alias("other_methods"),
        F.count_if(is_static).alias("static_files"),
    )
    account_stats = logins.groupBy("ip", "user_id").agg(
        F.count("*").alias("logins"),
        F.count_if(is_failure()).alias("failures"),
        F.count_if(is_success()).alias("successes"),
    )
    combined_stats = path_stats.drop("path")
    for stats in (
        account_stats.drop("user_id"),
        _compute_peak_per_minute(requests, "requests_per_minute"),
        _compute_peak_per_minute(logins.where(is_failure()), "failures_per_minute"),
    ):
        combined_stats = combined_stats.unionByName(stats, allowMissingColumns=True)

    page_requests = F.sum("requests") - F.sum("static_files")
    only_failed = (F.col("failures") > 0) & (F.col("successes") == 0)
    features = combined_stats.groupBy("ip").agg(
        *(
            F.sum(name).alias(name)
            for name in ("requests", "other_methods", "logins", "failures")
        ),
        F.count_if(F.col("static_files") == 0).alias("distinct_pages"),
        (page_requests / (F.sum("static_files") + 1)).alias("pages_per_static_file"),
        F.max("requests_per_minute").alias("peak_requests_per_minute"),
        F.count("logins").alias("accounts"),
        F.count_if(only_failed).alias("accounts_only_failed"),
        F.max("failures_per_minute").alias("peak_failures_per_minute"),
    )
    return features.select("ip", *FEATURES).fillna(0)


def _log_bin(trait: str) -> Column:
    return F.floor(F.log2(F.col(trait) + 1) * _BINS_PER_DOUBLING).cast("int")


def _fit_surprisal_by_bin(clients: DataFrame) -> dict[str, list[float]]:
    """Compute the surprisal (negative log upper-tail probability) of each bin of each feature."""
    bins = F.posexplode(F.array(*map(_log_bin, FEATURES))).alias("trait", "level")
    histograms = defaultdict(dict)
    for feature_index, bin_index, count in (
        clients.select(bins).groupBy("trait", "level").count().collect()
    ):
        histograms[FEATURES[feature_index]][bin_index] = count

    def compute_surprisal(histogram: dict[int, int], min_bin: int) -> float:
        tail_count = sum(
            count for bin_index, count in histogram.items() if bin_index >= min_bin
        )
        return log(sum(histogram.values()) / tail_count)

    return {
        feature: [
            compute_surprisal(histogram, bin_index)
            for bin_index in range(max(histogram) + 1)
        ]
        for feature, histogram in histograms.items()
    }


def rank_anomalous_clients(clients: DataFrame) -> DataFrame:
    """Add each IP's ``score``, ``rank`` (most anomalous first) and top feature, ``main_trait``."""
    surprisal_by_bin = _fit_surprisal_by_bin(clients)
    surprisals = {
        name: F.get(F.lit(surprisal_by_bin.get(name, [0.0])), _log_bin(name))
        for name in FEATURES
    }
    contributions = (
        F.struct(value.alias("surprise"), F.lit(name).alias("trait"))
        for name, value in surprisals.items()
    )
    scored = clients.withColumns(
        {
            "score": F.round(sum(surprisals.values()), _SCORE_DECIMALS),
            "main_trait": F.greatest(*contributions)["trait"],
        }
    )
    sort_keys = [
        F.round(-F.col("score") * 10**_SCORE_DECIMALS).cast("bigint"),
        F.xxhash64("ip"),
    ]
    return with_global_rank(scored, sort_keys, "rank").select(
        "rank", "ip", "score", "main_trait", *FEATURES
    )
