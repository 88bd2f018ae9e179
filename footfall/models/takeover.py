"""Classify account takeovers versus benign login failures, using security reviews as labels.

The static rules count failures, but account owners also mistype passwords. A takeover is marked by
a successful login from an IP new to the account, especially one with failures on other accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.logins import filter_known_ips
from footfall.functions.events import is_failure, is_success, all_not_null
from footfall.functions.time import DAY, HOUR, utc_date
from footfall.models import classifier
from footfall.operators.skew import lookup
from footfall.storage import materialize

ACCOUNT_DAY_KEYS = ("user_id", "login_date")

_REGULARIZATION = 0.01
# A human needs more than this many seconds to retype a password.
_BOT_PACE_THRESHOLD = 8


def _aggregate_daily_ip_logins(logins: DataFrame) -> DataFrame:
    """Aggregate logins by account, IP and day, adding the IP's history as of that day."""
    epoch_seconds = F.unix_seconds("ts")
    daily_logins = materialize(
        logins.groupBy("user_id", "ip", utc_date("ts").alias("login_date")).agg(
            F.count_if(is_success()).alias("successes"),
            F.count_if(is_failure()).alias("failures"),
            F.min(F.when(is_success(), epoch_seconds)).alias("first_success"),
            F.min(F.when(is_failure(), epoch_seconds)).alias("first_failure"),
        )
    )
    only_failed = (F.col("successes") == 0) & (F.col("failures") > 0)
    cumulative_window = Window.partitionBy("ip").orderBy("login_date")
    ip_reputation = (
        filter_known_ips(daily_logins)
        .groupBy("ip", "login_date")
        .agg(
            F.sum(F.count("*")).over(cumulative_window).alias("address_uses"),
            F.sum(F.count_if(only_failed))
            .over(cumulative_window)
            .alias("address_misses"),
        )
    )
    first_success_date = F.min(
        F.when(F.col("successes") > 0, F.col("login_date"))
    ).over(Window.partitionBy("user_id", "ip"))
    return lookup(daily_logins, ip_reputation, ["ip", "login_date"], "left").withColumn(
        "is_familiar", (first_success_date < F.col("login_date")).eqNullSafe(True)
    )


def _build_feature_aggregates() -> dict[str, Column]:
    """Return the expressions that aggregate per-IP rows into account-day features."""
    is_familiar = F.col("is_familiar")
    has_success = F.col("successes") > 0
    is_new_ip_success = ~is_familiar & has_success
    retry_interval = F.try_divide(
        F.col("first_success") - F.col("first_failure"), "failures"
    )
    is_night_login = F.col("first_success") % DAY < 6 * HOUR

    def max_over_new_ip_successes(value: Column) -> Column:
        return F.max(F.when(is_new_ip_success, value))

    return {
        "any_success": F.max(has_success),
        "familiar_success": F.max(is_familiar & has_success),
        "familiar_failures": F.log1p(F.sum(F.when(is_familiar, F.col("failures")))),
        "strange_failures": F.log1p(F.sum(F.when(~is_familiar, F.col("failures")))),
        "strange_failing_addresses": F.log1p(
            F.count_if(~is_familiar & (F.col("failures") > 0))
        ),
        "stranger_got_in": F.max(is_new_ip_success),
        "stranger_failed_first": max_over_new_ip_successes(retry_interval >= 0),
        "stranger_was_scripted": max_over_new_ip_successes(
            (retry_interval >= 0) & (retry_interval < _BOT_PACE_THRESHOLD)
        ),
        "stranger_came_at_night": max_over_new_ip_successes(is_night_login),
        "stranger_uses": max_over_new_ip_successes(F.log("address_uses")),
        "stranger_misses": max_over_new_ip_successes(F.log1p("address_misses")),
        "stranger_miss_share": max_over_new_ip_successes(
            F.col("address_misses") / (F.col("address_uses") + 1)
        ),
    }


def build_account_day_features(logins: DataFrame) -> DataFrame:
    """Compute ``features`` for each account and day, with no leakage from later days."""
    features = (
        F.coalesce(expr.cast("double"), F.lit(0.0))
        for expr in _build_feature_aggregates().values()
    )
    return (
        _aggregate_daily_ip_logins(logins)
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(F.array(*features).alias("features"))
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reviewed account-day as ``label``."""
    labelled_reviews = reviews.where(all_not_null("taken_over"))
    return labelled_reviews.groupBy(*ACCOUNT_DAY_KEYS).agg(
        F.max_by("taken_over", "review_id").alias("label")
    )


def train(
    account_days: DataFrame, reviews: DataFrame, cutoff: date
) -> classifier.Model:
    """Fit a model on the labelled account-days before ``cutoff``."""
    examples = account_days.join(
        get_latest_labels(reviews.where(F.col("login_date") < cutoff)),
        list(ACCOUNT_DAY_KEYS),
    )
    return classifier.fit(
        materialize(examples), len(_build_feature_aggregates()), _REGULARIZATION
    )


def evaluate_holdout(scores: DataFrame, reviews: DataFrame, cutoff: date) -> DataFrame:
    """Compute AUC on the labelled account-days on or after ``cutoff``."""
    holdout_labels = get_latest_labels(reviews.where(F.col("login_date") >= cutoff))
    return classifier.evaluate_auc(scores.join(holdout_labels, list(ACCOUNT_DAY_KEYS)))
