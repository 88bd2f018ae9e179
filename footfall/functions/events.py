"""Event type predicates for the four feeds. Comparisons are case- and whitespace-sensitive."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """True where none of ``columns`` is null."""
    return reduce(lambda acc, name: acc & F.col(name).isNotNull(), columns, F.lit(True))


def is_view() -> Column:
    """True for item page views."""
    return F.col("behavior") == "pv"


def is_favourite() -> Column:
    """True for add-to-favourites events."""
    return F.col("behavior") == "fav"


def is_cart() -> Column:
    """True for add-to-cart events."""
    return F.col("behavior") == "cart"


def is_purchase() -> Column:
    """True for purchase events."""
    return F.col("behavior") == "buy"


def is_get() -> Column:
    """True for HTTP GET requests."""
    return F.col("method") == "GET"


def is_post() -> Column:
    """True for HTTP POST requests."""
    return F.col("method") == "POST"


def is_failure() -> Column:
    """True for failed login attempts."""
    return F.col("status") == "error"


def is_success() -> Column:
    """True for successful login attempts."""
    return F.col("status") == "success"


def is_create() -> Column:
    """True for order creation events."""
    return F.col("event_type") == "create"


def is_pay() -> Column:
    """True for order payment events."""
    return F.col("event_type") == "pay"
