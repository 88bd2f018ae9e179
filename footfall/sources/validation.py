"""Split parser output into valid and rejected rows based on ``reject_reason``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InvalidInput(ValueError):
    """Raised when input does not match its feed's schema or format."""


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reject_reason`` column."""
    return parsed_df.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their ``reject_reason``."""
    return parsed_df.where(F.col("reject_reason").isNotNull())


def require_all_valid(parsed_df: DataFrame) -> None:
    """Raise :class:`InvalidInput` with a sample row if any row was rejected."""
    sample_row = rejected(parsed_df).first()
    if sample_row is not None:
        raise InvalidInput(f"malformed input: {sample_row.asDict()}")
