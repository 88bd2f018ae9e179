"""Search sorted boundaries for the range that contains a value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many boundaries, a code-generated CASE WHEN chain is faster than the binary search,
# which Spark interprets.
_LINEAR_SEARCH_THRESHOLD = 64


def count_boundaries_below(
    key_columns: Sequence[Column], boundaries: Sequence[Sequence[int]]
) -> Column:
    """Count the ``boundaries`` (sorted integer tuples) that are less than ``key_columns``.

    Nulls sort first.
    """
    if len(key_columns) == 1 and 0 < len(boundaries) <= _LINEAR_SEARCH_THRESHOLD:
        value = key_columns[0].cast("bigint")
        count_below = F.when(value.isNull(), 0)
        for index, (boundary,) in enumerate(boundaries):
            count_below = count_below.when(value <= boundary, index)
        return count_below.otherwise(len(boundaries))

    # Use a single SQL expression: building thousands of literals individually takes seconds.
    literals = (
        f"array({', '.join(f'{part}L' for part in boundary)})"
        for boundary in boundaries
    )
    boundary_array = F.expr(f"array({', '.join(literals)})").cast(
        "array<array<bigint>>"
    )
    search_key = F.array(*(part.cast("bigint") for part in key_columns))
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length() or 1))]
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < search_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)
