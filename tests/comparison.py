"""Compare a query's rows and schema against its DuckDB reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.sources.warehouse import SCHEMAS


def connect(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with the warehouse's feeds as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{warehouse_dir}/{name}.parquet')"
        )
    return connection


def _canonicalize(table: pa.Table) -> pa.Table:
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_keys = [
        (name, "ascending")
        for name, dtype in types.items()
        if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(types)).sort_by(sort_keys)


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, warehouse_dir: str
) -> int:
    """Assert that ``result`` matches the schema and rows of ``sql``, and return the row count."""
    actual = _canonicalize(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    with connect(warehouse_dir) as connection:
        expected = _canonicalize(pa.table(connection.sql(sql)))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
    return actual.num_rows
