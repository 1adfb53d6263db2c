"""Test helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.definitions import load_sql_definition
from lauter.sources.inputs import SCHEMAS


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    schema = SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark, schema, rows):
    """Create a DataFrame using a StructType, a DDL string or a named input table's schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(path, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(path) / f"{name}.parquet",
        )
    return str(path)


def read_input_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_multiset(df, *columns):
    """Collect a DataFrame, or the selected columns, as a multiset of tuples."""
    return _to_multiset((df.select(*columns) if columns else df).collect())


def _to_multiset(rows):
    # Normalize NaNs: tuples containing NaN compare equal only if it is the same object.
    return Counter(
        tuple(value if value == value else math.nan for value in row) for row in rows
    )


def run_reference_sql(data_dir, query_name):
    """Run the named SQL definition on ``data_dir`` in DuckDB and return its columns and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.execute(load_sql_definition(query_name))
    columns = [column[0] for column in result.description]
    return columns, result.fetchall()


def get_reference_rows(data_dir, query_name):
    columns, rows = run_reference_sql(data_dir, query_name)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_reference(result_df, data_dir, query_name):
    columns, expected = run_reference_sql(data_dir, query_name)
    assert result_df.columns == columns
    actual = collect_multiset(result_df)
    expected = _to_multiset(expected)
    assert (actual - expected, expected - actual) == ({}, {})


def at(day, hour=0.0):
    """Return the UTC timestamp for the given day and hour in May 2025."""
    return datetime(2025, 5, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def make_daily_listing(record_id, listing_id, timestamp, **fields):
    """Build a ``daily_listings`` row. ``arrived_at`` defaults to the fetch timestamp."""
    row = {
        "record_id": record_id,
        "id": listing_id,
        "fetched_at": timestamp,
        "arrived_at": timestamp,
    }
    return row | fields


def make_bronze_file_row(page, content, feed_id=1, per_page=2, modified_at=at(1)):
    return {
        "feed_id": feed_id,
        "file_name": f"raw_page={page}_items={per_page}.json",
        "modified_at": modified_at,
        "content": content if isinstance(content, str) else json.dumps(content),
    }


def get_parquet_mtimes(path):
    """Map each non-hidden Parquet file under ``path`` to its modification time."""
    files = {file.relative_to(path): file for file in Path(path).rglob("*.parquet")}
    return {
        str(relative_path): file.stat().st_mtime_ns
        for relative_path, file in files.items()
        if not str(relative_path).startswith("_")
    }


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def spy_on_materialize(monkeypatch, module):
    """Patch ``module.materialize`` and return a list that captures each DataFrame passed to it."""
    captured_dfs, materialize = [], module.materialize
    monkeypatch.setattr(
        module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def sum_plan_metric(df, metric_name):
    """Execute a DataFrame and sum a metric over all nodes of its physical plan."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName() == "ReusedExchange":
            return 0
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return children_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def to_unit_vectors(latitudes, longitudes):
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
