"""Test that every query runs on empty input tables."""

import pytest

from lauter.catalog import find_queries
from lauter.definitions import has_sql_definition

QUERIES = find_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_sql_definition(name)]

# Queries whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "cleaning_impact": 8,
    "layer_reconciliation": 5,
    "raw_column_profile": 14,
}


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
