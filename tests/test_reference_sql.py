"""Each report with a reference SQL statement returns exactly the rows of that statement.

The SQL runs in DuckDB over the same Parquet tables; keys are the columns that
are not measured values, and values are compared with a small tolerance.
"""

import pytest

from kpiflow import runs
from kpiflow.plans.sql import available, reference_sql

from compare import assert_same_rows, duckdb_rows, spark_rows

MEASURE_TYPES = ("double",)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(runs, name)(spark, sf001)
    keys = [f.name for f in df.schema.fields if f.dataType.simpleString() not in MEASURE_TYPES]
    expected = duckdb_rows(sf001, reference_sql(name))
    assert_same_rows(spark_rows(df), expected, keys)
