"""Compare each analysis and audit with hand-calculated results derived independently of its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftree.catalog import QUERIES
from rooftree.sources.tables import SCHEMAS
from tests.support import assert_same_rows
from tests.worked_examples import EXAMPLES


def make_typed_table(rows, schema):
    """Build an Arrow table, filling missing columns with null and converting values in decimal columns to Decimal."""
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    def run_example(query, folder):
        for name, rows in EXAMPLES[query].tables.items():
            schema = (
                to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
                if name in SCHEMAS
                else None
            )
            pq.write_table(
                (
                    make_typed_table(rows, schema)
                    if schema
                    else pa.Table.from_pylist(rows)
                ),
                folder / f"{name}.parquet",
            )
        return QUERIES[query](spark, str(folder)).toArrow()

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(run_example, query, tmp_path_factory.mktemp(query))
            for query in selected_queries
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_worked_example(query, outcomes):
    actual = outcomes[query].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in EXAMPLES[query].expected
    ]
    assert_same_rows(actual, make_typed_table(expected, actual.schema))
