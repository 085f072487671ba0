"""Test helpers for starting Spark, running DuckDB SQL and comparing tables ignoring row order."""

import io
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import build_session


def start_test_session(shared_folder: Path) -> SparkSession:
    """Start a local session tuned for small tables, with task retries enabled as on a cluster."""
    config = {
        "spark.checkpoint.dir": str(shared_folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(shared_folder / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.defaultJavaOptions": "-Xms2g -XX:TieredStopAtLevel=1",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[8, 2]", config)


def get_sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-10, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def collect_sorted_rows(table: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, table.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def executed_plan(table: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    table.collect()
    with redirect_stdout(io.StringIO()) as output:
        table.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
