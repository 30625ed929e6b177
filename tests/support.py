"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom import plans
from tallyloom.sources.tables import SCHEMAS

SQL_FOLDER = Path(plans.__file__).parent / "sql"


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def text_lines(directory: Path) -> list[str]:
    return [
        line
        for part in directory.glob("part-*")
        for line in part.read_text(encoding="utf-8").split("\n")
        if line
    ]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB assumes there are no NaN values.
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0, 0) if value is None else (2, value)


def tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with a float tolerance. If both inputs are tables, also compare column names."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
    actual = tuples(actual)
    expected = tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def library_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written. Requires a non-adaptive plan."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def shuffled_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle bytes written. Requires a non-adaptive plan."""
    return _sum_shuffle_metric(df, "shuffleBytesWritten")


def _sum_shuffle_metric(df: DataFrame, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = metric.get().value() if metric.isDefined() else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.toArrow()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def archive_lines(
    lines: Iterable[str], day: int = 1, file_name: str = "a.gz"
) -> list[dict]:
    """Build the rows of one archive file for the given day in February 2019."""
    file_metadata = {
        "object_key": f"{day}/{file_name}",
        "archive_day": date(2019, 2, day),
        "topic": "event-prod",
    }
    return [
        {**file_metadata, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, 1)
    ]
