"""Helpers for building test tables and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from visatide.catalog import get_jobs, get_sql_statement
from visatide.sources.files import Folder
from visatide.sources.tables import SCHEMAS
from visatide.workspace import shared_folder

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

BASE_TIME = datetime(2026, 3, 1, 12)

# Defaults for columns that a test row omits. All values are synthetic.
_DEFAULT_VALUES = {
    "as_at_month": "01/2026",
    "visa_type": "Subclass 190 State Backed",
    "occupation_group": "9101",
    "occupation": "910111 Tidal Data Analyst",
    "eoi_status": "SUBMITTED",
    "points": "75",
    "nominated_state": "VIC",
    "http_status": 200,
    "url": "https://site.example/page",
    "release_month": date(2026, 2, 1),
    "is_header": False,
    **dict.fromkeys(
        ["loaded_at", "fetched_at", "received_at", "requested_at"], BASE_TIME
    ),
    **dict.fromkeys(["eoi_id", "export_id", "session_id", "feed_id", "run_id"], 1),
}


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling in default values. The first column defaults to the 1-based row number."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [
            {**_DEFAULT_VALUES, schema.names[0]: n, **row}
            for n, row in enumerate(rows, 1)
        ],
        schema,
    )


class SourceTables:
    """A directory of Parquet source tables, all initially empty."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.path = str(folder)
        for name in SCHEMAS:
            self.put(name, [])

    def put(self, name: str, rows: list[dict]) -> str:
        pq.write_table(make_arrow_table(name, rows), f"{self.path}/{name}.parquet")
        return self.path


def write_landing_file(landing_dir: Path, name: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in the table's landing directory."""
    table_dir = landing_dir / name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


@contextmanager
def setting(spark, name: str, value):
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("- Exchange ")


def get_pre_shuffle_plan(df) -> str:
    """Return the scan-side part of the physical plan, which runs before any exchange."""
    return get_physical_plan(df).rpartition("Exchange")[2]


def list_intermediate_tables(spark) -> set[str]:
    """Return the names of the intermediate tables in the shared directory."""
    return {
        name
        for name in Folder(spark, shared_folder(spark)).names()
        if name.startswith("step-")
    }


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(
    data_dir: str, statement: str, table_names=tuple(SCHEMAS)
) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(df, expected) -> None:
    """Assert that the DataFrame has the expected rows, ignoring row order and floating-point rounding."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(a, b) -> bool:
        return a == b or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, abs_tol=1e-12)
        )

    actual_rows = sorted(collect_tuples(df), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(spark, data_dir: str, name: str) -> None:
    columns, expected = run_sql(data_dir, get_sql_statement(name))
    result_df = get_jobs()[name](spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
