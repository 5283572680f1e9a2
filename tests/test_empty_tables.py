"""Tests that jobs succeed on empty source tables, such as on a day when no data was collected."""

from pathlib import Path

import pytest

from visatide.catalog import get_jobs


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_jobs()
        if name not in ("status_text_model", "titled_exports")
    ],
)
def test_empty_input_returns_no_rows(spark, tables, name):
    assert get_jobs()[name](spark, tables.path).collect() == []


def test_empty_exports_include_headers(spark, tables, out):
    assert [
        row.is_header
        for row in get_jobs()["titled_exports"](spark, tables.path, out).collect()
    ] == [True, True]
    headers = sorted(
        file.read_text().partition(",")[0] for file in Path(out).rglob("part-*")
    )
    assert headers == ["As At Month", "State"]
