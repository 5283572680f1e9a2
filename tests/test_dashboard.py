"""Tests for jobs that parse recorded dashboard replies."""

import json

import pytest

from tests.support import (
    SourceTables,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
)
from visatide.catalog import get_jobs, get_sql_statement
from visatide.plans.dashboard import queries

REPLY_KINDS = [
    "month_list",
    "cube_size",
    "cube_def",
    "object_list",
    "export_link",
    "field_list",
    "variable_list",
]
ENGINE_REPLY_JOBS = [
    name for name in get_jobs() if "engine_replies" in (get_sql_statement(name) or "")
]


def make_reply(kind, path, value, **extra_columns):
    for key in reversed(["result", *path.split(".")]):
        value = {key: value}
    return {"kind": kind, "body": json.dumps(value), **extra_columns}


def make_named_items(*names):
    return [{"qName": name} for name in names]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    matrix = [
        [{"qText": "a", "qElemNumber": 1}],
        [],
        [{"qText": "", "qElemNumber": -2}],
        [{"qText": "a", "qElemNumber": 3}],
        [{"qText": "a"}],
    ]
    dimensions = [
        {
            "qDef": {"qFieldLabels": [""], "qFieldDefs": ["x"]},
            "qFallbackTitle": "As At Month",
        },
        {
            "qDef": {"qFieldLabels": [], "qFieldDefs": ["y"]},
            "qFallbackTitle": "Points",
            "qCalcCondition": {"qCond": {"qv": "1"}},
        },
        {},
    ]
    cube = {"qDimensions": dimensions, "qMeasures": [{}, {"qDef": {"qLabel": "n"}}]}
    objects = [
        {"qInfo": {"qId": "first"}},
        {"qMeta": {"title": "RESULTS"}},
        {"qInfo": {"qId": "t"}, "qData": {"visualization": "table"}},
    ]
    valid_replies = [
        make_reply(
            "month_list",
            "qLayout.qListObject.qDataPages",
            [{"qMatrix": matrix}, {"qMatrix": matrix[:1]}],
        ),
        make_reply("month_list", "qLayout.qListObject.qDataPages", []),
        make_reply("cube_def", "qProp.qHyperCubeDef", cube),
        make_reply("cube_def", "qProp.qHyperCubeDef", {}),
        *(
            make_reply("cube_size", "qLayout.qHyperCube.qSize", size)
            for size in ({}, {"qcx": 7}, {"qcy": 2**40})
        ),
        make_reply("object_list", "qAppObjectList.qItems", objects),
        make_reply(
            "variable_list",
            "qLayout.qVariableList.qItems",
            make_named_items("vSHOW", None, "other", "vSHOW", "Realestate"),
        ),
        make_reply(
            "field_list",
            "qFieldList.qItems",
            make_named_items("Old Occupation"),
            received_at=timestamp_at(-1),
        ),
        make_reply(
            "field_list",
            "qFieldList.qItems",
            make_named_items(None, "Partner Skills Score", "Points", "SUBCLASS"),
        ),
        make_reply("export_link", "qUrl", "/a.csv"),
        make_reply("export_link", "qUrl", "", session_id=2),
    ]
    # Synthetic, deliberately invalid reply bodies.
    bodies = [None, "", "[]", "{}", "{'result': {}}", '{"result": null}']
    bodies += ['{"error": {"message": " no "}}', '{"error": null}']
    invalid_replies = [
        {"kind": kind, "body": body, "received_at": timestamp_at(1)}
        for kind in REPLY_KINDS
        for body in bodies
    ]
    for row in valid_replies:
        invalid_replies += [
            {**row, "body": body, "session_id": 3}
            for body in (row["body"][:-1], row["body"] + "}")
        ]
    return SourceTables(tmp_path_factory.mktemp("dashboard") / "tables").put(
        "engine_replies", valid_replies + invalid_replies
    )


@pytest.mark.parametrize("name", ENGINE_REPLY_JOBS)
def test_matches_sql_on_edge_case_replies(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)


def test_export_plan_uses_latest_valid_replies(spark, awkward_dir, out):
    plans_df = queries.dashboard_export_plan(spark, awkward_dir, out)
    assert_same_rows(
        plans_df.filter("session_id = 1"),
        [
            (
                1,
                None,
                "Partner Skills Score",
                None,
                "SUBCLASS",
                "first",
                "https://reports.example/a.csv",
            )
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/incomplete_sessions").select("session_id"),
        [(2,), (3,)],
    )


def test_object_catalog_tolerates_malformed_items(spark, tables):
    items = '[null, "text", {"qInfo": [], "qMeta": {"title": "old", "title": "new"}}, {"qInfo": {"qId": "last"}}]'
    body = '{"result": {"qAppObjectList": {"qItems": ' + items + "}}}"
    catalog_df = queries.object_catalog(
        spark, tables.put("engine_replies", [{"kind": "object_list", "body": body}])
    )
    expected = [(0, None, ""), (1, None, ""), (2, None, "new"), (3, "last", "")]
    assert_same_rows(catalog_df.select("idx", "object_id", "title"), expected)
