"""Test validation against a pure Python reference implementation of the schema. Invalid documents are synthetic."""

import copy
import json
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, StructType

from missionlake.operators.validation import validate_documents, to_stored_json
from missionlake.plans.audits.stored import store_violations
from missionlake.plans.ingest.documents import (
    normalize_docs,
    repair_docs,
    validate_launch_documents,
)
from missionlake.schema import ANY, BOOLEAN, LAUNCH_SCHEMA, NUMBER, TEXT
from missionlake.sources import inputs
from tests.builders import (
    make_feed_rows,
    make_df,
    make_launch,
    payload,
    make_raw_launch_rows,
    write_tables,
)

ABSENT = object()
REPLACEMENT_VALUES = [
    *(ABSENT, None, True, 0, 1.0, 2, 1.5, 2**63 - 1, 2**63, -1e20),
    *(
        "",
        "5",
        "5.0",
        "1e2",
        " 5",
        "nan",
        "Infinity",
        "true",
        "OFF",
        "y",
        "{}",
        "2024-05-01",
    ),
    *([], [None], ["a"], [1], {}, [{}]),
]
BOOLEAN_STRINGS = dict.fromkeys("1 t true y yes on".split(), True) | dict.fromkeys(
    "0 f false n no off".split(), False
)


def coerce_scalar(value, data_type):
    """Coerce a JSON value to a string, boolean, float or integer; return None if it cannot be coerced."""
    if data_type == TEXT or isinstance(value, (list, dict)):
        return value if isinstance(value, str) else None
    if data_type == BOOLEAN:
        return (
            BOOLEAN_STRINGS.get(value.lower())
            if isinstance(value, str)
            else {0: False, 1: True}.get(value)
        )
    if isinstance(value, str) and not re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value
    ):
        return None
    number = Decimal(value)
    if data_type == NUMBER:
        return float(number) if math.isfinite(number) else None
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def read(value, data_type, path, violations):
    """Recursively coerce a value to ``data_type``, adding any rule violations to ``violations``."""
    if data_type == ANY:
        return value
    if value is None:
        return violations.add(f"{path}:null")
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [
            read(element, data_type.elementType, f"{path}[]", violations)
            for element in value
        ]
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            f.name: read_field(value, f, f"{path}.{f.name}".lstrip("."), violations)
            for f in data_type
        }
    coerced = (
        None
        if isinstance(data_type, (ArrayType, StructType))
        else coerce_scalar(value, data_type)
    )
    if coerced is None:
        violations.add(f"{path}:wrong_type")
    elif path == "date_utc" and not coerced.startswith("2024-05-01"):
        violations.add("date_utc:unreadable_date")
    return coerced


def read_field(parent, field, path, violations):
    if isinstance(field.dataType, ArrayType):
        return read(parent.get(field.name, []), field.dataType, path, violations)
    if field.nullable and parent.get(field.name) is None:
        return None
    if field.name not in parent:
        return violations.add(f"{path}:missing")
    return read(parent[field.name], field.dataType, path, violations)


def iter_json_paths(value, prefix=()):
    if isinstance(value, (dict, list)):
        for key in value if isinstance(value, dict) else range(len(value)):
            yield (*prefix, key)
            yield from iter_json_paths(value[key], (*prefix, key))


def replace_at_path(document, path, value):
    parent = document = copy.deepcopy(document)
    for key in path[:-1]:
        parent = parent[key]
    if value is ABSENT:
        del parent[path[-1]]
    else:
        parent[path[-1]] = value
    return document


def content(text):
    """Parse JSON for comparison, wrapping numbers so that 1 equals 1.0 but, unlike in Python, not true."""
    return json.loads(
        text,
        **dict.fromkeys(
            ["parse_int", "parse_float"], lambda literal: (Decimal(literal),)
        ),
    )


def collect_validation_results(spark, *documents):
    validated_df = validate_documents(
        make_df(spark, "launch_docs", make_feed_rows(*documents)), "doc"
    )
    return sorted(
        validated_df.select(
            "doc_id", "status", "reason", "launch_id", to_stored_json().alias("form")
        ).collect()
    )


def test_validation_matches_reference_for_each_path_and_value(spark):
    base_doc = make_launch(
        launch_delay_seconds=3,
        crew=[{"crew": "x", "role": None}],
        failures=["leak"],
        unknown=1,
    )
    documents = [
        replace_at_path(base_doc, path, value)
        for path in iter_json_paths(base_doc)
        for value in REPLACEMENT_VALUES
    ]
    for document, result in zip(
        documents, collect_validation_results(spark, *documents), strict=True
    ):
        violations = set()
        expected = read(document, LAUNCH_SCHEMA, "", violations)
        assert result.reason == (" ".join(sorted(violations)) or None), document
        assert (result.status, result.launch_id) == (
            "invalid" if violations else "valid",
            expected["id"],
        )
        if not violations:
            assert content(result.form) == content(
                json.dumps(expected | {"launch_delay_seconds": None})
            )


def test_anything_but_one_json_object_is_malformed(spark):
    valid_json = json.dumps(make_launch())
    malformed_docs = [
        *(
            None,
            "",
            "null",
            "17",
            json.dumps(valid_json),
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json.replace('"', "'"),
        ),
        *(
            valid_json + suffix
            for suffix in ("x", "}", "]", ",", ",null", "]}", ",null]}", valid_json)
        ),
        *(
            valid_json + suffix
            for suffix in (
                ',"end of text"',
                ',null],"end_of_text":true} junk',
                ',null],"more":[1',
            )
        ),
        valid_json.replace("220.5", "NaN"),
    ]
    assert {
        (r.status, r.reason, r.launch_id)
        for r in collect_validation_results(spark, *malformed_docs)
    } == {("malformed", "$:malformed", None)}


@pytest.mark.parametrize(
    ("field", "spelling", "value"),
    [
        ("window", "9007199254740993.0", 2**53 + 1),
        ("window", "1e400", None),
        ("details", "1e400", None),
    ],
)
def test_numbers_exceeding_double_precision_or_range(spark, field, spelling, value):
    (result,) = collect_validation_results(
        spark, json.dumps(make_launch(**{field: "?"})).replace('"?"', spelling)
    )
    assert (result.form and json.loads(result.form)[field]) == value


def test_normalization_is_idempotent(spark, awkward_dir):
    normalized_df = normalize_docs(inputs.launch_docs(spark, awkward_dir))
    rows = sorted(normalized_df.collect())
    assert rows == sorted(
        normalize_docs(
            normalized_df.selectExpr("doc_id", "launch_data AS doc")
        ).collect()
    )
    assert all(
        json.loads(row.launch_data)["launch_delay_seconds"] == row.launch_delay_seconds
        for row in rows
    )


def test_rejected_documents_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    docs = make_feed_rows(make_launch("good"), make_launch("bad", name=None), "{cut")
    validate_launch_documents(
        spark, write_tables(tmp_path, launch_docs=docs), out=f"{tmp_path}/out"
    )
    output_rows = sorted(
        spark.read.parquet(f"{tmp_path}/out")
        .select("doc_id", "route", "reason", "doc")
        .collect()
    )
    assert [row.doc for row in output_rows] == [row["doc"] for row in docs]
    assert [row.route for row in output_rows] == [
        "accepted",
        "quarantine",
        "quarantine",
    ]
    assert [row.reason for row in output_rows] == [None, "name:null", "$:malformed"]


def test_repair_resolves_payload_ids_and_preserves_other_fields(spark):
    document = make_launch(payloads=["p1", "p1"], unknown={"kept": None})
    payloads_df = make_df(
        spark,
        "payload_records",
        [{"payload_id": "p1", "payload_name": "Probe", "mass_kg": 2.5}],
    )
    (row,) = repair_docs(
        make_df(spark, "launch_docs", make_feed_rows(document)), payloads_df
    ).collect()
    repaired_doc = json.loads(row.doc)
    assert (row.outcome, row.total_mass_kg) == ("repaired", 5)
    assert [(p["name"], p["customers"]) for p in repaired_doc["payloads"]] == [
        ("Probe", [])
    ] * 2
    assert repaired_doc | {"payloads": ["p1", "p1"]} == document


def test_integrity_audit_reports_rows_violating_load_rules(spark):
    rows = make_raw_launch_rows(
        *(
            make_launch("sound"),
            make_launch("twice"),
            make_launch("twice"),
            make_launch("early", upcoming=True),
        ),
        make_launch("broken", "soon", payloads=[payload(name=None)]),
    )
    rows.append(rows[0] | {"id": "misfiled"})
    assert set(store_violations(make_df(spark, "raw_launches", rows)).collect()) == {
        ("twice", "repeated_id", 2),
        ("early", "upcoming", 1),
        ("broken", "date_utc:unreadable_date", 1),
        ("broken", "payloads[].name:null", 1),
        ("misfiled", "another_id", 1),
    }
