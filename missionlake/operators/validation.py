"""Validate launch documents against the schema using only built-in expressions.

Most documents take the *fast path*: every value has the expected JSON type and no array is missing, so one
typed parse both reads and validates them. Only the rest are reparsed as variants, and their unverified
fields are checked against the rules. No step shuffles or fails on bad input, so the same code works for
batch and streaming.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from missionlake.functions import json_values
from missionlake.functions.instants import instant_sql
from missionlake.functions.json_values import let
from missionlake.functions.launches import launch_delay
from missionlake.operators.rules import violations_sql
from missionlake.schema import ANY, BOOLEAN, INTEGER, LAUNCH_SCHEMA, NUMBER, TEXT

# Intermediate types that every accepted representation of an integer or a boolean can be cast to.
_LENIENT_TYPES = {INTEGER: DecimalType(19), BOOLEAN: TEXT}


def validate_documents(df: DataFrame, document_col: str = "document") -> DataFrame:
    """Validate the JSON string in ``document_col`` and add these columns:

    * ``status``: ``malformed`` (not a JSON object), ``invalid`` (violates a rule) or ``valid``;
    * ``reason``: the space-separated ``path:problem`` violations, null for a valid document;
    * ``launch_id``: the document's id if it is a JSON string, regardless of status;
    * ``launch``: a valid document cast to the declared types, with missing arrays made empty; otherwise null.
    """
    # Catalyst would inline a projected expression into every filter on it. A generator that yields
    # one row per input row is evaluated once, however the caller uses its columns.
    return df.selectExpr(
        "*", f"inline(array({_validation_sql(document_col)}))"
    ).selectExpr(
        "*",
        """CASE WHEN reason IS NULL THEN 'valid' WHEN reason = '$:malformed' THEN 'malformed'
                ELSE 'invalid' END AS status""",
    )


def parse_violations(reason_col: str = "reason") -> Column:
    """Parse a reason string into an array of structs with ``field_path`` and ``problem``."""
    return F.expr(
        f"""transform(split({reason_col}, ' '), word -> named_struct(
                'field_path', split_part(word, ':', 1), 'problem', split_part(word, ':', 2)))"""
    )


def to_stored_json(launch_col: str = "launch") -> Column:
    """Serialize a launch struct to the store's JSON format, keeping null fields and adding the launch delay."""
    delay = launch_delay(f"{launch_col}.static_fire_date_utc", f"{launch_col}.date_utc")
    with_delay = F.col(launch_col).withField("launch_delay_seconds", delay)
    return F.to_json(with_delay, {"ignoreNullFields": "false"})


@cache
def _validation_sql(text: str) -> str:
    """Build SQL that validates a JSON string and returns a struct of ``reason``, ``launch_id`` and ``launch``."""
    checks = _field_checks("plain", LAUNCH_SCHEMA) | {
        "date_utc": f"{instant_sql('plain.date_utc')} IS NOT NULL"
    }
    result = f"""
        IF({_all_true("cleared")},
           struct(string(NULL) AS reason, plain.id AS launch_id, plain AS launch),
           {let("value", json_values.parse_variant(text), _rule_validation_sql("value", "cleared"))})"""
    valid_flags = f"IF(plain IS NULL, NULL, array({', '.join(checks.values())}))"
    return let(
        "plain",
        json_values.parse_struct(text, LAUNCH_SCHEMA),
        let("cleared", valid_flags, result),
    )


def _rule_validation_sql(value: str, valid_flags: str) -> str:
    lenient_cast = (
        f"try_cast({value} AS {_to_lenient_type(LAUNCH_SCHEMA).simpleString()})"
    )
    return let(
        "words",
        violations_sql(value, valid_flags),
        f"""struct(
            IF(array_size(words) > 0, array_join(words, ' '), NULL) AS reason,
            {json_values.as_string(json_values.get_field(value, "id"))} AS launch_id,
            IF(array_size(words) > 0, NULL, {let("loose", lenient_cast, _cast_to_declared_type("loose", LAUNCH_SCHEMA))}) AS launch)""",
    )


def _field_checks(value: str, schema: StructType, depth: int = 0) -> dict[str, str]:
    """Map each field of a struct from the typed parse to a SQL predicate that is true if it is definitely valid."""
    checks = {}
    for field in schema:
        field_ref = f"{value}.{field.name}"
        check = _is_definitely_valid(field_ref, field.dataType, depth)
        may_be_null = field.nullable and not isinstance(field.dataType, ArrayType)
        checks[field.name] = (
            f"({field_ref} IS NULL OR {check})" if may_be_null else check
        )
    return checks


def _is_definitely_valid(value: str, data_type: DataType, depth: int) -> str:
    """Build a SQL predicate that is true if a value is present and definitely valid, including nested values."""
    if isinstance(data_type, StructType):
        checks = ", ".join(_field_checks(value, data_type, depth).values())
        return _all_true(f"array({value} IS NOT NULL, {checks})")
    if isinstance(data_type, ArrayType) and data_type.elementType != ANY:
        item = f"item{depth}"
        return f"forall({value}, {item} -> {_is_definitely_valid(item, data_type.elementType, depth + 1)})"
    if data_type == TEXT:
        return json_values.was_json_string(value)
    return (
        f"abs({value}) < double('Infinity')"
        if data_type == NUMBER
        else f"{value} IS NOT NULL"
    )


def _all_true(flags: str) -> str:
    """Build a SQL predicate that is true if an array is non-null and contains neither false nor null."""
    return f"array_contains({flags}, false) IS FALSE"


def _to_lenient_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_lenient_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_lenient_type(data_type.elementType))
    return _LENIENT_TYPES.get(data_type, data_type)


def _cast_to_declared_type(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts a valid value from its lenient type to its declared type; missing arrays become empty."""
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {_cast_to_declared_type(f'{value}.{f.name}', f.dataType, depth)}"
            for f in data_type
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, StructType):
            item = f"item{depth}"
            value = f"transform({value}, {item} -> {_cast_to_declared_type(item, data_type.elementType, depth + 1)})"
        return f"coalesce({value}, array())"
    if data_type == BOOLEAN:
        return f"lower({value}) IN {(*json_values.TRUE_STRINGS, '1.0')}"
    return f"bigint({value})" if data_type == INTEGER else value
