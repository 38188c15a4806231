"""Compile the schema into a rule table and find the violations in a parsed document.

There is one rule for each declared value, including array elements. The table is embedded in the query as a
literal, and a single expression checks every value against its rule, so the plan does not grow with the schema.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import ArrayType, DataType, StructType

from missionlake.functions import json_values
from missionlake.functions.instants import instant_sql
from missionlake.functions.json_values import let
from missionlake.schema import ANY, BOOLEAN, INTEGER, LAUNCH_SCHEMA, NUMBER, TEXT

_SCALAR_KINDS = {
    TEXT: "text",
    INTEGER: "integer",
    NUMBER: "number",
    BOOLEAN: "boolean",
    ANY: "any",
}
_RULE_TYPE = """
    struct<path: string, key: string, kind: string, may_be_absent: boolean, may_be_null: boolean,
           below: array<int>>"""


@dataclass
class Rule:
    """Constraints on one document path. ``below`` holds the rule indexes of its child fields or elements."""

    path: str
    key: str | None
    kind: str
    may_be_absent: bool
    may_be_null: bool
    below: list[int] = field(default_factory=list)


def build_rule_table(schema: StructType = LAUNCH_SCHEMA) -> list[Rule]:
    """Flatten a schema into a list of rules, with the rule for the document root first."""
    rules: list[Rule] = []

    def add_rule(
        data_type: DataType,
        path: str,
        key: str | None,
        may_be_absent: bool,
        may_be_null: bool,
    ) -> int:
        index = len(rules)
        kind = {StructType: "object", ArrayType: "list"}.get(
            type(data_type)
        ) or _SCALAR_KINDS[data_type]
        rules.append(
            Rule(path, key, kind, may_be_absent, may_be_null and kind != "list")
        )
        if kind == "object":
            prefix = f"{path}." if path else ""
            children = [
                add_rule(f.dataType, prefix + f.name, f.name, f.nullable, f.nullable)
                for f in data_type
            ]
            rules[index].below = children
        elif kind == "list":
            element_type = data_type.elementType
            rules[index].below = [
                add_rule(element_type, f"{path}[]", None, False, element_type == ANY)
            ]
        return index

    add_rule(schema, "", None, False, False)
    return rules


def violations_sql(document: str, valid_flags: str) -> str:
    """Build SQL for the sorted ``path:problem`` violations of a variant document; an empty array if it is valid.

    A problem is missing, null, wrong_type or unreadable_date. Children of an invalid value are not checked,
    and a non-object document yields only ``$:malformed``. ``valid_flags`` is SQL for an array with one flag per
    top-level field, or null; fields flagged true are already known to be valid and are skipped.
    """
    rules = build_rule_table()
    rule_table = f"from_json('{json.dumps([asdict(rule) for rule in rules])}', 'array<{_RULE_TYPE}>')"
    violations = f"transform({_declared_values_sql(document, valid_flags, _rule_depth(rules))}, node -> {_node_violation_sql()})"
    sorted_violations = let(
        "rules",
        rule_table,
        f"sort_array(array_distinct(filter({violations}, word -> word IS NOT NULL)))",
    )
    return f"IF({_is_object(document)}, {sorted_violations}, array('$:malformed'))"


def _declared_values_sql(document: str, valid_flags: str, depth: int) -> str:
    """Build SQL listing, breadth-first, the ``rule`` index and ``value`` of each declared node not flagged valid."""
    rules_to_check = f"""IF(parent.rule > 0, rules[parent.rule].below,
                      filter(rules[0].below, (n, place) -> {valid_flags}[place] IS NOT TRUE))"""
    members = let(
        "members",
        "try_cast(parent.value AS MAP<STRING, VARIANT>)",
        f"""transform(IF(members IS NULL, NULL, {rules_to_check}),
                      n -> struct(n AS rule, members[rules[n].key] AS value))""",
    )
    elements = """transform(try_cast(parent.value AS ARRAY<VARIANT>),
                            element -> struct(rules[parent.rule].below[0] AS rule, element AS value))"""
    children = f"CASE rules[parent.rule].kind WHEN 'object' THEN {members} WHEN 'list' THEN {elements} END"
    return f"""
        flatten(aggregate(
            sequence(1, {depth}),
            array(array(struct(0 AS rule, {document} AS value))),
            (levels, level) -> array_append(
                levels, flatten(transform(levels[level - 1], parent -> coalesce({children}, array()))))))"""


def _node_violation_sql() -> str:
    """Build SQL for the ``path:problem`` violation of a ``node``; null if its value is valid."""
    rule, value = "rules[node.rule]", "node.value"
    type_matches = f"""
        CASE {rule}.kind
            WHEN 'text' THEN {json_values.as_string(value)} IS NOT NULL
            WHEN 'list' THEN try_cast({value} AS ARRAY<STRUCT<>>) IS NOT NULL
            WHEN 'boolean' THEN {json_values.is_boolean_like(value)}
            WHEN 'object' THEN {_is_object(value)}
            WHEN 'integer' THEN {json_values.is_integer_like(value)}
            WHEN 'number' THEN {json_values.is_number_like(value)}
            ELSE true END"""
    launch_time = let("text", json_values.as_string(value), instant_sql("text"))
    return f"""{rule}.path || ':' ||
        CASE WHEN {value} IS NULL THEN IF({rule}.may_be_absent, NULL, 'missing')
             WHEN is_variant_null({value}) THEN IF({rule}.may_be_null, NULL, 'null')
             WHEN ({type_matches}) IS NOT TRUE THEN 'wrong_type'
             WHEN {rule}.path = 'date_utc' AND {launch_time} IS NULL THEN 'unreadable_date' END"""


def _is_object(value: str) -> str:
    return f"try_cast({value} AS STRUCT<>) IS NOT NULL"


def _rule_depth(rules: list[Rule], index: int = 0) -> int:
    return max(
        (1 + _rule_depth(rules, child) for child in rules[index].below), default=0
    )
