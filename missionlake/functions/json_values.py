"""Strict JSON parsing, and lenient type checks for the source's loosely typed scalar values.

The functions take and return SQL strings, so they can be used inside the lambdas of larger
expressions, which Spark then parses in one call.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql.types import StructType

# Strings accepted as booleans (case-insensitive).
TRUE_STRINGS = ("1", "t", "true", "y", "yes", "on")
FALSE_STRINGS = ("0", "f", "false", "n", "no", "off")

# The grammar of a JSON number.
NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"

# End-of-input sentinel, randomized on each run so that it cannot collide with the input.
_END_SENTINEL = f"end_{token_hex(12)}"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_variant(text: str) -> str:
    """Parse a string into a variant; null unless it contains exactly one JSON value.

    Spark's parsers ignore trailing content after the first value. The string is therefore wrapped in an
    array with a sentinel appended, which is the second element only if there is no trailing content.
    """
    return let(
        "parsed",
        f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))""",
        f"IF(try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}', variant_get(parsed, '$[0]'), NULL)",
    )


def parse_struct(text: str, schema: StructType) -> str:
    """Parse a single JSON object into a struct; null unless every field matches its type in the schema.

    This is several times cheaper than parsing a variant, but loses information: missing and null fields both
    become null, and a string field accepts any other value as its JSON text. See ``was_json_string``.
    """
    fields_ddl = ", ".join(
        f"{field.name}: {field.dataType.simpleString()}" for field in schema
    )
    struct_args = ", ".join(f"'{name}', held.{name}" for name in schema.names)
    return let(
        "parsed",
        f"""from_json(
                concat('{{"{_END_SENTINEL}":[', {text}, ',{{"{_END_SENTINEL}":true}}]}}'),
                '{_END_SENTINEL} array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, misfit string',
                {_STRICT_JSON_OPTIONS})""",
        let(
            "held",
            f"IF(parsed.misfit IS NULL AND get(parsed.{_END_SENTINEL}, 1).{_END_SENTINEL}, get(parsed.{_END_SENTINEL}, 0), NULL)",
            f"IF(held IS NULL, NULL, named_struct({struct_args}))",
        ),
    )


def was_json_string(field: str) -> str:
    """Check whether a string field from ``parse_struct`` can only have come from a JSON string."""
    return rf"""{field} NOT RLIKE r'^([\[{{"]|(true|false|[-0-9][-+.0-9eE]*+)\z)'"""


def json_type(value: str) -> str:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    return f"""
        try_element_at(
            map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', 'ARRAY', 'array',
                'OBJECT', 'object', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number'),
            regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0))"""


def get_field(value: str, key: str) -> str:
    """Extract a field from a variant; SQL null if the key is missing or the variant is not an object."""
    return f"try_variant_get({value}, '$.{key}')"


def as_string(value: str) -> str:
    """Return the value of a JSON string; null for any other variant, since only strings cast to binary."""
    return f"string(try_cast({value} AS BINARY))"


def is_number_like(value: str) -> str:
    """Check whether a variant is a finite JSON number, a string containing one, or a boolean."""
    return f"""(to_json({value}) RLIKE '^("?{NUMBER_PATTERN}"?|true|false)$'
                AND abs(try_cast({value} AS DOUBLE)) < double('Infinity'))"""


def is_integer_like(value: str) -> str:
    """Check whether a variant represents an integer that fits in 64 bits."""
    decimal_sql = f"try_cast({value} AS DECIMAL(38, 19))"
    return f"""({is_number_like(value)} AND try_cast({value} AS DOUBLE) % 1 = 0
                AND {decimal_sql} % 1 = 0 AND try_cast({decimal_sql} AS BIGINT) IS NOT NULL)"""


def is_boolean_like(value: str) -> str:
    """Check whether a variant is a JSON boolean, the number 1 or 0, or an accepted boolean string."""
    boolean_pattern = "|".join(TRUE_STRINGS + FALSE_STRINGS)
    return f"""to_json({value}) RLIKE '(?i)^(true|false|(1|-?0)([.]0)?|"({boolean_pattern})")$'"""
