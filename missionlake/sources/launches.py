"""Reading typed columns out of launch documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from missionlake.functions.instants import instant_sql, utc_year, written_year
from missionlake.functions.launches import launch_delay, launch_mass
from missionlake.schema import LAUNCH_SCHEMA, prune_schema

# The values of a launch that are kept as columns of their own, in the store and in the typed table.
TYPED_COLUMNS = {
    "name": "string",
    "flight_number": "bigint",
    "rocket": "string",
    "launchpad": "string",
    "success": "boolean",
    "window_seconds": "bigint",
    "launch_time": "timestamp_ltz",
    "static_fire_time": "timestamp_ltz",
    "launch_year": "int",
    "payload_count": "int",
    "core_count": "int",
    "total_mass_kg": "double",
    "launch_delay_seconds": "bigint",
    "written_year": "int",
}

# The date texts of a document that are read as instants.
_TIMESTAMP_SOURCE_FIELDS = {
    "static_fire_time": "static_fire_date_utc",
    "launch_time": "date_utc",
}

# The other columns that are derived from a document: the fields and instants that each needs, and its expression.
_DERIVED_COLUMNS = {
    "launch_year": (["launch_time"], lambda: utc_year("launch_time")),
    "written_year": (["date_utc"], lambda: written_year("date_utc")),
    "launch_delay_seconds": (
        list(_TIMESTAMP_SOURCE_FIELDS),
        lambda: launch_delay(instants=tuple(_TIMESTAMP_SOURCE_FIELDS)),
    ),
    "window_seconds": (["window"], lambda: F.col("window")),
    "total_mass_kg": (["payloads.mass_kg"], launch_mass),
    "payload_count": (["payloads.mass_kg"], lambda: F.array_size("payloads")),
    "core_count": (["cores.flight"], lambda: F.array_size("cores")),
}


def select_launch_columns(launches: DataFrame, *wanted: str) -> DataFrame:
    """The wanted columns of stored launches: fields of the document, or measures derived from it.

    A field can be narrowed by a dotted path: ``payloads.mass_kg`` gives the column ``payloads``
    with that one member. A column that the table already has is taken as it is, so a job given the
    typed table or a store's launches does not read the documents. Otherwise ``launch_data`` is
    parsed once, for the needed fields only.
    """
    if missing := [name for name in wanted if name not in launches.columns]:
        fields = _fields(missing)
        kept = [
            name
            for name in wanted
            if name not in (*missing, *fields.names, *_resolve_dependencies(missing))
        ]
        # Unlike a projection, a generator is not copied into later filters to be computed once more.
        parsed = launches.selectExpr(
            *kept, f"inline(array(from_json(launch_data, '{fields.simpleString()}')))"
        )
        launches = _with_derived_columns(parsed, missing)
    return launches.selectExpr(
        *dict.fromkeys(name.partition(".")[0] for name in wanted)
    )


def select_dated_launches(launches: DataFrame, *wanted: str) -> DataFrame:
    """``launch_time`` and the wanted columns of the launches whose date is readable."""
    return select_launch_columns(launches, "launch_time", *wanted).filter(
        "launch_time IS NOT NULL"
    )


def with_typed_columns(rows: DataFrame, launch: str) -> DataFrame:
    """Add ``upcoming`` and the ``TYPED_COLUMNS`` of the parsed document in the struct column ``launch``."""
    names = ["upcoming", *TYPED_COLUMNS]
    fields = rows.selectExpr(
        "*", *(f"{launch}.{name}" for name in _fields(names).names)
    )
    return _with_derived_columns(fields, names).selectExpr(*rows.columns, *names)


def _resolve_dependencies(names: Sequence[str]) -> list[str]:
    return [
        need
        for name in names
        for need in (_DERIVED_COLUMNS[name][0] if name in _DERIVED_COLUMNS else [name])
    ]


def _fields(names: Sequence[str]) -> StructType:
    return prune_schema(
        LAUNCH_SCHEMA,
        (
            _TIMESTAMP_SOURCE_FIELDS.get(need, need)
            for need in _resolve_dependencies(names)
        ),
    )


def _with_derived_columns(fields: DataFrame, names: Sequence[str]) -> DataFrame:
    if instants := [
        f"{instant_sql(text)} AS {name}"
        for name, text in _TIMESTAMP_SOURCE_FIELDS.items()
        if name in _resolve_dependencies(names)
    ]:
        fields = fields.selectExpr("*", f"inline(array(struct({', '.join(instants)})))")
    derived = {
        name: _DERIVED_COLUMNS[name][1]() for name in names if name in _DERIVED_COLUMNS
    }
    return fields.withColumns(derived) if derived else fields
