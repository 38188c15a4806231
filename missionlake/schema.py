"""The single source of truth for the launch document schema.

Validation, normalization, drift detection and the readers of stored documents are all derived
from ``LAUNCH_SCHEMA``. Non-nullable fields must be present and not null. An array may be missing,
which is treated as empty, but must not be null. Arrays of ``ANY`` hold arbitrary JSON values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
BOOLEAN = BooleanType()
ANY = VariantType()


def _required_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def _optional_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _array_fields(element_type: DataType, *names: str) -> list[StructField]:
    return _optional_fields(ArrayType(element_type), *names)


# The field names and types of the source's JSON documents.
PAYLOAD_SCHEMA = StructType(
    _required_fields(TEXT, "id", "name")
    + _optional_fields(TEXT, "type", "orbit")
    + _optional_fields(NUMBER, "mass_kg", "mass_lbs")
    + _array_fields(TEXT, "customers", "nationalities", "manufacturers")
)
CORE_SCHEMA = StructType(
    _optional_fields(TEXT, "core", "landing_type", "landpad")
    + _optional_fields(INTEGER, "flight")
    + _optional_fields(
        BOOLEAN, "gridfins", "legs", "reused", "landing_attempt", "landing_success"
    )
)
FAIRINGS_SCHEMA = StructType(
    _optional_fields(BOOLEAN, "reused", "recovery_attempt", "recovered")
    + _array_fields(TEXT, "ships")
)
LINKS_SCHEMA = StructType(
    _required_fields(StructType(_optional_fields(TEXT, "small", "large")), "patch")
    + _required_fields(
        StructType(_optional_fields(TEXT, "campaign", "launch", "media", "recovery")),
        "reddit",
    )
    + _required_fields(StructType(_array_fields(TEXT, "small", "original")), "flickr")
    + _optional_fields(
        TEXT, "presskit", "webcast", "youtube_id", "article", "wikipedia"
    )
)
LAUNCH_SCHEMA = StructType(
    _required_fields(
        TEXT,
        "id",
        "name",
        "rocket",
        "launchpad",
        "date_utc",
        "date_local",
        "date_precision",
    )
    + _required_fields(INTEGER, "flight_number", "date_unix")
    + _required_fields(BOOLEAN, "upcoming", "net", "tbd", "auto_update")
    + _required_fields(LINKS_SCHEMA, "links")
    + _optional_fields(TEXT, "static_fire_date_utc", "details", "launch_library_id")
    + _optional_fields(
        INTEGER, "static_fire_date_unix", "window", "launch_delay_seconds"
    )
    + _optional_fields(BOOLEAN, "success")
    + _optional_fields(FAIRINGS_SCHEMA, "fairings")
    + _array_fields(PAYLOAD_SCHEMA, "payloads")
    + _array_fields(CORE_SCHEMA, "cores")
    + _array_fields(TEXT, "ships", "capsules")
    + _array_fields(ANY, "failures", "crew")
)


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune a type to the fields selected by the dotted paths. Paths descend into array elements."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field[name].append(subpath)
    fields = []
    for name, subpaths in subpaths_by_field.items():
        field_type = data_type[name].dataType
        fields.append(
            StructField(
                name,
                field_type if "" in subpaths else prune_schema(field_type, subpaths),
            )
        )
    return StructType(fields)
