"""Builders for synthetic test data: launch documents, API pages and input tables."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from missionlake.sources import inputs

SCHEMAS = {
    "api_pages": inputs.API_PAGES_SCHEMA,
    "launch_docs": inputs.LAUNCH_DOCS_SCHEMA,
    "raw_launches": inputs.RAW_LAUNCHES_SCHEMA,
    "launch_records": inputs.LAUNCH_RECORDS_SCHEMA,
    "payload_records": inputs.PAYLOAD_RECORDS_SCHEMA,
}
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def payload(id="p1", **overrides):
    defaults = {
        "id": id,
        "name": f"Payload {id}",
        "type": "Smallsat",
        "orbit": "LEO",
        "mass_kg": 100,
        "mass_lbs": 220.5,
    }
    return {
        **defaults,
        "customers": ["Orbital Post"],
        "nationalities": [],
        "manufacturers": ["Tin Works"],
        **overrides,
    }


def make_core(id="c1", **overrides):
    flags = {
        "gridfins": True,
        "legs": True,
        "reused": False,
        "landing_attempt": True,
        "landing_success": True,
    }
    return {
        "core": id,
        "flight": 1,
        "landing_type": "BARGE",
        "landpad": None,
        **flags,
        **overrides,
    }


def make_launch(id="a", date_utc="2024-05-01T12:00:00.000Z", **overrides):
    """Build a valid, flown launch document with every field that the source sends."""
    return {
        **{
            "id": id,
            "name": f"Flight {id}",
            "rocket": "Heron",
            "launchpad": "north",
            "flight_number": 1,
        },
        **{
            "date_utc": date_utc,
            "date_local": date_utc,
            "date_unix": 1714564800,
            "date_precision": "hour",
        },
        **{
            "upcoming": False,
            "net": False,
            "tbd": False,
            "auto_update": True,
            "success": True,
            "window": 0,
        },
        **dict.fromkeys(
            [
                "static_fire_date_utc",
                "static_fire_date_unix",
                "details",
                "launch_library_id",
            ]
        ),
        "fairings": {
            "reused": False,
            "recovery_attempt": True,
            "recovered": None,
            "ships": ["tug"],
        },
        "links": {
            "patch": {"small": "small.png", "large": None},
            "reddit": dict.fromkeys(["campaign", "launch", "media", "recovery"]),
            "flickr": {"small": [], "original": ["liftoff.jpg"]},
            **dict.fromkeys(
                ["presskit", "webcast", "youtube_id", "article", "wikipedia"]
            ),
        },
        **{
            "payloads": [payload()],
            "cores": [make_core()],
            "ships": ["tug"],
            "capsules": [],
            "failures": [],
            "crew": [],
        },
        **overrides,
    }


def make_page(fetch_id, page_no, docs=(), more=False, **overrides):
    body = json.dumps({"docs": list(docs), "hasNextPage": more})
    row = {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "run_no": 1,
        "fetched_at": NOON,
        "http_status": 200,
    }
    return {**row, "body": body, **overrides}


def make_feed_rows(*documents):
    """Build feed rows one minute apart. Dicts are serialized to JSON; other values are used as raw text."""
    return [
        {
            "doc_id": index,
            "run_no": 1,
            "received_at": NOON + timedelta(minutes=index),
            "doc": json.dumps(document) if isinstance(document, dict) else document,
        }
        for index, document in enumerate(documents)
    ]


def make_raw_launch_rows(*documents):
    return [
        {"id": d["id"], "launch_data": json.dumps(d), "ingested_at": NOON}
        for d in documents
    ]


def make_df(spark, table_name, rows):
    """Create a DataFrame from rows, using the schema of the given input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder, **tables):
    """Write all five input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
