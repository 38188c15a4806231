"""Landing zone for API responses: JSON Lines files with one page per line and the ``api_pages`` columns.

``body`` holds the response text, or the JSON object itself for pages written by an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from missionlake.sources.inputs import API_PAGES_SCHEMA

# Spark's default format would truncate request timestamps to milliseconds.
LANDED_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
_LINE_SCHEMA = f"{API_PAGES_SCHEMA}, line string"
_READ_OPTIONS = {"recursiveFileLookup": True, "columnNameOfCorruptRecord": "line"}


def land_pages(pages: DataFrame, folder: str, compression: str | None = None) -> None:
    """Append pages to a landing folder. Readers infer ``compression`` from file extensions, so codecs can be mixed."""
    pages.write.mode("append").options(**LANDED_JSON_OPTIONS).json(
        folder, compression=compression
    )


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder recursively. Lines that are not valid pages have ``damage`` set and other columns null."""
    return _lines_to_pages(
        spark.read.schema(_LINE_SCHEMA).json(folder, **_READ_OPTIONS)
    )


def stream_landed_pages(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of ``read_landed_pages``. ``options`` are passed to the file source."""
    # The default maxFileAge skips files a week older than the newest one, which could drop late-arriving copies.
    reader = (
        spark.readStream.schema(_LINE_SCHEMA)
        .option("maxFileAge", "36500d")
        .options(**options)
    )
    return _lines_to_pages(reader.json(folder, **_READ_OPTIONS))


def _lines_to_pages(lines: DataFrame) -> DataFrame:
    columns = lines.columns[:-1]
    is_page = "line IS NULL AND fetch_id IS NOT NULL AND page_no IS NOT NULL"
    corrupt_record_expr = f"""struct(
        _metadata.file_path AS file,
        IF(line IS NULL, 'names_no_page', 'unreadable') AS reason,
        coalesce(line, to_json(struct({", ".join(columns)}))) AS line)"""
    return lines.selectExpr(
        *(f"IF({is_page}, {name}, NULL) AS {name}" for name in columns),
        f"IF({is_page}, NULL, {corrupt_record_expr}) AS damage",
    )
