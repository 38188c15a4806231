"""Remove boilerplate lines duplicated across many documents, such as menus, licences and cookie notices.

Two Bloom filters select candidate duplicates. Only their SHA-256 digests are grouped, to get exact document counts
and choose the document that keeps each line. The line numbers to drop are then attached to the texts in one join by id.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.llm.bloom import find_duplicate_candidates
from missionlake.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    join_findings,
    replace_text,
)
from missionlake.llm.tasks import unique_column_name
from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_count

_WHITE_SPACE = " \t\n\v\f\r"
_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def find_duplicate_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "last",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and zero-based ``line_numbers`` for each document with lines to drop.

    Texts are split on line feeds. The deduplication key is the line with whitespace trimmed and A-Z lowercased.
    A key with at least ``min_length`` code points that occurs under at least ``min_documents`` distinct ids is kept
    only in the document with the first or last of these ids, which retains all its occurrences. Rows with the same id
    count as one document. Rows with a null id are not counted and never keep such a line.
    """
    lines = select_keyed_text(docs).select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    digest = F.unhex(F.sha2(_ascii_lower(trimmed), 256)).alias("digest")
    digests, count = materialize_with_count(
        lines.filter(F.length(trimmed) >= min_length).select(
            *DOCUMENT_KEY, "line_number", digest
        )
    )
    salt_cols = ["doc_id", "line_number"]
    candidates, count = materialize_with_count(
        find_duplicate_candidates(digests, count, "digest", salt_cols)
    )
    digest_stats = candidates.groupBy("digest").agg(
        F.count_distinct("doc_id").alias("documents"),
        _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
    )
    duplicates = SaltedRows(candidates, ["digest"], salt_cols, count).join(
        digest_stats.filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = duplicates.filter("NOT doc_id <=> keeper")
    return lines_to_drop.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_number").alias("line_numbers")
    )


def remove_lines(
    docs: DataFrame,
    lines_to_drop: DataFrame,
    with_counts: bool = False,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines``, preserving the other lines and all input columns.

    A text with no lines to drop is unchanged, even if null. A text with all lines dropped becomes empty.
    ``drop_emptied`` filters out rows left blank by the removal. ``with_counts`` adds or overwrites ``n_lines`` and
    ``n_dropped``. A null or empty text counts as one line.
    """
    joined, finding_col = join_findings(docs, lines_to_drop)
    dropped_numbers = F.col(finding_col)["line_numbers"]
    lines_col = unique_column_name(docs, "_lines")
    # Unlike a projection, a generator is not inlined into later filters, where it would be re-evaluated per line.
    with_lines = joined.withColumn(
        lines_col, F.explode(F.array(F.split(F.coalesce("text", F.lit("")), "\n")))
    )
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_numbers
    )
    remaining_text = F.array_join(
        F.transform(retained_numbers, lambda number: F.get(lines_col, number)), "\n"
    )
    cleaned = replace_text(
        with_lines,
        F.when(dropped_numbers.isNull(), F.col("text")).otherwise(remaining_text),
    )
    if drop_emptied:
        cleaned = cleaned.filter(dropped_numbers.isNull() | F.col("text").rlike(r"\S"))
    if with_counts:
        counts = {
            "n_lines": F.array_size(lines_col),
            "n_dropped": F.coalesce(F.array_size(dropped_numbers), F.lit(0)),
        }
        cleaned = cleaned.withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
        )
    return cleaned.drop(finding_col, lines_col)


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is correct only for all-ASCII text, so other text uses the slower ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
