"""Join per-document operator results (findings) back to the document rows.

Operators work on narrow tables keyed by ``doc_id`` and ``text_hash``. The text hash distinguishes rows with
duplicate or null ids, and rows with the same id and text get the same result.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.llm.tasks import unique_column_name
from missionlake.operators.keyed import sifted
from missionlake.runtime.scratch import materialize_with_metrics

DOCUMENT_KEY = ("doc_id", "text_hash")
# Broadcast threshold for findings, measured as JSON bytes. This is about half a million documents.
BROADCAST_BYTES = 32 << 20


def select_keyed_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        "text",
        *extra_cols,
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: Literal["left", "left_anti"] = "left"
) -> tuple[DataFrame, str]:
    """Join ``docs`` to ``findings`` on ``DOCUMENT_KEY``. Return the result and the name of the findings struct column.

    Findings are much smaller than texts, so they are broadcast up to ``BROADCAST_BYTES``. Above that, a Bloom filter
    of their keys is broadcast instead, and only the documents that pass it are shuffled for the join.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*findings.columns))))
    findings, metrics = materialize_with_metrics(
        findings, size=size, count=F.count("*")
    )
    finding_col = unique_column_name(docs, "_finding")
    finding_structs = findings.select(F.struct("*").alias(finding_col))
    finding = F.col(finding_col)
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64("text")
    join_condition = doc_id.eqNullSafe(finding["doc_id"]) & (
        text_hash == finding["text_hash"]
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return docs.join(F.broadcast(finding_structs), join_condition, how), finding_col
    key_hashes = findings.select(F.xxhash64(*DOCUMENT_KEY))
    candidates, unmatched = sifted(
        docs, F.xxhash64(doc_id, text_hash), key_hashes, metrics["count"]
    )
    if how == "left":
        unmatched = unmatched.withColumn(finding_col, F.lit(None))
    return (
        candidates.join(finding_structs, join_condition, how).union(unmatched),
        finding_col,
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``DOCUMENT_KEY``, preserving all input columns."""
    return join_findings(docs, rejected.select(*DOCUMENT_KEY), "left_anti")[0]


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if there is an integer ``n_chars`` column, update it for changed rows."""
    temp_col = unique_column_name(docs, "_text")
    updates = {"text": F.col(temp_col)}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.when(
            F.col(temp_col).eqNullSafe(F.col("text")), F.col("n_chars")
        ).otherwise(F.length(temp_col))
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)
