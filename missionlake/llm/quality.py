"""Quality and toxicity filtering of training documents, combining classifier evidence with site-level priors.

The classifier's odds use the training base rate as their prior. For each document, that prior is replaced with the rate
for its path within its host. Confident predictions keep their label, while the site prior decides borderline ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.llm import arrays, text_classifier
from missionlake.llm.documents import select_keyed_text, exclude_documents
from missionlake.llm.site_priors import with_priors
from missionlake.llm.tasks import SLICE_BYTES, Columns, bounded_sample, map_partitions
from missionlake.llm.text_classifier import TextClassifier
from missionlake.operators.keyed import first_per_key
from missionlake.runtime.scratch import materialize_with_count, materialized

_LABELS = ("quality", "toxic")
_HAS_TEXT = r"coalesce(text RLIKE '\\S', false)"


def train_classifier(
    docs: DataFrame, labels: DataFrame, most_examples: int = 20_000
) -> TextClassifier:
    """Train a classifier from ``labels``, which holds ``doc_id`` and 0/1 ``quality`` and ``toxic`` columns.

    At most ``most_examples`` labelled documents are sampled by a hash of their id, then deduplicated by text. Null,
    invalid and conflicting labels are treated as unknown. Blank texts are excluded. If the examples do not contain
    both classes of a label, the model predicts that label's base rate for every text, or 0.5 if there are no
    examples.
    """
    valid_labels = {
        label: F.when(F.col(label).cast("int").isin(0, 1), F.col(label).cast("int"))
        for label in _LABELS
    }
    consensus_exprs = (
        F.when(F.min(value) == F.max(value), F.min(value)).alias(label)
        for label, value in valid_labels.items()
    )
    doc_labels = (
        labels.groupBy("doc_id").agg(*consensus_exprs).dropna("all", subset=_LABELS)
    )
    doc_labels, count = materialize_with_count(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, count, most_examples, "doc_id")
    )
    examples = select_keyed_text(docs).join(sampled_labels, "doc_id").filter(_HAS_TEXT)
    return text_classifier.fit(
        materialized(first_per_key(examples, ["text_hash"], ["doc_id"])), _LABELS
    )


def score_documents(
    docs: DataFrame,
    model: TextClassifier,
    site: Sequence[Column | str] = ("source", "lang"),
) -> DataFrame:
    """Score each row for quality and toxicity. ``site`` lists its host and path levels; see ``parse_site`` for URLs.

    Returns ``doc_id``; ``keep``, true for high-quality, non-toxic documents; ``quality`` and ``toxic`` as 0 or 1; for
    each label, the posterior ``_score``, the classifier's ``_evidence`` in log-odds and the site's ``_prior``; and
    ``text_hash``. A score of exactly 0.5 passes either check.

    Null, empty and blank texts have a quality score of 0. Texts are never truncated. Every row is scored, even if its
    id is null or duplicated. A null host or path does not affect the prior. Other columns are ignored.
    """
    site_levels = {
        f"level_{depth}": F.col(column) if isinstance(column, str) else column
        for depth, column in enumerate(site)
    }
    level_columns = (
        column.cast("string").alias(level) for level, column in site_levels.items()
    )
    texts = select_keyed_text(docs, F.expr(_HAS_TEXT).alias("has_text"), *level_columns)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.slice_by_bytes(batch["text"], SLICE_BYTES)
        ):
            log_odds = {
                f"{label}_odds": values
                for label, values in broadcast_model.value.log_odds(
                    chunk["text"]
                ).items()
            }
            yield dict(zip(chunk.schema.names, chunk.columns, strict=True)) | log_odds

    fields = [
        *map(" ".join, texts.drop("text").dtypes),
        *(f"{label}_odds double" for label in _LABELS),
    ]
    classified, count = materialize_with_count(
        map_partitions(texts, classify, ", ".join(fields))
    )
    probabilities = classified.withColumns(
        {label: _sigmoid(F.col(f"{label}_odds")) for label in _LABELS}
    )
    scored_docs = with_priors(
        probabilities, count, list(site_levels), _LABELS, content="text_hash"
    )
    for label in _LABELS:
        base_rate = model.counts[label].base_rate
        prior = F.col(f"{label}_prior")
        evidence = F.col(f"{label}_odds") - log(base_rate / (1 - base_rate))
        score = F.when(
            F.col("has_text"), _sigmoid(evidence + F.log(prior / (1 - prior)))
        ).otherwise(0.0)
        scored_docs = scored_docs.withColumns(
            {f"{label}_evidence": evidence, f"{label}_score": score}
        )
    return scored_docs.selectExpr(
        "doc_id",
        "quality_score >= 0.5 AND toxic_score <= 0.5 AS keep",
        "int(quality_score >= 0.5) AS quality",
        "int(toxic_score > 0.5) AS toxic",
        *(
            f"{label}_{suffix}"
            for label in _LABELS
            for suffix in ("score", "evidence", "prior")
        ),
        "text_hash",
    )


def drop_rejected(docs: DataFrame, scored_docs: DataFrame) -> DataFrame:
    """Return the rows that ``score_documents`` keeps, with their original columns."""
    return exclude_documents(docs, scored_docs.filter("NOT keep"))


def parse_site(url: Column) -> list[Column]:
    """Return a URL's host and the first directory in its path. Each is null if missing or if the URL is malformed."""
    directory = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)
    return [
        F.lower(F.try_parse_url(url, F.lit("HOST"))),
        F.nullif(directory, F.lit("")),
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
