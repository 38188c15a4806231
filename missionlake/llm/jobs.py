"""Jobs that run each operator on a full corpus table with its production settings.

Jobs return the data needed to audit a run: ids, counts and checksums rather than texts and tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.llm import (
    chat,
    chat_audit,
    decontamination,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    sharding,
    token_store,
    warc,
)
from missionlake.llm.corpus import read_table
from missionlake.llm.tasks import repartition_if_small
from missionlake.llm.tokenizing import resolve_vocabulary_path
from missionlake.runtime.scratch import scratch_path


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 50 = 0")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, keyed by text hash to co-locate duplicates."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed_docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    sharded = sharding.assign_shards(
        keyed_docs, 24, key=F.col("key"), size=F.col("size"), tiebreak=F.col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each document chunk."""
    return packing_plan(_read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Compute the ``packed_sequences`` result for the given documents."""
    chunks = packing.tokenize_and_split(
        docs, resolve_vocabulary_path("word_bpe_49k.json")
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, and the count and digest of the matching benchmark items."""
    leaks = decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the token ids of all documents, then read them back and return each document's location and checksum."""
    output_dir = out or scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_vocabulary_path("byte_bpe_50k.json"),
    )
    return (
        token_store.read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def page_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    output_dir = out or scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return near_duplicates.cluster_near_duplicates(
        _read_documents(spark, data_dir)
    ).drop("text_hash")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a digest of its remaining text."""
    docs = _read_documents(spark, data_dir)
    cleaned = line_dedup.remove_lines(
        docs, line_dedup.find_duplicate_lines(docs), with_counts=True
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document for quality and toxicity, using its source as the host and its language as the path."""
    docs = _read_documents(spark, data_dir)
    return quality.score_documents(
        docs, quality.train_classifier(docs, read_table(spark, data_dir, "labels"))
    ).drop("text_hash")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit digests of each conversation's training examples."""
    return chat_digests(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Build training examples, then parse them to compute digests of each conversation's turns and loss text."""
    return chat_audit.compute_digests(
        chat.build_prefix_examples(turns, keep_unanswered=True)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


JOBS = {
    job.__name__: job
    for job in (
        nearest_embeddings,
        document_shards,
        packed_sequences,
        benchmark_leaks,
        token_files,
        page_archive,
        near_copies,
        deduplicated_lines,
        document_quality,
        chat_examples,
    )
}
