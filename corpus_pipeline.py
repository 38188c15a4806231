"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. Every stage but the last returns the document columns and passes extra columns
through unchanged. Texts are never truncated, rows with a duplicate or null id are evaluated on their own text,
identical rows are kept or dropped together, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py /data/corpus /data/prepared
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from missionlake.llm import decontamination, line_dedup, near_duplicates, quality
from missionlake.llm.corpus import read_table
from missionlake.llm.jobs import packing_plan
from missionlake.llm.tasks import repartition_if_small
from missionlake.runtime.files import Location
from missionlake.runtime.scratch import scratch_path, scratch_scope
from missionlake.runtime.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic, null and blank documents, using a classifier trained on the corpus labels."""
    model = quality.train_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.drop_rejected(docs, quality.score_documents(docs, model))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each only in the last of them.

    Documents left blank as a result are dropped.
    """
    return line_dedup.remove_lines(
        docs, line_dedup.find_duplicate_lines(docs), drop_emptied=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Null and blank texts never match."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence. A null or empty text yields only its end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the output of the last one.

    Each stage writes to its own subdirectory of ``out``, or of a scratch directory by default, and its intermediate
    tables are then removed. An interrupted run resumes after the last stage written under ``out``.
    """
    output_dir = Location(spark, out or scratch_path(spark, "pipeline"))
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with scratch_scope(spark), output_dir.temporary_child(
                "_pending"
            ) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.move_to(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus, arguments.out)
