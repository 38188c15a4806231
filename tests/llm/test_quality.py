"""Test the quality classifier on held-out labels, and site priors on synthetic sites with known rates."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from missionlake.llm import quality
from missionlake.llm.corpus import read_table
from missionlake.llm.site_priors import with_priors
from tests.llm.texts import EDGE_CASE_TEXTS, SCHEMAS, make_df, random_text

SITES_SCHEMA = "id bigint, host string, path string, chance double"


@pytest.fixture(scope="module")
def model(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    return quality.train_classifier(
        read_table(spark, large_dir, "documents"), labels_df.filter("doc_id % 3 > 0")
    )


def compute_priors(spark, rows):
    sites_df = make_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], SITES_SCHEMA
    )
    priors_df = with_priors(
        sites_df, len(rows), ["host", "path"], ["chance"], content="id"
    )
    return [row.chance_prior for row in sorted(priors_df.collect())]


def test_classifies_held_out_documents(spark, large_dir, model):
    labels_df = read_table(spark, large_dir, "labels").filter("doc_id % 3 = 0")
    predictions_df = quality.score_documents(
        read_table(spark, large_dir, "documents").join(
            labels_df, "doc_id", "left_semi"
        ),
        model,
    )
    joined_df = labels_df.join(
        predictions_df.selectExpr("doc_id", "int(keep) AS keep"), "doc_id"
    )
    keep_rates_df = joined_df.groupBy("quality", "toxic").avg("keep")
    keep_rates = {row[:2]: row[2] for row in keep_rates_df.collect()}
    assert (
        keep_rates[1, 0] >= 0.995
        and keep_rates[0, 0] <= 0.02
        and keep_rates[1, 1] <= 0.05
    )


def test_prior_shrinks_to_parent_for_sparse_sites_and_tracks_data_for_large_sites(
    spark, either_size
):
    rng = random.Random(1)
    background_rows = [
        (
            f"host {host}",
            f"path {path}",
            float(rng.random() < 0.3 + host / 100 + path / 10),
        )
        for host in range(30)
        for path in range(3)
        for _ in range(30)
    ]
    sites = [
        ("poor", "large"),
        ("poor", "single"),
        ("poor", None),
        ("sparse", "a"),
        ("single", "a"),
        (None, None),
    ]
    probe_rows = [(*site, 0.0) for site in sites]
    rows = (
        probe_rows
        + background_rows
        + [("poor", "large", 0.0)] * 100
        + [("sparse", "a", 0.0)] * 2
    )
    large, new_path, no_path, sparse, single, no_host = compute_priors(spark, rows)[
        : len(probe_rows)
    ]
    global_mean = sum(row[2] for row in rows) / len(rows)
    assert large < new_path == pytest.approx(no_path) and new_path < 0.1
    assert global_mean / 2 < sparse < single == pytest.approx(
        no_host
    ) and single == pytest.approx(global_mean, abs=0.001)


def test_sampling_noise_has_little_effect_on_site_priors(spark):
    rng = random.Random(2)
    priors = compute_priors(
        spark,
        [
            (f"host {i % 100}", f"path {i % 3}", float(rng.random() < 0.7))
            for i in range(3000)
        ],
    )
    assert max(priors) - min(priors) < 0.1


def test_site_prior_changes_only_borderline_predictions(spark, large_dir, model):
    clean_labels_df = read_table(spark, large_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_texts = [
        row.text
        for row in read_table(spark, large_dir, "documents")
        .join(clean_labels_df, "doc_id")
        .sort("doc_id")
        .take(60)
    ]
    # Progressively corrupt a clean document, one word at a time.
    noisy_texts = [
        clean_texts[0].replace(" ", "### ", num_corrupted)
        for num_corrupted in range(clean_texts[0].count(" "))
    ]
    text_only_predictions = quality.score_documents(
        make_df(spark, enumerate(noisy_texts)), model, site=[]
    ).collect()
    borderline_text = noisy_texts[
        min(text_only_predictions, key=lambda row: abs(row.quality_evidence)).doc_id
    ]
    urls = [f"https://{host}.example/a/" for host in ("good", "poor", "flooded")]
    pages = [
        (text, url)
        for text in (borderline_text, clean_texts[0], noisy_texts[-1])
        for url in urls
    ]
    pages += [
        (text, f"https://{host}.example/a/b")
        for text in clean_texts
        for host in ("GOOD", "flooded")
    ]
    pages += [(text.replace(" ", "### "), urls[1]) for text in clean_texts] + [
        (noisy_texts[-1], urls[2])
    ] * 500
    docs_df = make_df(
        spark,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id bigint, text string, url string",
    )
    predictions = sorted(
        quality.score_documents(
            docs_df, model, quality.parse_site(F.col("url"))
        ).collect()
    )
    # Duplicates of one low-quality page must not dominate a good site's prior.
    assert [row.quality for row in predictions[:9]] == [1, 0, 1] + [1, 1, 1] + [0, 0, 0]


def test_scores_every_edge_case_row(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "spam " * 400_000]),
        (3, "one"),
        (None, "one"),
    ]
    docs_df = make_df(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "'en' AS lang", "1 AS keep", "2 AS quality"
    )
    predictions_df = quality.score_documents(docs_df, model)
    predictions = predictions_df.collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1 for row in predictions
    )
    filtered_df = quality.drop_rejected(docs_df, predictions_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in predictions if row.keep
    )
    assert not {0, 1, 2, len(EDGE_CASE_TEXTS)} & {
        row.doc_id for row in predictions if row.keep
    }


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1, None), (1, 1, 7), (2, 0, 0), (2, 1, 1), (None, 0, 1), (99, 0, 1)]],
)
def test_keeps_all_documents_when_a_class_has_no_valid_labels(spark, labels):
    docs_df = make_df(spark, [(doc_id, random_text(20, doc_id)) for doc_id in range(4)])
    model = quality.train_classifier(docs_df, make_df(spark, labels, SCHEMAS["labels"]))
    assert [
        row.keep for row in quality.score_documents(docs_df, model, site=[]).collect()
    ] == [True] * 4


def test_caps_number_of_training_examples(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_classifier(docs_df, labels_df, most_examples=50)
    assert 40 < model.counts["quality"].texts.sum() <= 50
