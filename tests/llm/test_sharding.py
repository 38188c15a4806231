"""Test that shards are balanced, ordered and contiguous for any key distribution."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from missionlake.llm import jobs, sharding
from tests.llm.texts import make_df, read_rows

SCHEMA = "id bigint, key string, size bigint"


def shard_rows(df, num_shards):
    return sharding.assign_shards(
        df, num_shards, F.col("key"), F.col("size"), F.col("id")
    )


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = sizes.total() / num_shards
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - mean_size)
        <= max(mean_size / 100, *(row.size for row in rows))
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_sample_documents_evenly(spark, sample_dir):
    actual = jobs.document_shards(spark, sample_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_balanced_and_contiguous(actual, 24)


@pytest.mark.parametrize("range_bytes", [2000, sharding.RANGE_BYTES])
def test_splits_only_hot_keys_and_preserves_key_order(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(sharding, "RANGE_BYTES", range_bytes)
    rng = random.Random(1)
    keys = ["hot", "hot", None] * 1500 + [
        f"{rng.choice('aé中')}{rng.randrange(500)}" for _ in range(4500)
    ]
    df = make_df(
        spark,
        [(row_id, key, rng.randint(1, 60)) for row_id, key in enumerate(keys)],
        SCHEMA,
    )
    actual = sorted(shard_rows(df, 7).collect(), key=lambda row: (row.shard, row.slot))
    assert_balanced_and_contiguous(actual, 7)
    assert [row.key for row in actual] == sorted(keys, key=lambda key: key or "")
    shards_by_key = Counter(key for key, _ in {(row.key, row.shard) for row in actual})
    assert {key for key, count in shards_by_key.items() if count > 1} == {"hot", None}
    assert set(shard_rows(df.repartition(5), 7).collect()) == set(actual)


def test_handles_edge_case_rows_and_column_name_conflicts(spark, tmp_path):
    rows = [(1, "a", 5)] * 3 + [(None, None, None), (2, "", -4), (3, "z", 10**12)]
    sharded_df = shard_rows(
        make_df(spark, rows, SCHEMA).selectExpr(
            "*", "'own' AS _range", "'own' AS tie", "'old' AS shard"
        ),
        4,
    )
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot")
    expected = [(None, 0, 0), (2, 0, 1), (1, 0, 2), (1, 0, 3), (1, 0, 4), (3, 2, 0)]
    assert written_df.select("id", "shard", "slot").collect() == expected
    assert set(written_df.select("_range", "tie").collect()) == {("own", "own")}
