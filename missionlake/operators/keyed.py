"""Deduplicate rows by key and find rows whose keys are not yet in a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missionlake.operators.joins import key_hash
from missionlake.runtime.files import is_within_size_limit

# Maximum size of a batch's Bloom filter in 64-bit words. The false positive rate is 6% at ten million keys.
FILTER_WORDS = 1 << 20
# Above this many keys per word, most rows would pass the filter.
_MAX_KEYS_PER_WORD = 32
# Tables up to this size are not worth prefiltering.
SMALL_TABLE_BYTES = 8 << 20
# Collect these key types as numbers: Python's types don't cover Spark's year range and depend on the local time zone.
_NUMERIC_CONVERTERS = {
    "date": (F.unix_date, F.date_from_unix_date),
    "timestamp": (F.unix_micros, F.timestamp_micros),
}


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies the one-row limit on both sides of the shuffle (``WindowGroupLimit``), so each task
    emits one row per key no matter how many duplicates it reads.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.asc)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``; see ``first_per_key``."""
    return _deduplicate_by_key(rows, keys, order_by, F.desc)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key is in ``batch``. The result may include false positives.

    A plain join would shuffle the whole table, even for a handful of rows. Instead, a range predicate on the
    first key lets the scan skip row groups, and a bounded-size Bloom filter of the batch's keys is broadcast
    to filter the remaining rows. ``batch`` should be cheap to read.
    """
    if is_within_size_limit(table, SMALL_TABLE_BYTES):
        return table
    key = F.col(keys[0])
    encode, decode = _NUMERIC_CONVERTERS.get(
        dict(batch.dtypes)[keys[0]], (F.lit, F.lit)
    )
    row_count, min_key, max_key = batch.agg(
        F.count("*"), encode(F.min(key)), encode(F.max(key))
    ).first()
    if not row_count:
        return table.limit(0)
    in_range_df = table.filter(
        key.between(decode(F.lit(min_key)), decode(F.lit(max_key))) | key.isNull()
    )
    hash_col = F.expr(key_hash(table, keys))
    return sifted(in_range_df, hash_col, batch.select(hash_col), row_count)[0]


def sifted(
    table: DataFrame, hash_col: Column, hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches and definite non-matches using a Bloom filter.

    ``hash_col`` is tested against ``count`` 64-bit ``hashes`` without shuffling the table. If there are too many
    hashes for the bounded-size filter, every row is returned as a possible match.
    """
    if count > FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return table, table.limit(0)
    word_index, mask = _bloom_word_and_mask(F.col("hash"))
    bloom = (
        hashes.toDF("hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(hash_col)
    might_contain = (word_index == bloom["_word"]) & (
        mask.bitwiseAND(F.bitwise_not(bloom["_bits"])) == 0
    )
    return table.join(F.broadcast(bloom), might_contain, "left_semi"), table.join(
        F.broadcast(bloom), might_contain, "left_anti"
    )


def find_new_rows(
    rows: DataFrame,
    existing_df: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row for each key in ``rows`` that is not in ``existing_df``, using null-safe equality.

    If rows share a key, the first by ``order_by`` is kept; omit ``order_by`` if they are exact duplicates.
    ``rows`` is read more than once. ``existing_df`` is None if nothing has been stored yet.

    Existing keys sort before incoming rows, so one shuffle handles both deduplication and the anti-join.
    """
    candidates = rows.withColumn("_is_new", F.lit(True))
    if existing_df is not None:
        existing_keys = prefilter_by_keys(
            existing_df.select(*keys), rows, keys
        ).withColumn("_is_new", F.lit(False))
        candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
    return (
        first_per_key(candidates, keys, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )


def _bloom_word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a hash and the mask of the three bits it sets in that word."""
    shifts = (
        F.shiftright(hash_col, bit_offset).bitwiseAND(63).cast("int")
        for bit_offset in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    return F.pmod(hash_col, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")
