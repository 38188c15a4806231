"""Resolve arrays of payload ids to the payload records they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.operators.keyed import prefilter_by_keys
from missionlake.runtime.scratch import materialize_with_metrics


def resolve_payloads(df: DataFrame, key: str, payloads: DataFrame) -> DataFrame:
    """Add ``payloads``, the records referenced by ``payload_ids`` in the same order, and an ``unresolved`` count.

    ``key`` must be unique in ``df``. A repeated id yields its record each time. Null and unknown ids are
    dropped and counted as unresolved. Each record has all the columns of ``payloads``, so select before calling.

    The arrays are exploded for the join and regrouped by ``key``, so no group is larger than its original
    array. Only the first element carries the other columns through the shuffle. If ``df`` is small relative
    to the payload table, that table is not shuffled.
    """
    df, metrics = materialize_with_metrics(
        df, ids=F.expr("coalesce(sum(greatest(array_size(payload_ids), 1)), 0)")
    )
    non_key_cols = [name for name in df.columns if name != key]
    exploded = df.selectExpr(
        key,
        f"struct({', '.join(non_key_cols)}) AS _row",
        "posexplode_outer(payload_ids) AS (_place, payload_id)",
    ).withColumn("_row", F.expr("IF(_place > 0, NULL, _row)"))
    records = prefilter_by_keys(payloads, exploded, ["payload_id"]).selectExpr(
        "payload_id", "struct(*) AS _record"
    )
    joined = SaltedRows(exploded, ["payload_id"], [key, "_place"], metrics["ids"]).join(
        records, "left"
    )
    aggregated = joined.groupBy(key).agg(
        F.first("_row", ignorenulls=True).alias("_row"),
        F.expr(
            "collect_list(IF(_record IS NULL, NULL, struct(_place, _record)))"
        ).alias("_found"),
        F.expr("int(count(_place) - count(_record))").alias("unresolved"),
    )
    return aggregated.selectExpr(
        key, "_row.*", "sort_array(_found)._record AS payloads", "unresolved"
    )


def as_document_payloads(payloads_col: str = "payloads") -> str:
    """Return SQL that maps an array of payload records to the document schema. Null array fields become empty."""
    return f"""
        transform({payloads_col}, p -> named_struct(
            'id', p.payload_id, 'name', p.payload_name, 'type', p.payload_type, 'orbit', p.orbit,
            'mass_kg', p.mass_kg, 'mass_lbs', p.mass_lbs,
            'customers', coalesce(p.customers, array()),
            'nationalities', coalesce(p.nationalities, array()),
            'manufacturers', coalesce(p.manufacturers, array())))"""
