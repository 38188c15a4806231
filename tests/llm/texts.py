"""Synthetic texts and small table builders for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÉCOLE École école İI ẞß 𝒳\U0001f680 中文   x  y",
    "nul\x00inside, it's <|endoftext|> and\r\nWindows  lines \n\n",
    "x" * 5000,
]


def random_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def make_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(_to_arrow_table(list(rows), schema), schema)


def write_corpus(data_dir, **tables):
    """Write every corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def _to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
