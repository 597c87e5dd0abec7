"""Helpers for the corpus tests. All generated text is synthetic."""

import random
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import create_df

# Edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " leading and trailing ",
    "two  spaces,   three\tand\r\nline ends\n\n",
    "it's they're we'll 'd ''s 12345 3.14",
    "no    break     em　 　　wide \u0085 \u0085x",
    "a ▁b c▁ d ▁ ▁",
    "日本語の テキスト 🚢🚢 👩‍👩‍👧 naïve é \x00 \x1c\x1f",
    "<s> and </s> and <unk> and <|endoftext|> too",
    "-" * 700 + " " * 300 + "a" * 900,
]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    df = create_df(
        spark, "doc_id BIGINT, text STRING", list(zip(ids or range(len(texts)), texts))
    )
    colliding_columns = "size kept node version n_tokens n_bytes score notices token_ids draw lane row_no _utf8 kept_id document"
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in colliding_columns.split())
    )


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[dict]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    relation = connection.sql(sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


@contextmanager
def setting(spark: SparkSession, key: str, value):
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
