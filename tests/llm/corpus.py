"""Small synthetic corpora and shared helpers for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "Two words",
    "TWO  WORDS",
    "École École école",
    "no\u00a0break\u2003space\x85next\x1fline",
    "nul\x00inside",
    "日本語のテキスト 😀 𝒳",
    "12345 !!! ---",
    "very long " * 30_000,
]

# Names that collide with the operators' temporary columns, plus some that require quoting.
COLLIDING_COLUMNS = """
    address hash _record _group _bitmap _goes _mix _copy _place _overlap _score _scores _cut
    _filler _salt _parent_source row range key features probability prediction rate _1 a.b
""".split()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``. IDs default to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(f"my {name}").alias(name) for name in COLLIDING_COLUMNS]
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(row[name] == f"my {name}" for row in rows for name in COLLIDING_COLUMNS)


def generate_text(rng: random.Random, n_words: int, letters: str = "abcdefghij") -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
