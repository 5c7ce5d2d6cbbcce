"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Every stage preserves the input columns, including extra
ones, and the last adds ``shard`` and ``slot``. Text is never truncated, and empty input produces
empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm.decontamination import drop_contaminated
from kerbstone.llm.language import drop_unidentified, train_language_model
from kerbstone.llm.mixing import cycling_weights, mix_sources, plan_mix
from kerbstone.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table
from kerbstone.llm.sharding import assign_shards, write_shards
from kerbstone.llm.simhash import drop_near_duplicates
from kerbstone.runtime import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop those it cannot identify.

    Null texts and texts without letters are dropped. A null lang only excludes a row from training.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest doc_id in each near-duplicate cluster.

    Identical rows are reduced to exactly one, and a null doc_id sorts last.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text is copied verbatim from the benchmark.

    Null and empty texts are kept, and an empty benchmark removes nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    Upsampled copies keep their doc_id. A null source is treated as a separate source.
    """
    return mix_sources(docs, plan_mix(docs, cycling_weights(*SOURCE_WEIGHTS)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including duplicates and rows with nulls."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
