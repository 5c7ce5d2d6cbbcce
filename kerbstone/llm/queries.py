"""Predefined reports that run each operator with its production settings on a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet``
(item_id, text) and ``pages.parquet`` (page_id, url). Each report has one row per input row, with
digests in place of texts.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from kerbstone.llm.decontamination import find_contamination
from kerbstone.llm.exact_dedup import mark_exact_duplicates
from kerbstone.llm.frames import text_bytes
from kerbstone.llm.language import identify_languages, train_language_model
from kerbstone.llm.line_dedup import drop_repeated_lines
from kerbstone.llm.mixing import (
    cycling_weights,
    emit_copies,
    plan_mix,
    store_word_counts,
)
from kerbstone.llm.secret_scan import scan_secrets, train_secret_model
from kerbstone.llm.sharding import assign_shards
from kerbstone.llm.simhash import near_duplicate_groups
from kerbstone.llm.tokens import tokenizer_file, with_token_counts
from kerbstone.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from kerbstone.runtime import materialize
from kerbstone.sources.deliveries import table_path

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 24
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
LANGUAGE_FOLDS = 5

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    doc_sizes = store_word_counts(read_table(spark, data_dir, "documents"))
    plan = plan_mix(doc_sizes, cycling_weights(*SOURCE_WEIGHTS), size=col("size"))
    last_copies = emit_copies(doc_sizes, plan, "mix").filter("mix.copy = mix.copies")
    return last_copies.selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        "size * mix.copy AS taken",
        "mix.copies",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or a model trained on ``labelled_urls``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, train_url_model(labelled_urls), URL_RULES).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the minimum doc_id in its group."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` fold (20%) is excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    labelled_findings: DataFrame,
    dictionary: Iterable[str],
) -> DataFrame:
    """Report each document's candidate and detected secrets, using its source as the file path."""
    model = train_secret_model(labelled_findings, dictionary)
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), model, path=col("source")
    )
    return scanned.select(
        "doc_id",
        "n_secrets",
        "findings",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    overlap = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct("spans.item_id"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    counts = with_token_counts(
        _texts(spark, data_dir), model_path or tokenizer_file(TOKENIZER)
    )
    return counts.select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, checksum and size including an 8-byte header.

    Shards are balanced by row count. Changing the shard count reassigns all rows, so
    ``grown_shard`` is always null.
    """
    entries = _texts(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(materialize(entries, "entries"), N_SHARDS).selectExpr(
        *entries.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines are dropped per document for occurring in ten or more documents."""
    return drop_repeated_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which member is kept."""
    return mark_exact_duplicates(_texts(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_bytes(), 256).alias("text_sha256"),
    )
