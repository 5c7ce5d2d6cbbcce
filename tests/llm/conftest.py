import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


def _write_corpus(data_dir, texts: list, items: list) -> str:
    def cycle(*values):
        return pa.array(
            [values[i % len(values)] for i in range(len(texts))], pa.string()
        )

    def build_columns(id_col: str, values: list) -> dict:
        ids = pa.array(range(len(values)), pa.int64())
        return {id_col: ids, "text": pa.array(values, pa.string())}

    docs = build_columns("doc_id", texts)
    docs.update(lang=cycle("en", "fr", None), source=cycle("b", None))
    pq.write_table(pa.table(docs), data_dir / "documents.parquet")
    pq.write_table(
        pa.table(build_columns("item_id", items)), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1] * 10]
    items = [None, "", "two words", "ÉCOLE", "école", "very long " * 9, *["one"] * 6]
    return _write_corpus(tmp_path_factory.mktemp("odd-corpus"), texts, items)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture
def scattered(configure):
    """Force small tables to span multiple Arrow batches and shuffle partitions."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
