import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbstone.llm.language import (
    LanguageSettings,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from kerbstone.llm.queries import languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import multiset, collect_multiset

# Synthetic languages. "bb" is written in two scripts.
ALPHABETS = [("aa", "abcdefg"), ("bb", "efghijk"), ("bb", "абвгдеж")]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, rng.randint(3, 200), letters), lang)
        for n, (lang, letters) in enumerate(ALPHABETS * 60)
    ]
    edge_cases = [
        (None, None, "aa"),
        (900, "123", "digits"),
        (901, "zzz", None),
        rows[0],
    ]
    return spark.createDataFrame(
        rows + edge_cases, "doc_id BIGINT, text STRING, lang STRING"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_each_script_and_rejects_unknown_languages(spark, model):
    rng = random.Random(8)
    texts = [generate_text(rng, 60, letters).upper() for _, letters in ALPHABETS]
    docs = documents(
        spark,
        [
            *texts,
            generate_text(rng, 60, "αβγδεζ"),
            generate_text(rng, 60, "aopqrstuvw"),
        ],
    )
    predictions = collect_by_id(identify_languages(docs, model))
    assert model.languages == ["aa", "bb"]
    assert [predictions[n].lang_pred for n in range(3)] == ["aa", "bb", "bb"]
    assert min(predictions[n].score for n in range(3)) > 0.75
    assert predictions[3].lang_pred in model.languages
    identified_docs = drop_unidentified(docs, model)
    assert get_executed_plan(identified_docs).count("ArrowEvalPython") == 1
    assert collect_multiset(identified_docs, "doc_id") == multiset((0,), (1,), (2,))


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(9)
    text = (
        generate_text(rng, 2000, "abcdefg")
        + " "
        + generate_text(rng, 50_000, "абвгдеж")
    )
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    rows = identify_languages(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and (row.rejected or row.lang_pred != "und")


def test_training_sample_is_independent_of_partitioning(labelled):
    settings = LanguageSettings(max_documents=20)
    first, second = (
        train_language_model(labelled.repartition(n), settings) for n in (1, 5)
    )
    np.testing.assert_equal(tuple(first), tuple(second))


def test_idf_and_limits_are_independent_of_training_sample_size(labelled, model):
    small_sample_model = train_language_model(
        labelled, LanguageSettings(max_documents=8)
    )
    assert np.array_equal(small_sample_model.idf, model.idf)
    assert np.array_equal(small_sample_model.limits["aa"][0], model.limits["aa"][0])


def test_model_trained_without_labels_rejects_all_documents(spark, labelled):
    model = train_language_model(labelled.filter("lang IS NULL"))
    assert collect_multiset(
        identify_languages(documents(spark, ["abc"]), model)
    ) == multiset((0, "abc", "und", 0.0, True))


def test_held_out_accuracy_on_large_corpus(spark, large_dir):
    docs = collect_by_id(read_table(spark, large_dir, "documents"))
    held_out = [row for row in languages(spark, large_dir).collect() if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in docs if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert np.mean([row.lang_pred == docs[row.doc_id].lang for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    lang = expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    relabelled = read_table(spark, sample_dir, "documents").withColumn("lang", lang)
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(languages(spark, str(tmp_path))) == collect_multiset(
        languages(spark, sample_dir)
    )
