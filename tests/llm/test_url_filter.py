import random

import numpy as np
import pytest

from kerbstone.llm.queries import URL_RULES
from kerbstone.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import multiset, collect_multiset


def generate_urls(spark, seed: int):
    """Generate synthetic URLs. Blocked URLs contain a spam keyword in the host or path."""
    rng = random.Random(seed)
    rows = [(None, True), ("http://unlabelled.example/", None)]
    for n in range(300):
        host, path = [("casino", ""), ("", "pills"), ("", ""), ("", "")][n % 4]
        url = f"https://{generate_text(rng, 1)}{host}.example/{path}{generate_text(rng, 1)}/{n}"
        rows.append((url, bool(host or path)))
    return spark.createDataFrame(rows, "url STRING, blocked BOOLEAN")


def make_pages(spark, urls):
    return documents(spark, urls).toDF("page_id", "url")


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_urls(spark, 1))


def test_model_classifies_unseen_urls(spark, model):
    rows = classify_urls(generate_urls(spark, 2).dropna(), model).collect()
    assert np.mean([(row.verdict == BLOCK) == row.blocked for row in rows]) > 0.98


def test_model_does_not_retain_training_data_or_session(model):
    assert not model.stages[-1].hasSummary


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "http://casino.COM/x?y#z": ("casino.com", "/x", "com/", ALLOW),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
        "x://a.www.example.com/en/1": (
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://É.NET/fr/a://b\nc": ("É.net", "/fr/a://b\nc", "net/fr/", BLOCK),
        "http://casino.com?/en/": ("casino.com", "", None, BLOCK),
        "http://abc.net:80/es/": ("abc.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://net/es/"
        + "a" * 200_000: ("net", "/es/" + "a" * 200_000, "net/es/", BLOCK),
    }
    classified = classify_urls(make_pages(spark, [*cases, *cases]), model, URL_RULES)
    assert collect_multiset(
        classified, "url", "host", "path", "rule", "verdict"
    ) == multiset(*[(url, *expected) for url, expected in cases.items()] * 2)


def test_block_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/b/")]
    assert (
        classify_urls(make_pages(spark, ["x://a.org/b/"]), model, rules).first().rule
        == "org/b/"
    )


def test_empty_input_colliding_columns_and_single_class_training(spark, model):
    assert classify_urls(make_pages(spark, []), model, URL_RULES).collect() == []
    assert_colliding_columns_preserved(
        classify_urls(with_colliding_columns(make_pages(spark, [""])), model)
    )
    with pytest.raises(ValueError, match="both"):
        train_url_model(generate_urls(spark, 1).filter("blocked"))
