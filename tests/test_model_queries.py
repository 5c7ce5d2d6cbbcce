"""Tests for row coverage and prediction quality of the training and scoring queries."""

import inspect
import json
import math
from collections import Counter

import pytest
from kerbstone.plans import features
from kerbstone.plans.defaults import ROUNDS_ENV_VAR, default_settings
from kerbstone.plans.files_sql import PREPARE_PEOPLE_FROM_FILES
from kerbstone.plans.inputs_sql import WITH_CLEAN, WITH_LABELLED
from kerbstone.schema import PERSON_KEY
from kerbstone.sources.store import TableStore
from tests.support import macro_f1, collect_multiset, run_sql, stop

# Random guessing among four classes gives a macro F1 of 0.25 at best.
MIN_F1 = 0.3
KEY = ", ".join(PERSON_KEY)


def clean(data_dir: str, columns: str, condition: str = "true") -> Counter:
    sql = f"{WITH_CLEAN} SELECT {columns} FROM clean WHERE {condition}"
    return Counter(run_sql(data_dir, sql).rows)


def labelled(data_dir: str, condition: str = "true") -> Counter:
    sql = f"{WITH_LABELLED} SELECT {KEY}, label FROM labelled WHERE {condition}"
    return Counter(run_sql(data_dir, sql).rows)


def compute_f1(scored_df) -> float:
    return macro_f1(collect_multiset(scored_df, "label", "prediction").elements())


def compute_f1_from_severity(scored_df) -> float:
    return compute_f1(
        scored_df.filter("grav RLIKE '^[1-9]$'").selectExpr(
            "int(grav) - 1 AS label", "*"
        )
    )


def is_approx_one_fifth(count: int, total: int) -> bool:
    return abs(count - total / 5) <= 2 * math.sqrt(total)


@pytest.fixture(scope="module", autouse=True)
def short_fits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(ROUNDS_ENV_VAR, "5")
        yield


@pytest.fixture(scope="module")
def targets(tmp_path_factory):
    return tmp_path_factory.mktemp("targets")


@pytest.fixture
def written(spark, targets):
    return lambda path: TableStore(spark, str(targets / path))


def test_env_var_overrides_default_boosting_rounds(monkeypatch):
    assert default_settings().rounds == 5
    monkeypatch.delenv(ROUNDS_ENV_VAR)
    assert default_settings().rounds == 400
