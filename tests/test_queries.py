"""Tests for named queries against reference SQL, error bounds or brute-force results."""

import re
from functools import cache
from importlib.resources import files

import numpy as np
import pandas as pd
import pytest

from encore.features import table
from encore.features.records import Records
from encore.plans.study import Study
from encore.storage.scratch import materialize


@pytest.fixture(scope="module", autouse=True)
def features_built_once():
    """Cache Study.open so that queries in this module share one Study per input directory."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Study, "open", cache(Study.open))
        yield


@pytest.fixture(scope="module", params=["awkward", "generated"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_near_quantile(estimate, values, q, relative_error):
    values = np.asarray(values)
    assert (values < estimate - 1e-9).sum() <= (q + relative_error) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (q - relative_error) * len(values) - 1


def test_feature_table_avoids_redundant_skew_checks_and_purchase_scans(
    spark, awkward, monkeypatch
):
    checked_sources, plans = [], []

    def stub_heavy_accounts(_, source):
        checked_sources.append(source)
        return {"A1": 1e6}

    def capture_plan_and_materialize(df):
        df.collect()
        plans.append(get_executed_plan(df).partition("== Initial Plan ==")[0])
        return materialize(df)

    monkeypatch.setattr(Records, "heavy_accounts", stub_heavy_accounts)
    monkeypatch.setattr(table, "materialize", capture_plan_and_materialize)
    table.candidate_features(Records.open(spark, awkward))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plans[0])
    purchase_scans = [
        columns for columns in scans if "account_id" in columns and "season" in columns
    ]
    assert sorted(checked_sources) == ["subscriptions", "tickets"]
    assert sorted("concert_set" in columns for columns in purchase_scans) == [
        False,
        False,
        True,
    ]
