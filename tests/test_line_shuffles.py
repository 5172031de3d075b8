"""Delivered lines stay where they are stored and are conformed once."""

import pytest

from starloom.plans import models
from starloom.plans.bronze import Bronze
from starloom.sources.feeds import FeedStore
from tests.feedgen import three_batches, write_store


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_store(spark, str(tmp_path_factory.mktemp("feeds") / "store"), three_batches())


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarantine_moves_only_lines_with_shared_keys(spark, store):
    judged = plan(Bronze(FeedStore(spark, store)).quarantine_sales(keep_raw=True))
    assert judged.count("Exchange hashpartitioning") == 1

def test_payment_model_reads_lines_conformed_once(spark, store, monkeypatch):
    read, fit = [], models.fit_payment_model
    monkeypatch.setattr(models, "fit_payment_model", lambda lines: read.extend(lines.inputFiles()) or fit(lines))
    # Two made-up sales came without a mode.
    assert sorted(r.transaction_id for r in models.payment_mode_prediction(spark, store).collect()) == [102, 102]
    assert read and not [f for f in read if store in f]
