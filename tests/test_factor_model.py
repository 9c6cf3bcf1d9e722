"""Latent factors: whole-catalogue lists, a reusable model, and quality against popularity."""

from __future__ import annotations

import numpy as np
import pytest
from cadenza.plans import runs
from cadenza.plans.inputs import ModelInputs


@pytest.fixture(scope="module")
def fitted(spark, small_dir, tmp_path_factory):
    inputs = ModelInputs.from_folder(spark, small_dir, persist=True)
    path = str(tmp_path_factory.mktemp("model"))
    return inputs, path, runs.factor_model_run(inputs, f"{path}/factors")


def test_lists_are_complete_and_better_than_popularity(spark, fitted):
    inputs, path, run = fitted
    metrics = {row["model"]: row["ndcg"] for row in run.metrics.collect()}
    assert metrics["factors"] >= 1.25 * metrics["popularity"]
    served = {row["qid"] for row in inputs.known.collect()}
    popular = {(row["qid"], row["rank"]): row["track_uri"] for row in runs.popularity_lists(inputs).collect()}
    rows = run.lists.collect()
    assert {row["qid"] for row in rows} == {row["qid"] for row in inputs.query_ids.collect()}
    for row in rows:
        assert (row["score"] is not None) == (row["qid"] in served)
        assert row["score"] is not None or row["track_uri"] == popular[row["qid"], row["rank"]]
