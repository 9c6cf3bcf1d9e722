"""The music catalogue and the challenge split against plain-Python versions over whole tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from cadenza.operators.split import SplitParams, split_challenge_set
from cadenza.plans import runs
from cadenza.plans.inputs import ModelInputs


@pytest.fixture(params=["small_dir", "odd_dir"])
def playlists(request, spark):
    return spark.read.parquet(f"{request.getfixturevalue(request.param)}/playlists.parquet")


def _key(row):
    return row["pid"] if row["pid"] is not None else row["playlist_id"]


def _expected_roles(cells, ids, params):
    def hashed(*parts):
        return hashlib.md5(":".join(map(str, (params.seed, *parts))).encode()).hexdigest()

    long = sorted((hashed(i), i) for i, uris in cells.items() if len(uris) >= params.min_tracks)
    roles = {(i, uri): "train" for i, uris in cells.items() for uri in uris}
    for number, (_, i) in enumerate(long[: -(-len(ids) // params.one_in)]):
        n_seeds = min(params.seed_counts[number % len(params.seed_counts)], len(cells[i]) // 2)
        ordered = sorted(cells[i], key=lambda uri: (hashed(i, uri), uri))
        roles |= {(i, uri): "seed" if place < n_seeds else "gold" for place, uri in enumerate(ordered)}
    return roles


@pytest.mark.parametrize("params", [SplitParams(), SplitParams(one_in=7, seed_counts=(0, 3, 100), seed=5)])
def test_split_matches_plain_python_on_any_partitions(playlists, params):
    cells, ids = defaultdict(set), set()
    for record in playlists.collect():
        if _key(record) is not None:
            ids.add(_key(record))
            cells[_key(record)] |= {entry["track_uri"] for entry in record["tracks"] or []} - {None, ""}
    expected = _expected_roles(cells, ids, params)
    for table in (playlists, playlists.repartition(5)):
        rows = split_challenge_set(table, params).cells.collect()
        assert len(rows) == len(expected)
        assert {(row["playlist_id"], row["track_uri"]): row["role"] for row in rows} == expected


def test_a_written_split_can_be_evaluated(spark, small_dir, tmp_path):
    playlists = spark.read.parquet(f"{small_dir}/playlists.parquet")
    split = split_challenge_set(playlists, SplitParams(one_in=10))
    split.write(str(tmp_path))
    inputs = ModelInputs.from_folder(spark, str(tmp_path), persist=True)
    assert inputs.query_ids.count() == split.queries.count()
    assert inputs.query_seeds.where("size(seeds) = 0").count() >= 1
    gold = {(row["qid"], row["track_uri"]) for row in inputs.gold.collect()}
    assert gold == {(row["playlist_id"], row["track_uri"]) for row in split.cells.where("role = 'gold'").collect()}
    assert inputs.cells.join(split.queries, "playlist_id", "left_semi").isEmpty()
    assert runs.popularity_lists(inputs).count() > 0
