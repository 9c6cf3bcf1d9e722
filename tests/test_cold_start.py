"""Title and artist lists against plain-Python versions over whole tables."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import pytest

from cadenza.plans import jobs


def _title(name):
    spaced = re.sub(f"[{re.escape(string.punctuation)}]", " ", (name or "").lower())
    return " ".join(spaced.split())


class Tables:
    def __init__(self, spark, folder):
        self.titles, self.holding, self.by_artist = defaultdict(set), defaultdict(set), defaultdict(set)
        for row in spark.read.parquet(f"{folder}/playlists.parquet").collect():
            key = row["pid"] if row["pid"] is not None else row["playlist_id"]
            if key is None:
                continue
            self.titles[_title(row["name"])].add(key)
            for track in row["tracks"] or []:
                if track["track_uri"]:
                    self.holding[track["track_uri"]].add(key)
                    self.by_artist[track["artist_uri"] or None].add(track["track_uri"])
        self.popular = sorted(self.holding, key=lambda uri: (-len(self.holding[uri]), uri))
        self.queries = defaultdict(lambda: (set(), set(), set()))
        for row in spark.read.parquet(f"{folder}/challenge_playlists.parquet").collect():
            if row["pid"] is None:
                continue
            names, seeds, artists = self.queries[row["pid"]]
            names.add(_title(row["name"]))
            for track in row["tracks"] or []:
                if track["track_uri"]:
                    seeds.add(track["track_uri"])
                    artists.add(track["artist_uri"] or None)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _lists(df, *columns):
    lists = defaultdict(list)
    for row in df.orderBy("qid", "rank").collect():
        lists[row["qid"]].append(tuple(row[c] for c in columns))
        assert row["rank"] == len(lists[row["qid"]])
    return dict(lists)


def test_title_lists(spark, folder):
    tables = Tables(spark, folder)
    expected = {}
    for qid, (names, seeds, _) in tables.queries.items():
        if seeds:
            continue
        matching = set().union(*(tables.titles[name] for name in names if name))
        counts = Counter({uri: len(ids & matching) for uri, ids in tables.holding.items() if ids & matching})
        best = sorted(counts, key=lambda uri: (-counts[uri], uri))
        rest = [(uri, None, "popularity") for uri in tables.popular if uri not in counts]
        expected[qid] = ([(uri, counts[uri], "title") for uri in best] + rest)[:500]
    assert _lists(jobs.title_cold_start_job(spark, folder), "track_uri", "n_matches", "source") == expected


def test_artist_lists(spark, folder):
    tables = Tables(spark, folder)
    model = _lists(jobs.recommend_track_knn_job(spark, folder).where("source = 'model'"), "track_uri")
    expected = {}
    for qid, (_, seeds, artists) in tables.queries.items():
        rows = [(uri, "model") for (uri,) in model.get(qid, [])]
        own = set().union(*(tables.by_artist[artist] for artist in artists if artist))
        for source, tracks in (("artist", own), ("popularity", tables.holding)):
            listed = seeds | {uri for uri, _ in rows}
            rows += [(uri, source) for uri in tables.popular if uri in tracks and uri not in listed]
        expected[qid] = rows[:500]
    assert _lists(jobs.artist_backfill_job(spark, folder), "track_uri", "source") == expected
