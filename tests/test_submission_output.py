"""Submissions as single files, lines that cannot be parsed, running scores, and exact ties."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadenza.operators import evaluation as ev
from cadenza.operators import playlist_knn as pk
from cadenza.operators import prepare as prep


LINES = [
    ("a", 0, "team_info, a, a@example.invalid"),
    ("a", 1, ""),
    ("a", 2, "1, x, y"),
    ("a", 3, "one, x"),
    ("silent", 0, "team_info, silent, s@example.invalid"),
    ("lost", 2, "99, x"),
]


def test_equal_cosines_are_ranked_by_id(spark):
    """A playlist of 5 tracks shares 1 with one of 6 and 3 with one of 54: the same cosine, but not the same double."""
    cells = [(7, f"t{i}") for i in range(5)]
    cells += [(20, f"t{i}") for i in range(3)] + [(20, f"a{i}") for i in range(51)]
    cells += [(30, "t4")] + [(30, f"b{i}") for i in range(5)]
    cells += [(10, "t4")] + [(10, f"c{i}") for i in range(5)] + [(40, f"t{i}") for i in range(5)]
    table = spark.createDataFrame(cells, "playlist_id long, track_uri string")
    norms = table.groupBy("playlist_id").agg(F.count("*").alias("len"))
    given = spark.createDataFrame([(7,), (40,), (99,)], "playlist_id long")
    found = pk.similar_playlists(table, norms, given).orderBy("playlist_id", "sim_rank").collect()
    assert [(r["playlist_id"], r["sim_rank"], r["other_id"]) for r in found] == [
        (7, 1, 40), (7, 2, 10), (7, 3, 20), (7, 4, 30), (40, 1, 7), (40, 2, 10), (40, 3, 20), (40, 4, 30)
    ]


def test_means_do_not_depend_on_the_order_of_rows(spark):
    values = [0.1, 0.2, 0.3, 1 / 3, 2 / 3, 0.7] * 5
    rows = [spark.createDataFrame([(v, v, 1) for v in order], "r_precision double, ndcg double, clicks int").coalesce(1) for order in (values, values[::-1], sorted(values))]
    assert len({tuple(ev.mean_metrics(side).first()) for side in rows}) == 1


def test_cells_of_a_saved_table_stay(spark, odd_dir, tmp_path):
    from cadenza.sources import tables
    from cadenza.sources.workspace import save_table

    cells = prep.interactions(tables.playlists(spark, odd_dir))
    assert save_table(cells, str(tmp_path / "cells")).count() == cells.count()
    again = spark.newSession().read.parquet(str(tmp_path / "cells"))
    assert again.columns == ["playlist_id", "track_uri"]
