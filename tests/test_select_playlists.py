"""Selecting playlists joins narrow rows."""

from __future__ import annotations

from cadenza.operators.profile import select_playlists
from cadenza.sources.tables import playlists


def test_track_lists_are_counted_before_the_join(spark, small_dir):
    rows = playlists(spark, small_dir)
    ids = rows.selectExpr("coalesce(pid, playlist_id) AS playlist_id").where("playlist_id % 100 = 42")
    plan = select_playlists(rows, ids, 0, 9)._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[: plan.index("Join")]
    assert "tracks" not in above_join
