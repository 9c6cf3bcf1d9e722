"""Plain-Python statements of the submission, ingestion and quality jobs.

They read the Parquet tables with pyarrow and loop over records, which is
slow but obviously right on the small tables the tests use.
"""

from __future__ import annotations

import datetime
import math
import re

import pyarrow.parquet as pq

TRIM = " \t\r"


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def valid(uri) -> bool:
    return uri is not None and uri != ""


def queries_and_seeds(data_dir: str):
    seeds: dict[int, set] = {}
    for r in rows(data_dir, "challenge_playlists"):
        if r["pid"] is None:
            continue
        s = seeds.setdefault(r["pid"], set())
        s.update(t["track_uri"] for t in r["tracks"] or [] if valid(t["track_uri"]))
    return seeds


def gold_sets(data_dir: str, seeds: dict) -> dict:
    gold = {q: set() for q in seeds}
    for r in rows(data_dir, "holdout_playlists"):
        if r["pid"] in gold:
            gold[r["pid"]].update(t["track_uri"] for t in r["tracks"] or [] if valid(t["track_uri"]))
    return {q: g - seeds[q] for q, g in gold.items()}


def parsed_lines(data_dir: str):
    """``{(team, line_no): (qid, [tracks])}``, headers and rejected lines."""
    seen = set()
    good, headers, rejected = {}, {}, set()
    for r in rows(data_dir, "submission_lines"):
        key = (r["team"], r["line_no"], r["line"])
        if key in seen:
            continue
        seen.add(key)
        line = r["line"]
        if r["line_no"] == 0 and line.strip(TRIM).startswith("team_info"):
            f = line.split(",")
            headers[r["team"]] = tuple(x.strip(TRIM) if x is not None else None for x in (f + [None, None])[1:3])
            continue
        if line.strip(TRIM) == "":
            continue
        fields = [f.strip(TRIM) for f in line.split(",")]
        if re.fullmatch(r"[0-9]+", fields[0]):
            good[(r["team"], r["line_no"])] = (int(fields[0]), fields[1:])
        else:
            rejected.add((r["team"], r["line_no"]))
    return good, headers, rejected


def parse_rows(data_dir: str) -> list[tuple]:
    good, _, _ = parsed_lines(data_dir)
    return [(t, n, q, i + 1, u) for (t, n), (q, tracks) in good.items() for i, u in enumerate(tracks)]


def validate(data_dir: str, k: int = 500) -> set[tuple]:
    seeds = queries_and_seeds(data_dir)
    good, _, _ = parsed_lines(data_dir)
    teams = {r["team"] for r in rows(data_dir, "submission_lines")}
    out = set()
    lines_of: dict[tuple, set] = {}
    for (team, n), (q, tracks) in good.items():
        lines_of.setdefault((team, q), set()).add(n)
        if q not in seeds:
            out.add((team, q, "unknown_query"))
        if len(tracks) != k:
            out.add((team, q, "wrong_length"))
        if len(set(tracks)) < len(tracks):
            out.add((team, q, "duplicate_track"))
        if q in seeds and seeds[q] & set(tracks):
            out.add((team, q, "seed_in_list"))
    for (team, q), ns in lines_of.items():
        if len(ns) > 1:
            out.add((team, q, "repeated_query"))
    for team in teams:
        for q in seeds:
            if (team, q) not in lines_of:
                out.add((team, q, "missing"))
    headed = {
        r["team"] for r in rows(data_dir, "submission_lines") if r["line_no"] == 0 and r["line"].strip(TRIM).startswith("team_info")
    }
    out.update((team, None, "bad_header") for team in teams - headed)
    return out


def list_metrics(ranked: list, gold: set, k: int = 500):
    r = len(gold)
    n = len(ranked)
    hits = [i + 1 for i, t in enumerate(ranked) if t in gold]
    rp = sum(1 for h in hits if h <= r) / r if r else 0.0
    k_eff = min(k, n)
    dcg = sum(1 / math.log2(h + 1) for h in hits if h <= k_eff)
    idcg = sum(1 / math.log2(i + 1) for i in range(1, min(r, k_eff) + 1))
    ndcg = dcg / idcg if r and k_eff else 0.0
    clicks = (hits[0] - 1) // 10 if hits else 51
    return rp, ndcg, clicks


def evaluate(data_dir: str) -> dict[str, tuple]:
    seeds = queries_and_seeds(data_dir)
    gold = gold_sets(data_dir, seeds)
    good, _, _ = parsed_lines(data_dir)
    teams = {r["team"] for r in rows(data_dir, "submission_lines")}
    chosen: dict[tuple, tuple] = {}
    for (team, n), (q, tracks) in good.items():
        if q in seeds and ((team, q) not in chosen or n > chosen[(team, q)][0]):
            chosen[(team, q)] = (n, tracks)
    out = {}
    for team in teams:
        scores = []
        for q in seeds:
            if (team, q) in chosen:
                tracks = chosen[(team, q)][1]
                # A repeated track keeps its first rank; its later ranks hold nothing.
                ranked = [t if t not in tracks[:i] else None for i, t in enumerate(tracks)]
                scores.append(list_metrics(ranked, gold[q]))
            else:
                scores.append((0.0, 0.0, 51))
        n = len(scores)
        out[team] = tuple(sum(s[i] for s in scores) / n for i in range(3))
    return out


def resolved(r) -> int | None:
    return r["pid"] if r["pid"] is not None else r["playlist_id"]


def freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(freeze(x) for x in v)
    return v


def distinct_records(data_dir: str) -> list[dict]:
    seen, out = set(), []
    for r in rows(data_dir, "playlists"):
        key = freeze(r)
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def slice_start(name: str) -> int | None:
    m = re.search(r"slice\.(\d+)-", name or "")
    return int(m.group(1)) if m else None


def upsert(data_dir: str) -> dict[int, tuple]:
    """``{id: (modified_at, slice start, n_versions)}`` of the winning record."""
    best: dict[int, tuple] = {}
    versions: dict[int, int] = {}
    for r in distinct_records(data_dir):
        i = resolved(r)
        if i is None:
            continue
        versions[i] = versions.get(i, 0) + 1
        start = slice_start(r["slice"])
        key = (r["modified_at"], -1 if start is None else start)
        if i not in best or key > best[i]:
            best[i] = key
    return {i: (b[0], b[1], versions[i]) for i, b in best.items()}


def ingest(data_dir: str) -> list[tuple]:
    out = []
    for r in distinct_records(data_dir):
        i = resolved(r)
        if i is None:
            continue
        c = (r["collaborative"] or "").strip().lower()
        collab = True if c == "true" else False if c == "false" else None
        tracks = r["tracks"] or []
        out.append(
            (
                i,
                r["slice"],
                r["name"],
                r["description"],
                collab,
                datetime.date(1970, 1, 1) + datetime.timedelta(days=r["modified_at"] // 86400),
                r["num_followers"],
                r["num_edits"],
                len(tracks),
                len({t["track_uri"] for t in tracks if valid(t["track_uri"])}),
            )
        )
    return out


def check(data_dir: str) -> list[tuple]:
    recs = distinct_records(data_dir)
    per_id: dict = {}
    for r in recs:
        per_id[resolved(r)] = per_id.get(resolved(r), 0) + 1
    out = []
    for r in recs:
        i = resolved(r)
        tracks = r["tracks"] or []
        broken = []
        if i is None:
            broken.append("no_id")
        elif per_id[i] > 1:
            broken.append("repeated_id")
        size = len(tracks)
        artists = {t["artist_uri"] for t in tracks if t["artist_uri"] is not None}
        albums = {t["album_uri"] for t in tracks if t["album_uri"] is not None}
        durations = [t["duration_ms"] for t in tracks]
        if r["num_tracks"] is None or r["num_tracks"] != size:
            broken.append("num_tracks")
        if r["num_artists"] is None or r["num_artists"] != len(artists):
            broken.append("num_artists")
        if r["num_albums"] is None or r["num_albums"] != len(albums):
            broken.append("num_albums")
        if r["duration_ms"] is None or None in durations or r["duration_ms"] != sum(durations):
            broken.append("duration")
        if [t["pos"] for t in tracks] != list(range(size)):
            broken.append("positions")
        if not 5 <= size <= 250:
            broken.append("length")
        if len(artists) < 3:
            broken.append("few_artists")
        if len(albums) < 2:
            broken.append("few_albums")
        if r["num_followers"] is None or r["num_followers"] < 1:
            broken.append("no_followers")
        if any(not valid(t["track_uri"]) for t in tracks):
            broken.append("bad_uri")
        out.extend((r["slice"], i, rule) for rule in broken)
    return out
