"""Default parameters of the models and the evaluation.

The values are those of the original playlist-continuation setup: lists of
500 tracks, a popularity pool of 10,000, 1,000 playlist neighbours, a seed
frequency cap of 50,000, 2,000 sampled playlists per track, a co-occurrence
floor of 2, a similarity floor of 0.01, 100 neighbours per track and IDF
weighting on.
"""

from __future__ import annotations

from dataclasses import dataclass

# Largest popularity pool that is shipped to every task as one array.
MAX_BROADCAST_POOL = 1_000_000


@dataclass(frozen=True)
class RecommendParams:
    """List length and popularity pool shared by every model."""

    k: int = 500
    pool: int = 10_000

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.pool < 1 or self.pool > MAX_BROADCAST_POOL:
            raise ValueError(f"pool must lie in 1..{MAX_BROADCAST_POOL}")


@dataclass(frozen=True)
class PlaylistKnnParams:
    """Playlist neighbourhood: neighbours kept and the seed frequency cap.

    ``seed_cap=None`` disables the cap.
    """

    top_neighbors: int = 1_000
    seed_cap: int | None = 50_000


@dataclass(frozen=True)
class TrackKnnParams:
    """Track neighbourhood: sampling, thresholds, neighbours and weighting.

    ``sample_cap=None`` keeps every playlist of a track and ``top_k=None``
    keeps every neighbour above the thresholds.
    """

    sample_cap: int | None = 2_000
    sample_seed: int = 0
    min_cooccurrence: int = 2
    min_similarity: float = 0.01
    top_k: int | None = 100
    idf: bool = True


@dataclass(frozen=True)
class EvalParams:
    """NDCG cut-off, clicks page size and the clicks value for no hit."""

    k: int = 500
    page_size: int = 10
    miss_clicks: int = 51
