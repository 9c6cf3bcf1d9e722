"""cadenza: playlist continuation and top-k recommendation on Spark.

The library turns nested playlist records (or any table of collection/item
pairs) into the binary (playlist, track) relation, recommends tracks with a
popularity model and two cosine neighbourhood models, scores ranked lists
with R-precision, NDCG and clicks, profiles and checks the raw data, and
reads and writes submission files.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own expressions, so Catalyst plans the work and
it scales with the cluster.
"""

from cadenza.config import (
    EvalParams,
    PlaylistKnnParams,
    RecommendParams,
    TrackKnnParams,
)

__all__ = [
    "EvalParams",
    "PlaylistKnnParams",
    "RecommendParams",
    "TrackKnnParams",
]
