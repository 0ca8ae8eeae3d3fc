"""Exact top-k search by integer inner product, using a pivot-distance index (iDistance; Jagadish et al., 2005).

An extra coordinate gives all indexed vectors the same norm, so maximising the inner product minimises the distance.
Vectors are keyed by their nearest pivot and their distance to it, sorted by that key, and partitioned into annuli,
which are grouped into pages of bounded size. By the triangle inequality, a vector within radius r of a query lies in
an annulus whose distance range is within r of the query's distance to that pivot.

Each query first searches the page nearest its own key to get an initial radius. It then searches only the pages with
an annulus within that radius, nearest annuli first, tightening the radius as better hits are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    size,
    transform,
)

from boardfoot.llm.arrays import list_array_to_matrix
from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.tasks import Columns, map_batches, map_cogroups, map_groups
from boardfoot.llm.vectors import (
    top_k_hits,
    finite_vectors,
    deduplicate_queries,
    sample_matrix,
)
from boardfoot.operators.ranking import rank_all

_ANNULI_PER_PAGE = 16
_FITTING_ROUNDS = 8

# Search radii are padded by this fraction of the vector norms, well above any rounding error in the distances.
_TOLERANCE = 1e-6

_NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class PivotGeometry:
    """Pivots in the extended space, and the norm (``length``) shared by all indexed vectors in that space."""

    pivots: np.ndarray
    length: float

    @property
    def width(self) -> int:
        return self.pivots.shape[1] - 1

    def extended(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """Append the extra coordinate, which is 0 for queries so that it does not affect scores."""
        extra_coordinate = (
            np.sqrt(np.maximum(self.length**2 - _squared_norms(vectors), 0)) * indexed
        )
        return np.column_stack([vectors, extra_coordinate])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each extended point to each pivot."""
        return np.sqrt(
            np.maximum(
                _squared_norms(points)[:, None]
                + _squared_norms(self.pivots)
                - 2 * points @ self.pivots.T,
                0,
            )
        )

    def radii(self, query_sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the maximum distance from each query at which a vector can still achieve the given score."""
        exact_radii = np.sqrt(
            np.maximum(query_sq_norms + self.length**2 - 2.0 * scores, 0)
        )
        return np.where(
            scores == _NO_SCORE,
            np.inf,
            exact_radii + _TOLERANCE * (np.sqrt(query_sq_norms) + self.length),
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of sorted ``entries``, with the pivot, page, and inner and outer radius of each of its ``annuli``."""

    entries: DataFrame
    annuli: DataFrame
    geometry: PivotGeometry
    scale: float


def build_pivot_index(
    rows: DataFrame,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_pivots: int = 256,
    sample_rows: int = 8192,
    annulus_rows: int = 256,
) -> PivotIndex:
    """Build a pivot index, quantising each vector component x to the integer floor(scale * x).

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors are zero-padded,
    duplicate rows are indexed separately, and other columns are ignored. The pivots are k-means centroids fitted on at
    most ``sample_rows`` vectors; they affect performance only, not the results.
    """
    vectors = _quantise_vectors(rows, scale, id_column, vector_column)
    count, dim, max_norm = _compute_vector_stats(vectors)
    sample = sample_matrix(vectors, count, dim, sample_rows)
    geometry = _fit_pivots(sample, max_norm, min(max_pivots, math.isqrt(count)))
    sorted_vectors = _sort_by_index_key(vectors, geometry, indexed=True)
    annulus = expr(f"position div {annulus_rows}").alias("annulus")
    page = expr(f"position div {annulus_rows * _ANNULI_PER_PAGE}").alias("page")
    entries = checkpoint_to_storage(
        sorted_vectors.select(page, annulus, "pivot", "distance", "id", "vector"),
        "pivot-index",
    )
    annuli = entries.groupBy("page", "annulus", "pivot").agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer")
    )
    return PivotIndex(entries, annuli, geometry, scale)


def search_exact(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 512,
) -> DataFrame:
    """Return up to ``k`` top hits per query by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id, and rows with the query's own id are excluded. Queries are filtered and quantised like
    the indexed vectors, then deduplicated by id. An empty index or query set returns no rows. Raises ``ValueError`` if
    scores could overflow 64 bits. Nearby queries are batched in blocks of ``block_rows``, so their number is unlimited.
    """
    geometry = index.geometry
    unique_queries = deduplicate_queries(
        _quantise_vectors(queries, index.scale, id_column, vector_column)
    )
    sorted_queries = _sort_by_index_key(
        unique_queries.withColumn("vector", F.slice("vector", 1, geometry.width)),
        geometry,
        indexed=False,
    )
    blocks = checkpoint_to_storage(
        sorted_queries.withColumn("block", expr(f"position div {block_rows}")),
        "pivot-queries",
    )
    if _compute_vector_stats(blocks)[2] * geometry.length >= 2.0**63:
        raise ValueError(
            "inner products of these vectors may overflow; choose a smaller scale"
        )

    def search_pages(block_pages: DataFrame, query_blocks: DataFrame) -> DataFrame:
        cogroup_inputs = query_blocks.join(block_pages, "block"), index.entries.join(
            block_pages, "page"
        )
        schema = "query_id long, vec_id long, score long"
        return map_cogroups(
            *cogroup_inputs,
            ["block", "page"],
            lambda *cogroup: _search_page(*cogroup, geometry, k),
            schema,
        )

    nearest_pages = _find_nearest_pages(blocks, index.annuli)
    initial_hits = top_k_hits(
        search_pages(nearest_pages, blocks.withColumn("floor", lit(int(_NO_SCORE)))), k
    )
    min_scores = initial_hits.where(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    bounded_queries = checkpoint_to_storage(
        blocks.join(min_scores, "id", "left").fillna({"floor": int(_NO_SCORE)}),
        "pivot-radii",
    )
    return top_k_hits(
        search_pages(
            checkpoint_to_storage(
                find_candidate_pages(bounded_queries, index), "pivot-visits"
            ),
            bounded_queries,
        ),
        k,
    )


def find_candidate_pages(queries: DataFrame, index: PivotIndex) -> DataFrame:
    """Return the (``block``, ``page``) pairs where a query in the block could score at least its ``floor``."""
    geometry = index.geometry

    def compute_search_ranges(block: pa.Table) -> Columns:
        vectors = list_array_to_matrix(block["vector"], geometry.width)
        distances = geometry.distances(geometry.extended(vectors, indexed=False))
        radii = geometry.radii(_squared_norms(vectors), block["floor"].to_numpy())[
            :, None
        ]
        pivots = np.arange(len(geometry.pivots))
        return (
            pa.repeat(block["block"][0], len(pivots)),
            pivots,
            (distances - radii).min(0),
            (distances + radii).max(0),
        )

    search_ranges = map_groups(
        queries,
        ["block"],
        compute_search_ranges,
        "block long, pivot int, nearest double, farthest double",
    )
    overlapping = search_ranges.join(index.annuli, "pivot").where(
        "`inner` <= farthest AND `outer` >= nearest"
    )
    return overlapping.select("block", "page").distinct()


def _find_nearest_pages(blocks: DataFrame, annuli: DataFrame) -> DataFrame:
    """Return the page of the nearest annulus for each (block, pivot) group of queries."""
    midpoints = blocks.groupBy("block", "pivot").agg(
        ((F.min("distance") + F.max("distance")) / 2).alias("distance")
    )
    annulus_distance = greatest(
        col("inner") - col("distance"), col("distance") - col("outer")
    )
    distance_rank = row_number().over(
        Window.partitionBy("block", "pivot").orderBy(annulus_distance, "page")
    )
    nearest_annuli = (
        midpoints.join(annuli, "pivot")
        .withColumn("closeness", distance_rank)
        .where("closeness = 1")
    )
    return checkpoint_to_storage(
        nearest_annuli.select("block", "page").distinct(), "pivot-homes"
    )


def _search_page(
    queries: pa.Table, page: pa.Table, geometry: PivotGeometry, k: int
) -> Columns:
    """Search one page for each query's top ``k`` hits that score at least its ``floor``."""
    page = page.sort_by(
        [("pivot", "ascending"), ("annulus", "ascending"), ("distance", "ascending")]
    )
    ids, pivots, annuli, distances = (
        page[name].to_numpy() for name in ("id", "pivot", "annulus", "distance")
    )
    vectors = list_array_to_matrix(page["vector"], geometry.width)
    query_vectors = list_array_to_matrix(queries["vector"], geometry.width)
    query_ids = queries["id"].to_numpy()
    min_scores = queries["floor"].to_numpy().copy()
    query_sq_norms = _squared_norms(query_vectors)

    starts = np.flatnonzero(np.diff(pivots, prepend=-1) | np.diff(annuli, prepend=-1))
    ends = np.append(starts[1:], len(page))
    pivot_distances = geometry.distances(
        geometry.extended(query_vectors, indexed=False)
    )[:, pivots[starts]]
    lower_bounds = np.maximum(
        distances[starts] - pivot_distances, pivot_distances - distances[ends - 1]
    )

    hits = np.empty((3, 0), np.int64)
    for annulus in np.argsort(lower_bounds.min(axis=0)):
        radii = geometry.radii(query_sq_norms, min_scores)
        if lower_bounds[:, annulus].min() > radii.max():
            break
        active_queries = np.flatnonzero(lower_bounds[:, annulus] <= radii)
        members = slice(starts[annulus], ends[annulus])
        scores = _inner_products(
            query_vectors[active_queries],
            vectors[members],
            math.sqrt(query_sq_norms.max()) * geometry.length,
        )
        rows, columns = np.nonzero(
            (scores >= min_scores[active_queries, None])
            & (query_ids[active_queries, None] != ids[members])
        )
        hits = np.hstack(
            [
                hits,
                [ids[members][columns], -scores[rows, columns], active_queries[rows]],
            ]
        )
        hits = hits[:, np.lexsort(hits)]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[2], hits[2])
        min_scores[hits[2, ranks == k - 1]] = -hits[1, ranks == k - 1]
        hits = hits[:, ranks < k]
    return query_ids[hits[2]], hits[0], -hits[1]


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute exact inner products. Doubles are much faster, and are exact as long as no sum exceeds 2**53."""
    dtype = np.float64 if max_abs_score < 2**52 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _sort_by_index_key(
    vectors: DataFrame, geometry: PivotGeometry, indexed: bool
) -> DataFrame:
    """Add ``pivot``, ``distance`` and a consecutive ``position``. The id breaks ties between identical vectors."""

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = geometry.distances(
                geometry.extended(
                    list_array_to_matrix(batch["vector"], geometry.width), indexed
                )
            )
            yield distances.argmin(axis=1), distances.min(axis=1), batch["id"], batch[
                "vector"
            ]

    keyed_vectors = map_batches(
        vectors,
        assign_pivots,
        "pivot int, distance double, id long, vector array<long>",
    )
    return rank_all(keyed_vectors, [asc("pivot"), asc("distance"), asc("id")])


def _fit_pivots(sample: np.ndarray, max_norm: float, count: int) -> PivotGeometry:
    geometry = PivotGeometry(np.zeros((1, sample.shape[1] + 1)), max_norm)
    if not len(sample):
        return geometry
    points = geometry.extended(sample, indexed=True)
    geometry = PivotGeometry(points[:count], max_norm)
    for _ in range(_FITTING_ROUNDS):
        assignments = geometry.distances(points).argmin(axis=1)
        _, cluster_ids, cluster_sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        cluster_sums = np.zeros((len(cluster_sizes), points.shape[1]))
        np.add.at(cluster_sums, cluster_ids, points)
        geometry = PivotGeometry(cluster_sums / cluster_sizes[:, None], max_norm)
    return geometry


def _quantise_vectors(
    rows: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    vectors = finite_vectors(rows, id_column, vector_column)
    return vectors.withColumn("vector", transform("vector", lambda x: floor(x * scale)))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    count, dim, max_sq_norm = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max(sq_norm)
    ).first()
    return count, dim or 1, math.sqrt(max_sq_norm or 0)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)
