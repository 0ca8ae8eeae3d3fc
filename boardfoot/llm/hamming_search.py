"""Approximate nearest-neighbour search by cosine similarity, using multi-index hashing (Norouzi et al., 2012).

Vectors are hashed to binary codes using rotations learned by iterative quantisation (Gong and Lazebnik, 2011). Each
code is split into m substrings, each with its own hash table. Two codes within Hamming distance r differ by at most
r / m bits in at least one substring, so probing every table to that radius retrieves every code within r. Candidates
are then re-ranked by exact cosine similarity.

Each query expands its radius until a vector as close as its current top k would be retrieved with the target
probability. The index is split into shards of bounded size and the queries into blocks; each task searches one pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    lit,
    monotonically_increasing_id,
    size,
)

from boardfoot.llm.arrays import (
    bounds_from_sizes,
    list_array_to_matrix,
    ranges,
    matrix_to_list_array,
)
from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.tasks import Columns, map_batches, map_cogroups
from boardfoot.llm.vectors import (
    top_k_hits,
    hash_to_block,
    finite_vectors,
    deduplicate_queries,
    sample_matrix,
    replicate_rows,
)
from boardfoot.operators.sizes import get_shuffle_partitions

SUBSTRING_BITS = 14

# Blocks are not split below this size just to increase parallelism, since each needs its own copy of the index.
_SMALL_BLOCK_ROWS = 1024

_FITTING_ROUNDS = 20
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Hasher:
    """Hashes unit vectors to binary codes. Each bit is the vector's side of a hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    @property
    def substrings(self) -> int:
        return self.planes.shape[1] // SUBSTRING_BITS

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as one integer per substring."""
        bits = (unit_vectors - self.centre) @ self.planes > 0
        weights = 1 << np.arange(SUBSTRING_BITS, dtype=np.int16)
        return (
            bits.reshape(len(unit_vectors), self.substrings, SUBSTRING_BITS) @ weights
        )


@dataclass(frozen=True)
class HammingIndex:
    """A sharded index whose ``entries`` hold each vector's ``shard``, ``id``, ``vector`` and ``code``."""

    entries: DataFrame
    shards: int
    hasher: Hasher


class MultiIndex:
    """One hash table per substring, mapping each substring value to the positions of the matching codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = _codes_to_words(codes).T.copy()
        self._members = [np.argsort(values, kind="stable") for values in codes.T]
        self._bounds = [
            bounds_from_sizes(np.bincount(values, minlength=2**SUBSTRING_BITS))
            for values in codes.T
        ]

    def by_distance(self, code: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the positions of all codes at Hamming distance 0, then 1, and so on.

        Each radius increment probes just one table at its next substring radius. Any code not yet retrieved differs
        by more than the probed radius in every substring, so its total distance exceeds the search radius.
        """
        (query_words,), num_tables = _codes_to_words(code[None]), len(code)
        unseen = np.ones(self._words.shape[1], bool)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0, np.int16)
        for radius in range(num_tables * SUBSTRING_BITS + 1):
            substring_radius, table = divmod(radius, num_tables)
            probe_keys = _flip_masks_by_radius()[substring_radius] ^ code[table]
            bounds = self._bounds[table]
            matches = self._members[table][
                ranges(bounds[probe_keys], bounds[probe_keys + 1])
            ]
            new_matches = matches[unseen[matches]]
            if len(new_matches):
                unseen[new_matches] = False
                new_distances = np.bitwise_count(
                    self._words.take(new_matches, axis=1) ^ query_words[:, None]
                ).sum(axis=0, dtype=np.int16)
                candidates = np.concatenate([candidates, new_matches])
                distances = np.concatenate([distances, new_distances])
            yield candidates[distances == radius]


def build_hamming_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    substrings: int = 8,
    sample_rows: int = 8192,
    shard_rows: int = 2**SUBSTRING_BITS,
) -> HammingIndex:
    """Build a Hamming index, learning the rotations from at most ``sample_rows`` vectors.

    Rows with a null id, or whose vector is null, zero or has a null or non-finite component, are dropped. Shorter
    vectors are zero-padded, duplicate rows are indexed separately, and other columns are ignored. Rows are assigned to
    shards independently of their codes, so identical vectors do not cause skew.
    """
    vectors = _nonzero_vectors(rows, id_column, vector_column)
    count, dim = vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    hasher = fit_hasher(
        _normalise_vectors(sample_matrix(vectors, count, dim, sample_rows)),
        substrings * SUBSTRING_BITS,
    )
    num_shards = max(math.ceil(count / shard_rows), 1)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["id"], batch["vector"], matrix_to_list_array(
                hasher.codes(
                    _normalise_vectors(list_array_to_matrix(batch["vector"], dim))
                )
            )

    encoded = map_batches(
        vectors, encode_batches, "id long, vector array<double>, code array<smallint>"
    )
    entries = encoded.withColumn(
        "shard", hash_to_block(num_shards, monotonically_increasing_id())
    )
    return HammingIndex(
        checkpoint_to_storage(entries, "hamming-index"), num_shards, hasher
    )


def search_nearest(
    index: HammingIndex,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 2**SUBSTRING_BITS,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query, as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Ties go to the smaller id, and rows with the query's own id are excluded. Queries are filtered like the indexed
    vectors, then deduplicated by id. An empty index or query set returns no rows. A ``target_recall`` of 1 runs an
    exhaustive search, which gives the ground truth for measuring recall.
    """
    unique_queries = deduplicate_queries(
        _nonzero_vectors(queries, id_column, vector_column)
    )
    hasher = index.hasher
    num_blocks = count_blocks(
        queries.count(),
        block_rows,
        index.shards,
        get_shuffle_partitions(queries.sparkSession),
    )
    z_score = math.inf if target_recall >= 1 else NormalDist().inv_cdf(target_recall)
    replicated_queries = replicate_rows(
        unique_queries.withColumn("block", hash_to_block(num_blocks, "id")),
        "shard",
        index.shards,
    )
    replicated_entries = replicate_rows(index.entries, "block", num_blocks)
    hits = map_cogroups(
        replicated_queries,
        replicated_entries,
        ["block", "shard"],
        lambda *cogroup: _search(*cogroup, hasher, k, z_score),
        _HITS_SCHEMA,
    )
    return top_k_hits(hits, k)


def count_blocks(
    queries: int, block_rows: int, num_shards: int, wanted_tasks: int
) -> int:
    """Return the query block count. Each block reshuffles the index, so fill blocks unless more tasks are needed."""
    blocks_for_parallelism = min(
        math.ceil(wanted_tasks / num_shards), math.ceil(queries / _SMALL_BLOCK_ROWS)
    )
    return max(math.ceil(queries / block_rows), blocks_for_parallelism, 1)


def fit_hasher(unit_vectors: np.ndarray, num_bits: int) -> Hasher:
    """Fit a hasher by iterative quantisation (ITQ): rotate the principal components to minimise quantisation error.

    If ``num_bits`` exceeds the vector dimension, several rotations are fitted from different random initialisations.
    """
    dim = unit_vectors.shape[1]
    # Counting an extra zero vector keeps the centre off the unit sphere, even if all vectors are identical.
    centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
    centred = unit_vectors - centre
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -min(num_bits, dim) :
    ]
    projected = centred @ principal_axes
    rng = np.random.default_rng(0)
    planes = []
    for _ in range(math.ceil(num_bits / dim)):
        rotation = np.linalg.qr(rng.standard_normal((principal_axes.shape[1],) * 2)).Q
        for _ in range(_FITTING_ROUNDS):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + rotation
            )
            rotation = u @ vt
        planes.append(principal_axes @ rotation)
    return Hasher(centre, np.hstack(planes)[:, :num_bits])


def _search(
    queries: pa.Table, shard: pa.Table, hasher: Hasher, k: int, z_score: float
) -> Columns:
    dim = len(hasher.centre)
    max_dim = max(
        dim,
        np.max(
            queries["vector"].combine_chunks().value_lengths().to_numpy(), initial=0
        ),
    )
    query_vectors = _normalise_vectors(
        list_array_to_matrix(queries["vector"], max_dim)
    )[:, :dim]
    shard_vectors = _normalise_vectors(list_array_to_matrix(shard["vector"], dim))
    ids = shard["id"].to_numpy()
    multi_index = MultiIndex(list_array_to_matrix(shard["code"], hasher.substrings))

    query_ids, hit_ids, hit_scores = [], [], []
    for query_id, query_vector, code in zip(
        queries["id"].to_pylist(),
        query_vectors,
        hasher.codes(query_vectors),
        strict=True,
    ):
        top_k = np.empty(0, np.int64)
        scores = np.empty(0)
        required_radius = math.inf
        for radius, candidates in enumerate(multi_index.by_distance(code)):
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates):
                # Unlike a matrix product, this gives identical vectors exactly the same score regardless of position.
                top_k = np.append(top_k, candidates)
                scores = np.append(
                    scores, (shard_vectors[candidates] * query_vector).sum(axis=1)
                )
                order = np.lexsort((ids[top_k], -scores))[:k]
                improved = order.max() >= len(top_k) - len(candidates)
                top_k, scores = top_k[order], scores[order]
                if improved and len(top_k) == k:
                    required_radius = _required_search_radius(
                        query_vector, shard_vectors[top_k], hasher, z_score
                    )
            if radius >= required_radius:
                break
        query_ids += [query_id] * len(top_k)
        hit_ids += ids[top_k].tolist()
        hit_scores += scores.tolist()
    return query_ids, hit_ids, hit_scores


def _required_search_radius(
    query: np.ndarray, neighbours: np.ndarray, hasher: Hasher, z_score: float
) -> float:
    """Estimate the radius for the target recall. A bit differs with probability (angle at the centre) / pi."""
    centred_query = query - hasher.centre
    centred_neighbours = neighbours - hasher.centre
    norm_products = np.sqrt(
        np.square(centred_neighbours).sum(axis=1) * (centred_query @ centred_query)
    )
    min_cosine = (
        centred_neighbours
        @ centred_query
        / np.maximum(norm_products, np.finfo(float).tiny)
    ).min()
    flip_prob = math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi
    num_bits = hasher.planes.shape[1]
    return num_bits * flip_prob + z_score * math.sqrt(
        max(num_bits * flip_prob * (1 - flip_prob), 1)
    )


def _nonzero_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return finite_vectors(rows, id_column, vector_column).where(
        exists("vector", lambda x: x != 0)
    )


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors. Pre-scaling by a power of two is exact and avoids overflow and underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _codes_to_words(codes: np.ndarray) -> np.ndarray:
    words = np.zeros((len(codes), math.ceil(codes.shape[1] / 4)), np.uint64)
    words.view(np.int16)[:, : codes.shape[1]] = codes
    return words


@cache
def _flip_masks_by_radius() -> list[np.ndarray]:
    """Return all XOR masks for a substring, grouped by the number of bits they flip."""
    masks = np.arange(2**SUBSTRING_BITS)
    return [
        masks[np.bitwise_count(masks) == radius] for radius in range(SUBSTRING_BITS + 1)
    ]
