"""Per-block steps of the Jaccard similarity join: shingling, MinHash labels, LSH forest search and verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from boardfoot.llm.arrays import (
    bounds_from_sizes,
    extend_hash,
    group_ids_from_bounds,
    ranges,
    splitmix64,
)
from boardfoot.llm.text import hash_strings, split_words

# A label packs the tree index and DEPTH digits into one integer. Each digit is derived from one MinHash value.
DEPTH = 8
DIGIT_BITS = 7
MAX_TREES = 2 ** (63 - DEPTH * DIGIT_BITS)

# Verification multiplies binary text-by-shingle matrices in chunks of this many shingles.
_SHINGLES_PER_CHUNK = 4096


@dataclass(frozen=True)
class Shingles:
    """64-bit word n-gram hashes for a batch of texts, including duplicates. Each text has at least one."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> Shingles:
        """Shingle the texts. A text shorter than ``ngram_size`` words, even an empty one, yields a single shingle."""
        words = split_words(texts)
        word_hashes = np.append(
            hash_strings(words.distinct)[words.index], np.zeros(ngram_size, np.uint64)
        )
        counts = np.maximum(np.diff(words.bounds) - ngram_size + 1, 1)
        starts = ranges(words.bounds[:-1], words.bounds[:-1] + counts)
        ends = np.repeat(words.bounds[1:], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(ngram_size):
            hashes = extend_hash(
                hashes, word_hashes[offset:][starts] * (starts + offset < ends)
            )
        return cls(hashes, bounds_from_sizes(counts))


@dataclass(frozen=True)
class LshForest:
    """Configuration of an LSH forest (Bawa et al., 2005).

    Each tree is a prefix trie of labels, stored as a sorted array in which every subtree is a contiguous range.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    target_recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 1 <= self.trees <= MAX_TREES
        ):
            raise ValueError(
                f"need a word per shingle, a threshold above 0 and up to 1, and 1 to {MAX_TREES} trees"
            )
        if self.recall(self.threshold, 1) < self.target_recall:
            raise ValueError(
                "these trees can't reach the target recall at this threshold"
            )

    def recall(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts of this similarity share a ``depth``-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length any search needs. Only texts that share such a prefix have to be compared."""
        return max(
            depth
            for depth in range(1, DEPTH + 1)
            if self.recall(self.threshold, depth) >= self.target_recall
        )

    def labels(self, shingles: Shingles) -> np.ndarray:
        """Compute the MinHash label of each text in each tree."""
        values = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
        multipliers = splitmix64(np.arange(self.trees * DEPTH, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), shingles.bounds[:-1]
            )
            for multiplier in multipliers
        ]
        digits = (
            splitmix64(np.array(minhashes, np.uint64).T) >> np.uint64(64 - DIGIT_BITS)
        ).astype(np.int64)
        shifts = DIGIT_BITS * np.arange(DEPTH - 1, -1, -1)
        paths = (digits.reshape(-1, self.trees, DEPTH) << shifts).sum(axis=2)
        return paths + (np.arange(self.trees) << DEPTH * DIGIT_BITS)

    def candidates(
        self,
        query_labels: np.ndarray,
        indexed_labels: np.ndarray,
        eligible: np.ndarray,
        least: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``eligible`` pairs found by searching ``indexed_labels`` for ``query_labels``.

        Each query starts at its leaves and shortens its prefix in all trees simultaneously. It stops once the target
        recall is met for every pair not yet found, evaluated at ``least``, the minimum similarity at which that pair
        could match. A query with only duplicates as neighbors stops immediately, while a borderline one continues.
        """
        order = np.argsort(indexed_labels, axis=None)
        trie = indexed_labels.ravel()[order]
        text_ids = order // self.trees
        found = np.zeros_like(eligible)
        active_queries = np.flatnonzero(eligible.any(axis=1))
        for depth in range(DEPTH, 0, -1):
            suffix_mask = (1 << (DEPTH - depth) * DIGIT_BITS) - 1
            labels = query_labels[active_queries].ravel()
            starts = np.searchsorted(trie, labels & ~suffix_mask)
            ends = np.searchsorted(trie, labels | suffix_mask, "right")
            found[
                np.repeat(np.repeat(active_queries, self.trees), ends - starts),
                text_ids[ranges(starts, ends)],
            ] = True
            min_similarity = least[active_queries].min(
                axis=1, where=(eligible & ~found)[active_queries], initial=1.0
            )
            active_queries = active_queries[
                self.recall(min_similarity, depth) < self.target_recall
            ]
            if not len(active_queries):
                break
        return found & eligible

    def links(
        self, texts: pa.Array, labels: np.ndarray, split: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and exact Jaccard similarity of matching pairs across ``split``.

        Each pair has one text before ``split`` and one at or after it. If ``split`` is 0, self-join all the texts and
        return each pair once.
        """
        sets = _ShingleSets(Shingles.of(texts, self.shingle_words))
        left = slice(split or len(texts))
        right = slice(split, None)
        size_sums = sets.sizes[left, None] + sets.sizes[right]
        min_overlap = np.ceil(size_sums * self.threshold / (1 + self.threshold) - 1e-6)
        eligible = min_overlap <= np.minimum(sets.sizes[left, None], sets.sizes[right])
        min_similarity = min_overlap / np.maximum(size_sums - min_overlap, 1)
        candidate_mask = self.candidates(
            labels[left],
            labels[right],
            eligible if split else np.triu(eligible, 1),
            min_similarity,
        )

        rows, columns = np.nonzero(candidate_mask)
        overlap = sets.intersections(rows, columns + split)
        similarity = overlap / (size_sums[rows, columns] - overlap)
        is_match = similarity >= self.threshold
        return rows[is_match], columns[is_match] + split, similarity[is_match]

    def similarities_to_first(self, texts: pa.Array) -> np.ndarray:
        """Return the exact Jaccard similarity between the first text and each remaining text."""
        sets = _ShingleSets(Shingles.of(texts, self.shingle_words))
        other_ids = np.arange(1, len(texts))
        overlap = sets.intersections(np.zeros_like(other_ids), other_ids)
        return overlap / (sets.sizes[0] + sets.sizes[other_ids] - overlap)


class _ShingleSets:
    """Deduplicated (shingle, text) pairs, with the shingles dictionary-encoded."""

    def __init__(self, shingles: Shingles) -> None:
        num_texts = len(shingles.bounds) - 1
        shingle_ids = pa.array(shingles.hashes).dictionary_encode().indices.to_numpy()
        entries = np.sort(
            shingle_ids.astype(np.int64) * num_texts
            + group_ids_from_bounds(shingles.bounds)
        )
        self._shingles, self._texts = np.divmod(
            entries[np.diff(entries, prepend=-1) > 0], num_texts
        )
        self.sizes = np.bincount(self._texts)

    def intersections(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of texts."""
        (left, rows), (right, columns) = (
            np.unique(side, return_inverse=True) for side in (left_ids, right_ids)
        )
        left_mask = np.isin(self._texts, left)
        right_mask = np.isin(self._texts, right)
        is_shared = np.bincount(self._shingles, left_mask | right_mask) > 1
        is_shared &= (np.bincount(self._shingles, left_mask) > 0) & (
            np.bincount(self._shingles, right_mask) > 0
        )
        dense_ids = np.cumsum(is_shared) - 1
        num_shared = int(is_shared.sum())

        def iter_chunks(
            text_ids: np.ndarray, side_mask: np.ndarray
        ) -> Iterator[np.ndarray]:
            entry_mask = side_mask & is_shared[self._shingles]
            row_indices = np.searchsorted(text_ids, self._texts[entry_mask])
            shingle_ids = dense_ids[self._shingles[entry_mask]]
            for start in range(0, num_shared, _SHINGLES_PER_CHUNK):
                chunk_slice = slice(
                    *np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_CHUNK])
                )
                chunk = np.zeros(
                    (len(text_ids), min(_SHINGLES_PER_CHUNK, num_shared - start)),
                    np.float32,
                )
                chunk[row_indices[chunk_slice], shingle_ids[chunk_slice] - start] = 1
                yield chunk

        overlap = np.zeros((len(left), len(right)))
        for left_chunk, right_chunk in zip(
            iter_chunks(left, left_mask), iter_chunks(right, right_mask), strict=True
        ):
            overlap += left_chunk @ right_chunk.T
        return overlap[rows, columns]
