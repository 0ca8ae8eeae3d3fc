"""Vectorised splitting of a chunk of texts into characters, words or pre-tokens."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from boardfoot.llm.arrays import bounds_from_sizes

OTHER, LETTER, NUMBER, SPACE = range(4)

# Code points with the Unicode White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# The byte-level BPE pre-tokenization regex that ``split_pretokens`` implements, and its contraction suffixes.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Maximum number of strings converted to Python objects at a time for hashing.
_HASH_BATCH_SIZE = 2**15

_UNICODE_PLANE_SIZE = 2**16


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
        )

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.index, minlength=len(self.distinct))


class Characters:
    """Concatenated code points of a batch of texts: text ``i`` is ``points[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
        self._utf8 = pc.binary_join(text_list, b"")[0].as_py()
        self.points = np.frombuffer(self._utf8.decode().encode("utf-32-le"), np.uint32)
        self.bounds = bounds_from_sizes(pc.utf8_length(texts).to_numpy())

    def changes(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of text boundaries and character class changes, including the end position."""
        mask = self.text_edges()
        mask[1:-1] |= classes[1:] != classes[:-1]
        return mask

    def text_edges(self) -> np.ndarray:
        """Return a mask of text boundaries, including the end position."""
        mask = np.zeros(len(self.points) + 1, bool)
        mask[self.bounds] = True
        return mask

    def between(self, positions: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive ``positions``, which must be in ascending order."""
        is_lead_byte = np.append(
            np.frombuffer(self._utf8, np.uint8) & 0xC0 != 0x80, True
        )
        offsets = np.flatnonzero(is_lead_byte)[positions].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(positions) - 1, pa.py_buffer(offsets), pa.py_buffer(self._utf8)
        )


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane_start in range(0, len(classes), _UNICODE_PLANE_SIZE):
        plane = np.arange(
            plane_start, plane_start + _UNICODE_PLANE_SIZE, dtype=np.uint32
        )
        points = plane[(plane < 0xD800) | (plane > 0xDFFF)]
        chars = Characters(pa.array([points.tobytes().decode("utf-32-le")])).between(
            np.arange(len(points) + 1)
        )
        classes[points[pc.utf8_is_alpha(chars).to_numpy(zero_copy_only=False)]] = LETTER
        classes[points[pc.utf8_is_numeric(chars).to_numpy(zero_copy_only=False)]] = (
            NUMBER
        )
    classes[WHITE_SPACE] = SPACE
    return classes


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    nonempty = pc.binary_length(flat).to_numpy() > 0
    return Words.of(
        flat.filter(nonempty),
        bounds_from_sizes(nonempty)[
            bounds_from_sizes(parts.value_lengths().to_numpy())
        ],
    )


def split_pretokens(texts: pa.Array) -> Words:
    """Split each text into the matches of ``PRETOKEN_PATTERN``, which cover it completely."""
    characters = Characters(texts)
    points = characters.points
    is_boundary = characters.text_edges()
    classes = character_classes().take(points)
    is_start = characters.changes(classes)

    # Split off the last character of a whitespace run if more text follows; a plain space joins the next pre-token.
    last_spaces = np.flatnonzero((classes == SPACE) & is_start[1:] & ~is_boundary[1:])
    is_start[last_spaces] = True
    is_start[last_spaces[points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    split_positions = np.flatnonzero(is_start)
    return Words.of(
        characters.between(split_positions),
        np.searchsorted(split_positions, characters.bounds),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    binary = strings.cast(pa.binary())
    batches = (
        binary.slice(start, _HASH_BATCH_SIZE)
        for start in range(0, len(binary), _HASH_BATCH_SIZE)
    )
    encoded = chain.from_iterable(
        batch.to_numpy(zero_copy_only=False) for batch in batches
    )
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))
