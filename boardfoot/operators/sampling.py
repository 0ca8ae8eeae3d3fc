"""Deterministic sampling."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

_HASH_RESOLUTION = 2**32


def sample_file_rows(df: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``rate``. The scan may be filtered or projected.

    Rows are selected by hashing their index within the file and the file's path relative to the common root
    directory. Duplicate rows are therefore sampled independently and, unlike with ``DataFrame.sample``, the same
    files produce the same sample regardless of storage location or cluster size.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the sampling rate must be above 0 and at most 1, not {rate}")
    root = posixpath.commonpath(
        [posixpath.dirname(file) for file in df.inputFiles()] or [""]
    )
    relative_path = f"substring(replace(replace(_metadata.file_path, ':///', ':/'), '://', ':/'), {len(root) + 1})"
    row_hash = f"xxhash64({int(seed)}L, {relative_path}, _metadata.row_index)"
    return df.where(
        f"pmod({row_hash}, {_HASH_RESOLUTION}) < {round(rate * _HASH_RESOLUTION)}"
    )
