"""Self-join of a corpus on the Jaccard similarity of word n-grams, using a MinHash LSH forest.

1. Exact duplicates are removed. Each distinct text gets a label in every tree of the forest.
2. Texts that share no subtree with another text are pruned, so only their labels are shuffled. The rest are grouped
   into tiles of bounded size; see ``jaccard_tiles``.
3. Each task searches a tile's sorted tries, shortening each text's prefixes until the target recall is reached, and
   verifies every candidate exactly; see ``lsh_forest``.
4. Each tile emits link counts and a spanning forest instead of all pairs. The connected components of these edges are
   the near-duplicate classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnull,
    least,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from boardfoot.llm.arrays import matrix_to_list_array
from boardfoot.llm.checkpoints import checkpoint_to_storage, join_group_aggregates
from boardfoot.llm.columns import unique_column_name, sanitize_text
from boardfoot.llm.components import connected_components
from boardfoot.llm.jaccard_tiles import Neighbourhoods
from boardfoot.llm.lsh_forest import LshForest, Shingles
from boardfoot.llm.tasks import Columns, with_text_results
from boardfoot.operators.sizes import broadcast_if_small


@dataclass(frozen=True)
class JaccardJoin:
    """The result of a Jaccard self-join, available as near-duplicate classes, similar pairs or deduplicated rows."""

    neighbourhoods: Neighbourhoods
    _docs: DataFrame
    _row_key: Column
    _members: DataFrame
    _texts: DataFrame

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

        A class is a connected component of the similarity graph, identified by its smallest id. ``n_links`` counts the
        other rows that meet the similarity threshold, including exact duplicates.
        """
        edges = checkpoint_to_storage(
            self.neighbourhoods.counted_links(), "jaccard-links"
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        texts = self._classified(edges.select("node", "root")).join(
            link_counts, "node", "left"
        )
        n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
        return self._members.join(texts, "digest").select("doc_id", "class_id", n_links)

    def pairs(self) -> DataFrame:
        """Return similar pairs of distinct texts: ``left_id``, ``right_id`` (each text's min id) and ``similarity``."""
        similar_pairs = self.neighbourhoods.pairs()
        id_columns = ("left_id", "right_id")
        return similar_pairs.withColumns(
            {"left_id": least(*id_columns), "right_id": greatest(*id_columns)}
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate the input, keeping exactly one row per class: the one with the smallest id."""
        join_key = unique_column_name(self._docs, "_row")
        keyed_docs = self._docs.withColumn(join_key, self._row_key)
        representatives = (
            self._classified(self.neighbourhoods.connections())
            .where("is_first")
            .select("row", "is_first")
        )
        key_counts = (
            self._members.groupBy("row")
            .count()
            .join(representatives, "row", "left")
            .withColumnRenamed("row", join_key)
        )
        duplicate_keys = checkpoint_to_storage(
            key_counts.where("is_first IS NULL OR count > 1").drop("count"),
            "jaccard-duplicates",
        )
        unique_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys.select(join_key)), join_key, "left_anti"
        )
        repeated_representatives = keyed_docs.join(
            broadcast_if_small(duplicate_keys.where("is_first").select(join_key)),
            join_key,
            "left_semi",
        )
        return unique_docs.union(
            repeated_representatives.dropDuplicates([join_key])
        ).drop(join_key)

    def _classified(self, edges: DataFrame) -> DataFrame:
        """Assign a ``class_id`` to each distinct text and flag each class's representative with ``is_first``."""
        with_roots = self._texts.join(connected_components(edges), "node", "left")
        texts = with_roots.selectExpr(
            "node", "digest", "row", "copies", "doc_id", "coalesce(root, node) AS root"
        )
        classes = texts.groupBy("root").agg(
            _min_by_id("doc_id", "node").alias("first"), count("*").alias("texts")
        )
        representative = coalesce("first", struct("doc_id", "node"))
        class_columns = representative["doc_id"].alias("class_id"), (
            representative["node"] == col("node")
        ).alias("is_first")
        with_classes = join_group_aggregates(texts, "root", classes.where("texts > 1"))
        return with_classes.select("node", "digest", "row", "copies", *class_columns)


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = 256,
    block_bytes: int = 2**20,
) -> JaccardJoin:
    """Match rows whose full-text word shingle sets meet the forest's Jaccard similarity threshold.

    There are no false positives, barring 64-bit shingle hash collisions, and each match is found with probability at
    least the target recall. Words are split on ASCII whitespace and compared exactly. A text shorter than a shingle is
    a single shingle, so null, empty and blank texts all match each other. Repeated rows count as exact duplicates, null
    ids sort last, other columns are ignored, and empty input produces no classes. Each block holds about
    ``block_texts`` texts or ``block_bytes`` bytes.
    """
    text = sanitize_text(text_column)
    digest = _digest(text)
    row_key = _digest(concat(digest, to_json(array(id_column)).cast("binary")))
    keyed_docs = docs.select(
        row_key.alias("row"),
        col(id_column).alias("doc_id"),
        digest.alias("digest"),
        text.alias("text"),
    )

    def compute_labels(texts: pa.Array) -> Columns:
        return [
            matrix_to_list_array(
                forest.labels(Shingles.of(texts, forest.shingle_words))
            )
        ]

    block_fraction = greatest(octet_length("text") / block_bytes, lit(1 / block_texts))
    labelled_docs = with_text_results(
        keyed_docs.withColumn("share", block_fraction),
        "text",
        compute_labels,
        "labels array<long>",
    )
    members = checkpoint_to_storage(labelled_docs.drop("text"), "jaccard-members")
    distinct_texts = members.groupBy("digest").agg(
        count("*").alias("copies"),
        _min_by_id("doc_id", "row", "share", "labels").alias("first"),
    )
    nodes = distinct_texts.select(
        monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
    )
    texts = checkpoint_to_storage(nodes, "jaccard-texts")
    return JaccardJoin(
        Neighbourhoods.of(texts, keyed_docs, forest), docs, row_key, members, texts
    )


def _digest(value: Column) -> Column:
    return unhex(left(sha2(value, 256), lit(32)))


def _min_by_id(id_column: str, *other_columns: str) -> Column:
    """Aggregate to a struct of the given columns from the row with the smallest id, with nulls last."""
    return F.min(
        struct(isnull(id_column).alias("no_id"), id_column, *other_columns)
    ).dropFields("no_id")
