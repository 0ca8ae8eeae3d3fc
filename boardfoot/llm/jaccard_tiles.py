"""Group texts that share an LSH forest subtree into bounded-size tasks for Jaccard comparison.

Each candidate text is assigned an anchor, the most representative text in its neighbourhood, and texts with the same
anchor are partitioned into blocks. Two blocks that co-occur in any subtree form a tile, the unit of work for one task.
Each pair of texts belongs to one tile.

When an anchor has multiple blocks, as in a large cluster of near-duplicates, its texts are first compared with the
anchor only. Those that are similar enough form its core, within which pairwise comparisons can be skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    mode,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from boardfoot.llm.arrays import list_array_to_matrix
from boardfoot.llm.checkpoints import checkpoint_to_storage, join_group_aggregates
from boardfoot.llm.lsh_forest import DEPTH, DIGIT_BITS, LshForest
from boardfoot.llm.tasks import Columns, map_groups
from boardfoot.operators.joins import star_join
from boardfoot.operators.sizes import broadcast_if_small

_ANCHOR_HOPS = 3


@dataclass(frozen=True)
class Neighbourhoods:
    """LSH candidates: ``shared`` holds each node's shared subtrees, and ``texts`` holds its text and anchor."""

    forest: LshForest
    shared: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, rows: DataFrame, forest: LshForest) -> Neighbourhoods:
        """Build from labelled ``nodes`` and the text of each ``row``, dropping nodes that share no subtree."""
        suffix_bits = (DEPTH - forest.shortest_prefix) * DIGIT_BITS
        leaves = nodes.select("node", explode("labels").alias("label"))
        leaves = leaves.select(
            "node", shiftright("label", suffix_bits).alias("subtree")
        )
        subtree_sizes = leaves.groupBy("subtree").count().where("count > 1")
        shared = checkpoint_to_storage(
            join_group_aggregates(leaves, "subtree", subtree_sizes).where("count > 1"),
            "subtrees",
        )

        # Rank larger subtrees first so that their members end up with few distinct anchors.
        neighbour_counts = shared.groupBy("node").agg(
            F.sum("count").alias("neighbours")
        )
        rank_key = struct(
            floor(log(4.0, "count")).alias("magnitude"), "neighbours", "node"
        )
        leaders = (
            shared.join(neighbour_counts, "node")
            .groupBy("subtree")
            .agg(F.max(rank_key).alias("leader"))
        )
        with_leaders = join_group_aggregates(shared, "subtree", leaders)
        anchors = _propagate_anchors(
            checkpoint_to_storage(
                with_leaders.groupBy("node").agg(
                    F.max("leader")["node"].alias("anchor")
                ),
                "jaccard-leaders",
            )
        )
        anchored = checkpoint_to_storage(anchors.join(nodes, "node"), "jaccard-anchors")

        candidate_texts = rows.select("row", "text").join(
            broadcast_if_small(anchored.select("row")), "row", "left_semi"
        )
        return cls(
            forest,
            shared,
            checkpoint_to_storage(
                candidate_texts.dropDuplicates(["row"]).join(anchored, "row"),
                "jaccard-candidates",
            ),
        )

    def counted_links(self) -> DataFrame:
        """Return ``node``, a connected ``root``, and partial ``links`` counts that sum to the node's linked row count.

        Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of their anchor
        are all linked to each other.
        """
        cores = self.cores((1 + self.forest.threshold) / 2)
        core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("rows"))
        intra_core_links = join_group_aggregates(cores, "core", core_sizes).select(
            "node", "core", col("rows") - col("copies")
        )
        return self._search(
            cores, _summarise_tile, "node long, root long, links long"
        ).union(intra_core_links)

    def connections(self) -> DataFrame:
        """Return ``node`` to ``root`` edges with the same connected components as the full link graph.

        Only connectivity matters here, so a link to the anchor is enough for core membership.
        """
        cores = self.cores(self.forest.threshold)
        tile_edges = self._search(
            cores, _summarise_tile, "node long, root long, links long"
        )
        return tile_edges.select("node", "root").union(cores.select("node", "core"))

    def pairs(self) -> DataFrame:
        """Return every linked pair as ``left_id``, ``right_id`` and ``similarity``."""
        id_type = self.texts.schema["doc_id"].dataType.simpleString()
        empty_cores = self.texts.select("node", col("anchor").alias("core")).limit(0)
        return self._search(
            empty_cores,
            _find_tile_pairs,
            f"left_id {id_type}, right_id {id_type}, similarity double",
        )

    def cores(self, least_similarity: float) -> DataFrame:
        """Return ``node``, ``copies`` and ``core`` for texts with at least ``least_similarity`` to their anchor.

        ``core`` is the anchor's node id. Only anchors with multiple blocks are considered.
        """
        multi_block_nodes = _assign_blocks(
            self.texts.select("node", col("anchor").alias("group"), "share")
        ).where("blocks > 1")
        anchors = multi_block_nodes.select(
            "block", col("group").alias("node"), lit(False).alias("is_member")
        ).distinct()
        nodes_to_compare = anchors.union(
            multi_block_nodes.select("block", "node", lit(True))
        )
        texts = nodes_to_compare.join(
            self.texts.select("node", "copies", "text"), "node"
        )
        find_core_nodes = partial(
            _find_nodes_near_anchor, self.forest, least_similarity
        )
        return checkpoint_to_storage(
            map_groups(
                texts, ["block"], find_core_nodes, "node long, copies long, core long"
            ),
            "jaccard-cores",
        )

    def tiles(self, cores: DataFrame) -> DataFrame:
        """Return each ``node`` and its ``block`` once per tile it belongs to, keyed by ``left`` and ``right`` block."""
        with_cores = self.texts.select("node", "anchor", "share").join(
            cores.select("node", "core"), "node", "left"
        )
        blocks = checkpoint_to_storage(
            _assign_blocks(with_cores.withColumn("group", xxhash64("anchor", "core"))),
            "jaccard-blocks",
        )
        members = self.shared.join(blocks, "node")
        subtree_blocks = checkpoint_to_storage(
            members.select("subtree", "block", "core").distinct(), "subtree-blocks"
        )

        # Join from the blocks outside each subtree's largest core to avoid generating pairs within that core.
        largest_cores = subtree_blocks.groupBy("subtree").agg(
            mode("core", deterministic=True).alias("largest")
        )
        outside_blocks = subtree_blocks.join(largest_cores, "subtree").where(
            "core IS NULL OR core != largest"
        )
        block_pairs = outside_blocks.join(
            subtree_blocks.toDF("subtree", "partner", "partner_core"), "subtree"
        )
        tile_keys = least("block", "partner").alias("left"), greatest(
            "block", "partner"
        ).alias("right")
        tiles = (
            block_pairs.where("(core = partner_core) IS NOT TRUE")
            .select(*tile_keys)
            .distinct()
        )
        tile_blocks = tiles.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        return tile_blocks.join(blocks.select("block", "node"), "block")

    def _search(
        self,
        cores: DataFrame,
        process_tile: Callable[[LshForest, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        members = self.tiles(cores).join(
            self.texts.select("node", "doc_id", "copies", "labels", "text"), "node"
        )
        return map_groups(
            members, ["left", "right"], partial(process_tile, self.forest), schema
        )


def _propagate_anchors(anchors: DataFrame) -> DataFrame:
    """Replace each anchor with its own anchor, ``_ANCHOR_HOPS`` times.

    Otherwise the periphery of a large cluster would form many tiny blocks, each paired with all the large ones.
    """
    propagated = anchors
    next_hops = anchors.toDF("anchor", "onward")
    for _ in range(_ANCHOR_HOPS):
        propagated = star_join(propagated, {"anchor": next_hops}).selectExpr(
            "node", "onward AS anchor"
        )
    return propagated


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Hash-partition each ``group`` into ``ceil(sum(share))`` blocks, adding the ``blocks`` count and ``block`` id."""
    block_counts = nodes.groupBy("group").agg(
        expr("bigint(ceil(sum(CAST(share AS DECIMAL(18, 9))))) AS blocks")
    )
    block = xxhash64("group", pmod(xxhash64("node"), col("blocks")))
    return (
        join_group_aggregates(nodes, "group", block_counts.where("blocks > 1"))
        .fillna(1, "blocks")
        .withColumn("block", block)
    )


def _find_nodes_near_anchor(
    forest: LshForest, least_similarity: float, block: pa.Table
) -> Columns:
    (rows,) = block.sort_by("is_member").combine_chunks().to_batches()
    core_rows = rows[1:].filter(
        forest.similarities_to_first(rows["text"]) >= least_similarity
    )
    return (
        core_rows["node"],
        core_rows["copies"],
        pa.repeat(rows["node"][0], len(core_rows)),
    )


def _find_tile_links(
    forest: LshForest, tile: pa.Table
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    (rows,) = tile.sort_by("block").combine_chunks().to_batches()
    right_start = np.searchsorted(rows["block"].to_numpy(), rows["right"][0].as_py())
    return rows, *forest.links(
        rows["text"], list_array_to_matrix(rows["labels"], forest.trees), right_start
    )


def _find_tile_pairs(forest: LshForest, tile: pa.Table) -> Columns:
    rows, left_idx, right_idx, similarity = _find_tile_links(forest, tile)
    return rows["doc_id"].take(left_idx), rows["doc_id"].take(right_idx), similarity


def _summarise_tile(forest: LshForest, tile: pa.Table) -> Columns:
    """Return each linked node, the smallest node in its tile-local connected component, and its linked row count."""
    rows, left_idx, right_idx, _ = _find_tile_links(forest, tile)
    src = np.concatenate([left_idx, right_idx])
    dst = np.concatenate([right_idx, left_idx])
    link_counts = np.bincount(src, rows["copies"].to_numpy()[dst], len(rows)).astype(
        np.int64
    )
    nodes = rows["node"].to_numpy()
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return nodes[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]
