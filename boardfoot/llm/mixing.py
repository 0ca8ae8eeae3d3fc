"""Mix sources by target weight and distribute the result across shuffled shards, using only DataFrame functions.

1. Each source gets a target word count. Its documents are put in a seeded random order, repeated for as many epochs
   as needed, truncated at the target and split into equal-length blocks.
2. A binary tree recursively splits the shard range in half. At each node, one multivariate hypergeometric draw divides
   the sources' block quotas between the halves, so quotas stay exact and every shard is an unbiased sample of the mix.
3. Each shard draws its quota from a permutation of the source's blocks, and shuffles its documents locally.

All randomness comes from hashes of the seed and the data, so reruns and task retries are deterministic. Only the plan,
which has one entry per source, is ever collected into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from boardfoot.llm.checkpoints import checkpoint_to_storage
from boardfoot.llm.columns import unique_column_name, sanitize_text
from boardfoot.operators.sizes import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's cumulative word count is computed in 2**12 hash buckets, to keep tasks small even for the largest source.
_STRETCH_BITS = 12

# Number of candidate start offsets in a source's circular document order. The one that best meets the target is used.
_ENTRY_POINTS = 32

# A prime larger than any block count, so multiplying by it modulo the count permutes the blocks.
_PRIME = 2**61 - 1

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for a mix. It holds no text; ``shuffled_rows`` joins it back to the input.

    ``sources`` has each ``source`` with its ``source_size``, ``target`` and quota of ``blocks``. ``documents`` has each
    document's ``key``, ``doc_id``, ``source``, ``size`` and number of identical ``rows``. ``placements`` has the
    ``key``, ``epoch``, ``block`` and ``shard`` of each sampled occurrence of a document.
    """

    sources: DataFrame
    documents: DataFrame
    placements: DataFrame
    _docs: DataFrame
    _key: Column

    def shuffled_rows(self) -> DataFrame:
        """Return each input row once per sampled occurrence, partitioned by ``shard`` and shuffled within each shard.

        An existing ``shard`` column is replaced. Write the result with ``partitionBy("shard")``.
        """
        key_column = unique_column_name(self._docs, "_key")
        sort_column = unique_column_name(self._docs, "_order")
        assignments = self.placements.select(
            col("key").alias(key_column),
            "shard",
            xxhash64("key", "epoch").alias(sort_column),
        )
        sharded = (
            self._docs.withColumn(key_column, self._key)
            .drop("shard")
            .join(assignments, key_column)
            .drop(key_column)
        )
        return (
            sharded.repartition("shard")
            .sortWithinPartitions("shard", sort_column)
            .drop(sort_column)
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Callable[[Column], Column],
    total_words: int | None = None,
    max_repeats: int = 3,
    block_words: int = 4096,
    shard_words: int = 2**20,
    min_shards: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan a mix of ``total_words`` (default: the input word count), allocated across sources by weight.

    ``weights`` is a mapping from source to weight, or a function from the source column to a weight column. Sources
    without a positive weight are excluded. Each target is capped at ``max_repeats`` times the source's size, and the
    excess is redistributed to the other sources. Each source is within half a document of its target, and its
    documents' sample counts differ by at most one.

    Null is a valid source or id. Null or empty text has size 0. Rows with the same id, source and text are all counted,
    and are included or excluded together. Other columns are ignored, and empty input produces an empty mix.
    """
    text = sanitize_text(text_column)
    source = col(source_column)
    key_fields = struct(
        lit(seed).alias("seed"), col(id_column).alias("id"), source, xxhash64(text)
    )
    key = unhex(md5(to_json(key_fields)))
    word_count = regexp_count(text, lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        key.alias("key"),
        col(id_column).alias("doc_id"),
        source.alias("source"),
        word_count.alias("size"),
    )
    documents = checkpoint_to_storage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")),
        "mix-documents",
    )

    sources = _compute_source_targets(
        documents, _source_weight(weights), total_words, max_repeats
    )
    sources = checkpoint_to_storage(
        sources.withColumn("blocks", ceil(col("target") / block_words)), "mix-sources"
    )
    mixed_words = sources.agg(F.sum("target")).first()[0] or 0
    num_shards = max(min_shards, math.ceil(round(mixed_words) / shard_words))

    block_shards = _draw_blocks(split_quotas(sources, num_shards, seed), seed)
    placements = _assign_blocks(documents, sources, block_words).join(
        block_shards, ["source_key", "block"]
    )
    return MixPlan(
        sources,
        documents,
        placements.select("key", "epoch", "block", "shard"),
        docs,
        key,
    )


def split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Divide each ``source``'s ``blocks`` among shards whose sizes differ by at most one block.

    Returns the ``quota`` for each ``shard`` and source, and the start index (``first``) of its range in the source's
    block permutation.
    """
    root_quota = struct(
        "source",
        "blocks",
        lit(0).cast("long").alias("first"),
        col("blocks").alias("quota"),
    )
    root = sources.where("blocks > 0").agg(
        sort_array(collect_list(root_quota)).alias("quotas")
    )
    nodes = root.select(lit(0).alias("shard"), lit(num_shards).alias("width"), "quotas")
    left_quotas = _draw_left_quotas(seed)
    children = _build_child_nodes()
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("drawn", left_quotas)
            .select(inline(children))
            .where(size("quotas") > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", inline("quotas"))


def hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` are selected in ``draws`` draws without replacement.

    Iterates over the outcomes within ten standard deviations of the mean, derives each probability from the previous
    one, and selects an outcome by weighted reservoir sampling.
    """
    mean = draws * (successes / population)
    margin = (
        10 * sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 10
    )
    lower_bound = greatest(
        floor(mean - margin), draws - (population - successes), lit(0)
    )
    upper_bound = least(ceil(mean + margin), draws, successes)

    def make_state(weight: Column, total_weight: Column, sample: Column) -> Column:
        return struct(
            weight.alias("weight"), total_weight.alias("seen"), sample.alias("kept")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        total_weight = acc["seen"] + acc["weight"]
        uniform = shiftrightunsigned(xxhash64(seed, outcome), 11) / 2**53
        sample = when(uniform * total_weight < acc["weight"], outcome).otherwise(
            acc["kept"]
        )
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return make_state(acc["weight"] * pmf_ratio, total_weight, sample)

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lit(1.0), lit(0.0), lower_bound),
        update_state,
    )["kept"]


def _draw_left_quotas(seed: int) -> Column:
    """Sample the left child's quotas as a multivariate hypergeometric draw, with one conditional draw per source."""

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            population.alias("total"),
            remaining_draws.alias("wanted"),
            counts.alias("drawn"),
        )

    def update_state(acc: Column, source: Column) -> Column:
        remaining_draws = acc["wanted"] - coalesce(
            try_element_at(acc["drawn"], lit(-1)), lit(0)
        )
        draw_seed = xxhash64(lit(seed), "shard", "width", size(acc["drawn"]))
        count = hypergeometric(
            source["quota"], acc["total"], remaining_draws, draw_seed
        )
        return make_state(
            acc["total"] - source["quota"],
            remaining_draws,
            concat(acc["drawn"], array(count)),
        )

    total_quota_sql = "aggregate(quotas.quota, 0L, (sum, quota) -> sum + quota)"
    initial_state = make_state(
        expr(total_quota_sql),
        expr(f"{total_quota_sql} * (width div 2) div width"),
        array().cast("array<long>"),
    )
    return aggregate("quotas", initial_state, update_state)["drawn"]


def _build_child_nodes() -> Column:
    def make_child(
        shard: Column, width: Column, quota_fn: Callable[[Column, Column], Column]
    ) -> Column:
        quotas = F.filter(
            zip_with("quotas", "drawn", quota_fn), lambda source: source["quota"] > 0
        )
        return struct(
            shard.alias("shard"), width.alias("width"), quotas.alias("quotas")
        )

    def with_left_quota(source: Column, left_count: Column) -> Column:
        return source.withField("quota", left_count)

    def with_right_quota(source: Column, left_count: Column) -> Column:
        return source.withField("quota", source["quota"] - left_count).withField(
            "first", source["first"] + left_count
        )

    left_width = shiftright("width", 1)
    return array(
        make_child(col("shard"), left_width, with_left_quota),
        make_child(
            col("shard") + left_width, col("width") - left_width, with_right_quota
        ),
    )


def _draw_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign blocks to shards through a permutation. Shard index ranges are disjoint, so no block is assigned twice."""
    positions = quotas.withColumn(
        "place", explode(sequence("first", col("first") + col("quota") - 1))
    )
    block = pmod(
        col("place").cast("decimal(18)") * _PRIME + xxhash64(lit(seed), "source"),
        col("blocks"),
    )
    return positions.select(_source_key(), block.cast("long").alias("block"), "shard")


def _assign_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Assign a ``block`` to each document in every ``epoch`` in which its midpoint falls before the target."""
    bucket = shiftrightunsigned(xxhash64("key"), 64 - _STRETCH_BITS).alias("stretch")
    bucketed = documents.select(
        "key", _source_key(), bucket, (col("size") * col("rows")).alias("words")
    )

    def sum_preceding_words(*partition_by: str, order_by: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("words").over(running_window) - col("words")

    bucket_sizes = bucketed.groupBy("source_key", "stretch").agg(
        F.sum("words").alias("words")
    )
    bucket_offsets = bucket_sizes.select(
        "source_key",
        "stretch",
        sum_preceding_words("source_key", order_by="stretch").alias("start"),
    )
    bucket_offsets = bucket_offsets.join(
        sources.where("blocks > 0").select(_source_key(), "source_size", "target"),
        "source_key",
    )
    midpoint = (
        col("start")
        + sum_preceding_words("source_key", "stretch", order_by="key")
        + shiftright("words", 1)
    )
    doc_positions = checkpoint_to_storage(
        bucketed.join(bucket_offsets, ["source_key", "stretch"]).withColumn(
            "middle", midpoint
        ),
        "mix-lines",
    )

    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    position = expr("epoch * source_size + pmod(middle - entry, source_size)")
    with_entry_points = doc_positions.join(
        broadcast_if_small(_select_entry_points(doc_positions)), "source_key"
    )
    sampled = with_entry_points.withColumn("epoch", explode(epochs)).where(
        position < col("target")
    )
    return sampled.select(
        "key", "source_key", "epoch", floor(position / block_words).alias("block")
    )


def _select_entry_points(doc_positions: DataFrame) -> DataFrame:
    """Select each source's start offset (``entry``) to minimize the word count error of its final, partial epoch."""
    offsets = expr(
        f"transform(sequence(0, {_ENTRY_POINTS - 1}), point -> source_size * point div {_ENTRY_POINTS})"
    )
    last_epoch_words_sql = (
        "sum(if(pmod(middle - entry, source_size) < target % source_size, words, 0))"
    )
    by_offset = doc_positions.withColumn(
        "entry", explode(array_distinct(offsets))
    ).groupBy("source_key", "entry")
    errors = by_offset.agg(
        expr(f"abs({last_epoch_words_sql} - max(target % source_size)) AS miss")
    )
    return checkpoint_to_storage(
        errors.groupBy("source_key").agg(
            expr("min(struct(miss, entry)).entry AS entry")
        ),
        "mix-entries",
    )


def _compute_source_targets(
    documents: DataFrame, weight: Column, total_words: int | None, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count, redistributing the excess from capped sources by weight.

    Sources reach their caps in order of cap-to-weight ratio. Assuming too few or too many capped sources underestimates
    the words per unit of weight, so the maximum candidate rate is the correct one.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    cap = (col("source_size") * max_repeats).cast("double")
    weighted = sizes.withColumns(
        {"weight": greatest(weight.cast("double"), lit(0.0)), "cap": cap}
    )

    global_window = Window.partitionBy()
    cap_window = global_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    total = (
        F.sum("source_size").over(global_window)
        if total_words is None
        else lit(total_words)
    )
    capped_words = F.sum("cap").over(cap_window) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + col("weight")
    )
    rates = weighted.withColumn(
        "rate",
        when(col("weight") > 0, try_divide(total - capped_words, uncapped_weight)),
    )
    target = least(
        "cap", col("weight") * coalesce(F.max("rate").over(global_window), lit(0.0))
    )
    return rates.select("source", "source_size", target.alias("target"))


def _source_weight(
    weights: Mapping[str | None, float] | Callable[[Column], Column],
) -> Column:
    source = col("source")
    if callable(weights):
        return weights(source)
    return coalesce(
        *[
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ],
        lit(0.0),
    )


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in an array."""
    return array("source").alias("source_key")
