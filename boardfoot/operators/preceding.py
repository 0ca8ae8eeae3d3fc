"""As-of join that matches each row to its latest preceding event, for keys with any number of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, floor, lit, struct, unix_seconds

from boardfoot.operators.joins import union_by_name

SLICE_SECONDS = 3600


def with_latest_event(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    slice_seconds: int = SLICE_SECONDS,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add the struct ``output_col`` with the key's latest event at or before each row's time, or null if none exists.

    ``then_by`` lists columns in both DataFrames that order records with equal timestamps. The struct holds the
    event's timestamp and other non-key columns; remaining ties go to the greatest values. To avoid a row-by-event
    join and keep a key's full history out of any single task, the timeline is partitioned into time slices. Each
    slice is seeded with the latest event from earlier slices and sorted independently.
    """
    payload_cols = [
        column
        for column in events_df.columns
        if column not in (*keys, time_col, *then_by)
    ]
    event_structs_df = events_df.select(
        *keys,
        time_col,
        *then_by,
        struct(time_col, *then_by, *payload_cols).alias(output_col),
    )
    timeline_df = union_by_name([df.withColumn("_is_row", lit(True)), event_structs_df])
    sliced_df = timeline_df.withColumn(
        "_slice", floor(unix_seconds(time_col) / slice_seconds)
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_slice_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.max(output_col).alias(output_col)
    )
    seed_events_df = latest_per_slice_df.withColumn(
        output_col, F.max(output_col).over(prior_slices_window)
    )

    # Seed events have a null timestamp after the union, so they sort first within their slices.
    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_first(time_col), *then_by
    )
    matched_df = union_by_name([sliced_df, seed_events_df]).withColumn(
        output_col, F.max(output_col).over(running_window)
    )
    return matched_df.where("_is_row").select(*df.columns, output_col)
