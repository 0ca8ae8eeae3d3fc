"""Usage reports for the question assistant and the dashboards, based on the platform's audit log.

The log may contain duplicate events. Reports that count events select only the required columns before
deduplicating, to avoid shuffling question text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lower,
    trim,
    trunc,
    try_divide,
)

from boardfoot.functions.dates import utc_date
from boardfoot.functions.text import parse_json_fields
from boardfoot.operators.joins import star_join
from boardfoot.operators.key_ranges import KeyExtent
from boardfoot.operators.preceding import with_latest_event
from boardfoot.session import pin
from boardfoot.star import Source, open_star

SERVICES = ("assistant", "dashboards")


def _read_audit_events(
    spark: SparkSession, source: Source, services: Sequence[str]
) -> DataFrame:
    return (
        open_star(spark, source)
        .raw("audit_log")
        .where(col("service_name").isin(*services))
    )


def _user_email() -> Column:
    return lower(trim("user_identity.email")).alias("user_email")


def _read_questions_and_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the assistant's question and rating events with their space IDs, excluding the question text."""
    events_df = _read_audit_events(spark, source, ["assistant"]).where(
        col("action_name").isin("ask_question", "rate_answer")
    )
    is_rating = col("action_name") == "rate_answer"
    return events_df.withColumn(
        "params", parse_json_fields("request_params", "space_id", "rating")
    ).select(
        "event_id",
        "event_time",
        _user_email(),
        "params.space_id",
        is_rating.alias("is_rating"),
        (is_rating & col("params.rating").eqNullSafe("down")).alias("is_thumbs_down"),
    )


def audit_recent_activity(
    spark: SparkSession,
    source: Source,
    size: int = 100,
    services: Sequence[str] = SERVICES,
) -> DataFrame:
    """Return the most recent raw events, newest first. Duplicates are not removed."""
    return (
        _read_audit_events(spark, source, services)
        .orderBy(desc("event_time"), desc("event_id"))
        .limit(size)
    )


def audit_usage_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Count questions, space changes and dashboard events per user email (case-insensitive)."""
    category_conditions = {
        "questions": "service_name = 'assistant' AND action_name = 'ask_question'",
        "space_changes": "service_name = 'assistant' AND action_name IN ('create_space', 'update_space')",
        "dashboard_events": "service_name = 'dashboards'",
    }
    flags = [
        expr(condition).alias(category)
        for category, condition in category_conditions.items()
    ]
    events_df = (
        _read_audit_events(spark, source, SERVICES)
        .select("event_id", "event_time", _user_email(), *flags)
        .distinct()
    )
    return events_df.groupBy("user_email").agg(
        count("*").alias("events"),
        *(count_if(category).alias(category) for category in category_conditions),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def audit_weekly_feedback(spark: SparkSession, source: Source) -> DataFrame:
    """Count questions, ratings and thumbs-down per assistant space and UTC week, for the weekly triage.

    Events with truncated parameters or no space ID are grouped under a null ``space_id``.
    """
    events_df = _read_questions_and_ratings(spark, source).drop("user_email").distinct()
    week_start = trunc(expr(utc_date("event_time")), "week").alias("week_start")
    weekly_df = events_df.groupBy(week_start, "space_id").agg(
        count_if(~col("is_rating")).alias("questions"),
        count_if("is_rating").alias("ratings"),
        count_if("is_thumbs_down").alias("thumbs_down"),
    )
    return weekly_df.withColumn(
        "thumbs_down_share", try_divide("thumbs_down", "ratings")
    )


def audit_thumbs_down_questions(spark: SparkSession, source: Source) -> DataFrame:
    """List each thumbs-down rating with the question it most likely refers to, so that curators can fix the answer.

    Ratings carry no question ID, so an as-of join matches each to the same user's latest preceding question in the
    same space; ``event_id`` breaks timestamp ties. The question is null if there is no match, or if the user or space
    is unknown. The join resolves event IDs first, and text is then fetched only for the matched questions.
    """
    join_keys = ["space_id", "user_email"]
    events_df = pin(_read_questions_and_ratings(spark, source), "assistant-events")
    questions_df = (
        events_df.where(~col("is_rating"))
        .select("event_id", "event_time", *join_keys)
        .dropna()
    )
    thumbs_down_df = (
        events_df.where("is_thumbs_down").select(*questions_df.columns).distinct()
    )
    joined_df = with_latest_event(
        thumbs_down_df,
        questions_df,
        join_keys,
        "event_time",
        "ask",
        then_by=["event_id"],
    )
    columns = (
        "event_time AS rated_at",
        *join_keys,
        "ask.event_time AS asked_at",
        "ask.event_id AS ask_id",
    )
    rated_questions_df = pin(
        joined_df.selectExpr("event_id", *columns), "rated-questions"
    )

    question_id_extent = KeyExtent.of(
        rated_questions_df.select("ask_id").dropna(), "ask_id"
    )
    requests_df = _read_audit_events(spark, source, ["assistant"]).selectExpr(
        "event_id AS ask_id", "request_params"
    )
    matched_requests_df = question_id_extent.matched(
        question_id_extent.narrow(requests_df), "left_semi"
    )
    question_texts_df = matched_requests_df.select(
        "ask_id",
        parse_json_fields("request_params", "question")["question"].alias("question"),
    )
    return star_join(
        rated_questions_df,
        {"ask_id": pin(question_texts_df.distinct(), "question-texts")},
    ).drop("ask_id")
