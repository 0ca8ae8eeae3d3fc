"""Row-level data quality rules, their metrics, and policies for handling violations."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from boardfoot.functions.numbers import ratio_or_zero
from boardfoot.functions.text import extract_identifiers
from boardfoot.sources.catalog import NO_DOCS, TableDocs
from boardfoot.sources.lakehouse import Table

log = logging.getLogger(__name__)

MODES = ("warn", "drop", "quarantine", "fail")


@dataclass(frozen=True)
class ValidationResult:
    """Counts of validated rows, rows that violate any rule, and violations per rule."""

    rows: int
    violations: int
    by_rule: Mapping[str, int]

    def __str__(self) -> str:
        failed_rules = ", ".join(
            f"{rule} ({count})" for rule, count in self.by_rule.items() if count
        )
        return (
            f"{self.violations} of {self.rows} rows break {failed_rules or 'no rule'}"
        )


class ExpectationError(Exception):
    """Raised when a load in ``fail`` mode finds rule violations. Nothing is published."""

    def __init__(self, table: str, result: ValidationResult) -> None:
        super().__init__(f"{table} was not published: {result}")
        self.verdict = result


@dataclass(frozen=True)
class Expectation:
    """A set of named SQL conditions. A row passes only if all are true; null counts as a failure."""

    name: str
    rules: Mapping[str, str]

    @property
    def condition(self) -> str:
        """All rules combined into one SQL condition."""
        return " AND ".join(f"({condition})" for condition in self.rules.values())

    def holds(self) -> Column:
        """Return a non-null boolean column indicating whether a row passes all rules."""
        return expr(f"({self.condition}) IS TRUE")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the valid rows. The rules are pushed down to the Parquet scan."""
        return df.where(self.condition)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, with a comma-separated list of violated rules in ``failed_rules``."""
        failed_rules = [
            when(_violates(condition), rule) for rule, condition in self.rules.items()
        ]
        return df.where(_violates(self.condition)).withColumn(
            "failed_rules", concat_ws(",", *failed_rules)
        )

    def metrics(self, df: DataFrame) -> DataFrame:
        """Compute one row of counts per rule and one for the whole expectation in a single scan.

        ``null_rows`` counts the failed rows that have a null in a column referenced by the rule.
        """
        rule_metrics = []
        for rule, condition in {**self.rules, self.name: self.condition}.items():
            referenced_columns = [
                column
                for column in df.columns
                if column.lower() in extract_identifiers(condition)
            ]
            has_null = expr(
                " OR ".join(f"`{column}` IS NULL" for column in referenced_columns)
                or "false"
            )
            rule_metrics.append(
                struct(
                    lit(rule).alias("rule"),
                    count_if(~_violates(condition)).alias("passed"),
                    count_if(_violates(condition)).alias("failed"),
                    count_if(_violates(condition) & has_null).alias("null_rows"),
                )
            )
        counts = df.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))
        return counts.withColumn(
            "failed_share", ratio_or_zero(col("failed"), expr("passed + failed"))
        )

    def load(
        self,
        df: DataFrame,
        target: Table,
        mode: str = "drop",
        quarantine: Table | None = None,
        docs: TableDocs = NO_DOCS,
    ) -> ValidationResult:
        """Overwrite a table, handle invalid rows according to ``mode``, and store the counts in its metadata.

        ``warn`` keeps invalid rows, ``drop`` discards them, ``quarantine`` moves them to the quarantine table, and
        ``fail`` raises ``ExpectationError`` before anything is written. Except in ``fail`` mode, the counts
        are collected during the write and need no extra scan.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
        if mode == "quarantine":
            if quarantine is None:
                raise ValueError("mode 'quarantine' needs a quarantine table")
            quarantine.replace(
                self.failing(df),
                TableDocs(f"Rows kept out of {target.name}, with the reasons"),
            )

        if mode == "fail":
            result = self._verdict(df.agg(*self._counts()).first().asDict())
            if result.violations:
                raise ExpectationError(target.name, result)
            folders = target.stage(df)
        else:
            observation = Observation()
            observed_df = df.observe(observation, *self._counts())
            folders = target.stage(
                observed_df if mode == "warn" else self.passing(observed_df)
            )
            result = self._verdict(observation.get)

        if result.violations:
            log.log(
                logging.WARNING if mode == "warn" else logging.INFO,
                "%s: %s",
                target.name,
                result,
            )
        notes = {"passed": result.rows - result.violations, "failed": result.violations}
        target.publish(
            folders, df.schema, docs, {**notes, "failed_by_rule": result.by_rule}
        )
        return result

    def _counts(self) -> list[Column]:
        per_rule = [
            count_if(_violates(condition)).alias(f"rule:{rule}")
            for rule, condition in self.rules.items()
        ]
        return [
            F.count("*").alias("rows"),
            count_if(~self.holds()).alias("violations"),
            *per_rule,
        ]

    def _verdict(self, counts: Mapping[str, int]) -> ValidationResult:
        by_rule = {rule: counts[f"rule:{rule}"] for rule in self.rules}
        return ValidationResult(counts["rows"], counts["violations"], by_rule)


def _violates(condition: str) -> Column:
    return expr(f"({condition}) IS NOT TRUE")
