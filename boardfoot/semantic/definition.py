"""Metric definitions and their YAML format; see ``definitions/sales_metrics.yaml`` for a complete example.

Expressions are Spark SQL and are passed through to Spark, with two extensions: ``measure(name)`` references another
measure to define a derived measure, and ``${name}`` substitutes a numeric parameter.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cache
from pathlib import Path
from typing import Any

import yaml

from boardfoot.functions.periods import ALL_TIME, Period

BUNDLED_DEFINITIONS = Path(__file__).with_name("definitions")
SALES_METRICS = "sales_metrics"

MEASURE_CALL_PATTERN = re.compile(
    r"\bmeasure\(\s*(?:`([^`]+)`|(\w+))\s*\)", re.IGNORECASE
)
CURRENT_DATE_PATTERN = re.compile(r"\bcurrent_date\b(\s*\(\s*\))?", re.IGNORECASE)

# SQL templates that roll partial aggregates up to a coarser grain.
ROLLUPS = {
    "sum": "sum({})",
    "count": "coalesce(sum({}), 0)",
    "min": "min({})",
    "max": "max({})",
}


class MetricError(ValueError):
    """Raised for an invalid definition or query, such as an unknown, ambiguous or circular reference."""


def snake_case(name: str) -> str:
    """The form in which names are compared: ``Total Net Sales`` is ``total_net_sales``."""
    return re.sub(r"\W+", "_", name.lower()).strip("_")


@dataclass(frozen=True)
class Field:
    """A dimension or measure, with a display ``name``, a SQL ``expr`` and an output ``column``.

    A measure with ``per`` is computed for each value of that source column, and the results are then rolled up.
    """

    name: str
    expr: str
    column: str
    aliases: tuple[str, ...] = ()
    description: str = ""
    rollup: str | None = None
    per: str | None = None

    @classmethod
    def from_dict(cls, entry: Mapping[str, Any]) -> Field:
        """Build a field from a YAML entry. ``column`` defaults to the name in snake case."""
        return cls(
            **{
                "column": snake_case(entry["name"]),
                **entry,
                "aliases": tuple(entry.get("aliases", ())),
            }
        )

    @property
    def spellings(self) -> set[str]:
        """All names by which a query can reference the field, in snake case."""
        return {snake_case(name) for name in (self.name, self.column, *self.aliases)}


@dataclass(frozen=True)
class Join:
    """A many-to-one join to another table, whose ``columns`` are available as ``name.column`` in expressions.

    The table must be unique on the ``using`` join key, unless ``latest_by`` is set to select the latest row per key.
    """

    name: str
    source: str
    using: str
    columns: Sequence[str]
    latest_by: str | None = None


@dataclass(frozen=True)
class Filter:
    """A ``condition`` that always applies, and a default period that queries can override.

    Periods are applied to ``date_column``, which holds dates or date keys.
    """

    condition: str | None = None
    date_column: str | None = None
    trailing_months: int | None = None

    def __post_init__(self) -> None:
        if self.trailing_months is not None and not self.date_column:
            raise MetricError("a filter with trailing_months needs a date_column")


@dataclass(frozen=True)
class SourcePart:
    """One input to a combined source, mapping its columns to another definition's dimensions and measures."""

    definition: MetricView
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]


@dataclass(frozen=True)
class MetricView:
    """Named dimensions and measures over a single source, or over the parts listed in ``combines``.

    The definition is validated on construction and raises ``MetricError`` if invalid.
    """

    name: str
    source: str
    dimensions: Sequence[Field]
    measures: Sequence[Field]
    filter: Filter = Filter()
    joins: Sequence[Join] = ()
    description: str = ""
    tags: Mapping[str, str] = field(default_factory=dict)
    glossary: Mapping[str, str] = field(default_factory=dict)
    parameters: Mapping[str, float] = field(default_factory=dict)
    combines: Sequence[SourcePart] = ()

    def __post_init__(self) -> None:
        if bool(self.source) == bool(self.combines):
            raise MetricError(
                f"{self.name} needs either a source or parts that it combines"
            )
        if not all(
            isinstance(value, int | float) for value in self.parameters.values()
        ):
            raise MetricError(f"the parameters of {self.name} must be numbers")
        seen_names: set[str] = set()
        for item in (*self.dimensions, *self.measures):
            if seen_names & item.spellings:
                raise MetricError(
                    f"{item.name!r} shares a name with another field of {self.name}"
                )
            if item.rollup not in (None, *ROLLUPS):
                raise MetricError(
                    f"the rollup of {item.name!r} must be one of {', '.join(ROLLUPS)}"
                )
            seen_names |= item.spellings
        # Resolving every measure raises on unknown or circular references.
        base_measures = self.aggregates(self.measures)
        per_columns = {measure.per for measure in base_measures if measure.per}
        if len(per_columns) > 1 or (
            per_columns and not all(measure.rollup for measure in base_measures)
        ):
            raise MetricError(
                f"with per, all measures of {self.name} need a rollup, and per must name one column"
            )

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> MetricView:
        """Build a definition from parsed YAML. ``filter`` may be a mapping or a SQL condition string."""
        filter_spec = spec.get("filter") or {}
        return cls(
            name=spec["name"],
            source=spec.get("source", "").strip(),
            dimensions=tuple(map(Field.from_dict, spec.get("dimensions") or ())),
            measures=tuple(map(Field.from_dict, spec["measures"])),
            filter=(
                Filter(filter_spec)
                if isinstance(filter_spec, str)
                else Filter(**filter_spec)
            ),
            joins=tuple(Join(**join) for join in spec.get("joins") or ()),
            description=spec.get("description", ""),
            tags={tag: str(value) for tag, value in spec.get("tags", {}).items()},
            glossary=spec.get("glossary", {}),
            parameters=spec.get("parameters", {}),
            combines=tuple(
                SourcePart(
                    cls.from_dict(part["definition"]),
                    part["dimensions"],
                    part["measures"],
                )
                for part in spec.get("combines") or ()
            ),
        )

    @classmethod
    def load(cls, path: str | Path) -> MetricView:
        """Load a definition from a YAML file. Its name defaults to the file stem."""
        return cls.from_dict(_read_spec(Path(path)))

    @classmethod
    def from_json(cls, text: str) -> MetricView:
        """Deserialize a definition written by ``to_json``."""
        return cls.from_dict(json.loads(text))

    def to_json(self) -> str:
        """Serialize the definition to JSON, including everything inherited through ``extends``."""
        return json.dumps(asdict(self))

    def dimension(self, name: str) -> Field:
        """Look up a dimension by name, column or alias, ignoring case."""
        return self._find(name, self.dimensions, "dimension")

    def measure(self, name: str) -> Field:
        """Look up a measure by name, column or alias, ignoring case."""
        return self._find(name, self.measures, "measure")

    def measures_in(self, expression: str) -> list[Field]:
        """Return the measures referenced in an expression."""
        return [
            self.measure(quoted or unquoted)
            for quoted, unquoted in MEASURE_CALL_PATTERN.findall(expression)
        ]

    def aggregates(
        self, measures: Iterable[Field], ancestors: Sequence[Field] = ()
    ) -> list[Field]:
        """Recursively resolve measures to the distinct base measures that aggregate source columns."""
        base_measures: list[Field] = []
        for measure in measures:
            if measure in ancestors:
                cycle = " -> ".join(item.name for item in (*ancestors, measure))
                raise MetricError(f"the measures of {self.name} are circular: {cycle}")
            dependencies = self.measures_in(measure.expr)
            base_measures += (
                self.aggregates(dependencies, (*ancestors, measure))
                if dependencies
                else [measure]
            )
        return list(dict.fromkeys(base_measures))

    def over_source(self, expression: str) -> str:
        """Recursively expand an expression's ``measure(name)`` calls into aggregates over source columns."""
        return MEASURE_CALL_PATTERN.sub(
            lambda match: f"({self.over_source(self.measure(match[1] or match[2]).expr)})",
            expression,
        )

    def with_parameters(self, **overrides: float) -> MetricView:
        """Return a copy of the definition with the given parameters overridden."""
        if unknown := overrides.keys() - self.parameters.keys():
            raise MetricError(
                f"{self.name} has no parameter {', '.join(sorted(unknown))}"
            )
        return replace(self, parameters={**self.parameters, **overrides})

    def bound(self, expression: str, as_of: date | None) -> str:
        """An expression with the parameters filled in, and with ``as_of``, if given, for ``current_date()``."""
        for name, value in self.parameters.items():
            expression = expression.replace(f"${{{name}}}", f"({value})")
        return (
            CURRENT_DATE_PATTERN.sub(f"DATE '{as_of}'", expression)
            if as_of
            else expression
        )

    def default_period(self, as_of: date | None) -> Period:
        """Return the period used when a query doesn't specify one."""
        months = self.filter.trailing_months
        return ALL_TIME if months is None else Period.trailing_months(as_of, months)

    def _find(self, name: str, fields: Sequence[Field], kind: str) -> Field:
        for candidate in fields:
            if snake_case(name) in candidate.spellings:
                return candidate
        raise MetricError(
            f"{self.name} has no {kind} {name!r}; it has {', '.join(item.name for item in fields)}"
        )


def _read_spec(path: Path) -> dict[str, Any]:
    """Read a YAML spec and merge it into any spec it ``extends``: fields and joins append, other keys override."""
    spec = {"name": path.stem, **yaml.safe_load(path.read_text(encoding="utf-8"))}
    for part in spec.get("combines") or ():
        part["definition"] = _read_spec(path.parent / part["definition"])
    if "extends" not in spec:
        return spec
    base = _read_spec(path.parent / spec["extends"])
    merged_lists = {
        key: [*(base.get(key) or ()), *(spec.get(key) or ())]
        for key in ("dimensions", "measures", "joins")
    }
    return {**base, **spec, **merged_lists}


@cache
def bundled_metric_view(name: str) -> MetricView:
    """Load a definition bundled with the library, such as ``sales_metrics``."""
    files = {path.stem: path for path in BUNDLED_DEFINITIONS.glob("*_metrics.yaml")}
    if name not in files:
        raise MetricError(
            f"there is no metric definition {name!r}; the library has {', '.join(sorted(files))}"
        )
    return MetricView.load(files[name])
