"""The declarative load specification: mapping rules and semantic choices."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

NULLS_DISTINCT = "distinct"
NULLS_EQUAL = "equal"


@dataclass(frozen=True)
class ColumnRule:
    """One mapping entry: source column -> target column with a target type and length limit."""

    position: int
    source: str
    target: str
    target_type: str = "varchar"
    max_length: int | None = 255


@dataclass(frozen=True)
class LoadSpec:
    """Everything a load needs to know besides the data.

    ``nulls`` decides whether a NULL equals a NULL when looking for records
    already stored ('distinct' is a plain SQL UNIQUE constraint: a row with a
    NULL never matches). ``blank_as`` is what an empty CSV field becomes in
    text targets. Rows with a blank in one of the ``required`` targets are not stored. ``order`` picks the latest partition by calendar date or by
    the month name's text, as a job that sorts partition strings does.
    """

    rules: tuple[ColumnRule, ...]
    nulls: str = NULLS_DISTINCT
    blank_as: str | None = ""
    order: str = "calendar"
    required: tuple[str, ...] = ()

    @property
    def sources(self) -> list[str]:
        return [r.source for r in self.rules]

    @property
    def targets(self) -> list[str]:
        return [r.target for r in self.rules]

    def with_options(self, **changes) -> "LoadSpec":
        return replace(self, **changes)

    def with_text(self, targets: Collection[str]) -> "LoadSpec":
        """The same mapping, with plain text in the named targets."""
        return replace(self, rules=tuple(replace(r, target_type="varchar") if r.target in targets else r for r in self.rules))


def spec_from_mapping(mapping: DataFrame, **options) -> LoadSpec:
    """Build a spec from a mapping table (position, source_column, target_column, target_type, max_length).

    The mapping is configuration of a fixed, small size, so it is read to the
    driver once to compile the projection.
    """
    rows = mapping.select("position", "source_column", "target_column", "target_type", "max_length").collect()
    rules = tuple(
        ColumnRule(int(r.position), r.source_column, r.target_column, r.target_type, r.max_length)
        for r in sorted(rows, key=lambda r: r.position)
    )
    return LoadSpec(rules=rules, **options)
