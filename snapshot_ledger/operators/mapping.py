"""Declarative column mapping and stored-length checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.functions.casts import TYPED, lenient_text
from snapshot_ledger.functions.keys import strip_ws
from snapshot_ledger.spec import LoadSpec


def _resolve(df: DataFrame, name: str) -> Column:
    by_lower = {c.lower(): c for c in df.columns}
    actual = by_lower.get(name.lower())
    return F.col(actual) if actual is not None else F.lit(None).cast("string")


def mapped_columns(df: DataFrame, spec: LoadSpec) -> list[Column]:
    out = []
    for rule in spec.rules:
        src = _resolve(df, rule.source)
        if rule.target_type.lower() in TYPED:
            expr = lenient_text(src, rule.target_type.lower())
        elif spec.blank_as is not None:
            expr = F.coalesce(src, F.lit(spec.blank_as))
        else:
            expr = src
        out.append(expr.alias(rule.target))
    return out


def apply_mapping(df: DataFrame, spec: LoadSpec, carry=("file_id", "snapshot_date")) -> DataFrame:
    """One ``select``: carried columns, then every rule's target in position order; the rest is dropped."""
    kept = [F.col(c) for c in carry if c in df.columns]
    return df.select(*kept, *mapped_columns(df, spec))


def _limits(spec: LoadSpec):
    """(target, limit) of text targets; the text of numbers and dates is short."""
    return [(r.target, r.max_length) for r in spec.rules if r.max_length and r.target_type.lower() not in TYPED]


def _overflow(col: Column, limit: int) -> Column:
    """True when the value is longer than the limit and the excess is not all spaces.

    Equivalently: still longer than the limit once trailing spaces (U+0020) are
    removed. This single comparison keeps the optimizer's constraint
    inference cheap when a dozen columns are checked at once.
    """
    return F.length(F.rtrim(col)) > limit


def length_violations(mapped: DataFrame, spec: LoadSpec, ids=("file_id", "registration")) -> DataFrame:
    """One row per over-long stored value: (ids..., column_name, length)."""
    checks = F.array(
        *[
            F.when(_overflow(F.col(t), n), F.struct(F.lit(t).alias("column_name"), F.length(F.col(t)).alias("length")))
            for t, n in _limits(spec)
        ]
    )
    found = mapped.select(*ids, F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("v"))
    return found.select(*ids, "v.column_name", F.col("v.length").cast("int").alias("length"))


def any_violation(spec: LoadSpec) -> Column:
    """True when any text target overflows; one comparison over the greatest excess."""
    excess = [F.coalesce(F.length(F.rtrim(F.col(t))) - F.lit(n), F.lit(0)) for t, n in _limits(spec)]
    if not excess:
        return F.lit(False)
    worst = excess[0] if len(excess) == 1 else F.greatest(*excess)
    return worst > 0


def cut_to_limits(mapped: DataFrame, spec: LoadSpec) -> DataFrame:
    """Cut accepted overflows (trailing spaces only) to the column limit."""
    limits = dict(_limits(spec))
    cols = [
        F.when(F.length(F.col(c)) > limits[c], F.substring(F.col(c), 1, limits[c])).otherwise(F.col(c)).alias(c)
        if c in limits
        else F.col(c)
        for c in mapped.columns
    ]
    return mapped.select(*cols)


def lacks_required(spec: LoadSpec) -> Column:
    """True when a required target is null or blank."""
    blank = F.lit(False)
    for target in spec.required:
        blank = blank | (F.coalesce(strip_ws(F.col(target)), F.lit("")) == "")
    return blank


def split_loadable(mapped: DataFrame, spec: LoadSpec) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with accepted values cut, quarantined rows: too long, or without a required value)."""
    flagged = any_violation(spec) | lacks_required(spec)
    return cut_to_limits(mapped.where(~flagged), spec), mapped.where(flagged)


def require_lengths(mapped: DataFrame, spec: LoadSpec) -> None:
    """Strict mode: fail before any write when a value cannot be stored."""
    bad = mapped.where(any_violation(spec)).limit(1).count()
    if bad:
        raise ValueError("a value exceeds its column's length limit; nothing was written")
