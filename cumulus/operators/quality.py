"""Constraint checks re-aimed as reports: one violation count per rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cumulus.operators.dedupe import count_extra_rows

# A base-10 integer written as text: optional minus sign, then digits.
INTEGER_TEXT = r"^-?[0-9]+$"


def rule_row(table: str, rule: str, violations: DataFrame) -> DataFrame:
    """Label a one-row ``violations`` count with its table and rule."""
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))


def count_rules(df: DataFrame, table: str, rules: dict[str, Column], weight: str | None = None) -> DataFrame:
    """Several row-level rules of one table in one pass; a row counts ``weight`` times if that column is given."""
    times = F.col(weight) if weight else F.lit(1)
    agg = df.agg(*[F.coalesce(F.sum(F.when(cond, times)), F.lit(0)).cast("bigint").alias(name) for name, cond in rules.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules])
    return agg.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "rule", "violations")


def watch_rules(df: DataFrame, rules: Mapping[str, str]) -> tuple[DataFrame, Observation]:
    """``df`` with its violations of ``rules`` (SQL conditions) counted while it is written, without another scan.

    ``Observation.get`` gives the counts after the write.  A task that is run again
    after its executor is lost may count its rows twice; rows written are not affected.
    """
    seen = Observation()
    return df.observe(seen, *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]), seen


def unique_rule(df: DataFrame, table: str, rule: str, keys: Sequence[str]) -> DataFrame:
    """Rows beyond the first per key (NULL equal to NULL)."""
    return rule_row(table, rule, count_extra_rows(df, keys))


def not_in_domain(col: str, values: Sequence[str]) -> Column:
    """True when the value is NULL or not exactly one of ``values``."""
    return ~F.coalesce(F.col(col).isin(*values), F.lit(False))


def not_integer_text(col: str) -> Column:
    """True when the text is NULL or not a base-10 integer."""
    return ~F.coalesce(F.col(col).rlike(INTEGER_TEXT), F.lit(False))
