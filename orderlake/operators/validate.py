"""Rule validation: every row gets the names of the rules it fails.

A rule is a name and a *violation* condition.  The caller decides how NULL inputs
count, typically with ``coalesce(..., False)`` ("only when both values exist") or by
negating ``coalesce(test, False)`` ("a NULL test fails").  Nothing is dropped: rows with
an empty list are valid and the rest form the quarantine, so the two add up to the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    violated: Column


def violations(rules: list[Rule]) -> Column:
    """Names of the violated rules, in rule order; an empty array when none."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(r.violated, F.lit(False)), F.lit(r.name)) for r in rules
    ]))


def check(df: DataFrame, rules: list[Rule], column: str = "failed_rules") -> DataFrame:
    """``df`` with an array column of failed rule names; its metadata lists all rules."""
    return df.withColumn(column, violations(rules).alias(column, metadata={"rules": [rule.name for rule in rules]}))


def split(checked: DataFrame, column: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the rule column, rejected rows with it)."""
    valid = checked.where(F.size(column) == 0).drop(column)
    rejected = checked.where(F.size(column) > 0)
    return valid, rejected


def membership(df: DataFrame, key: str, reference: DataFrame, ref_key: str, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: whether ``key`` equals some ``ref_key`` value.

    A left join against the distinct reference keys; every input row is kept once.
    """
    known = (reference.select(F.col(ref_key).alias("_ref")).where(F.col("_ref").isNotNull())
             .distinct().withColumn(flag, F.lit(True)))
    joined = df.join(known, df[key] == known["_ref"], "left").drop("_ref")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
