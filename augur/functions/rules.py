"""Nested threshold rules as one CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from augur.core.frames import col

# A rule is either a class (int) or a tuple (feature, threshold, if_le, else).
Rule = "int | tuple[str, float, Rule, Rule]"

# The fixed bankruptcy screen: a debt ratio test, then a profitability or a
# borrowing-dependency test.
BANKRUPTCY_SCREEN = ("debt_ratio_pct", 0.6,
                     ("roa_before_interest_a", 0.3, 1, 0),
                     ("borrowing_dependency", 0.7, 0, 1))


def rule_tree(rule) -> Column:
    """Class from nested ``feature <= threshold`` tests.

    A null value fails its test and takes the else branch, as SQL's CASE does.
    """
    if isinstance(rule, int):
        return F.lit(rule)
    feature, threshold, if_le, otherwise = rule
    return F.when(col(feature) <= F.lit(threshold), rule_tree(if_le)).otherwise(rule_tree(otherwise))


def rule_features(rule) -> list[str]:
    """Columns a rule reads, in first-use order."""
    if isinstance(rule, int):
        return []
    out = [rule[0]]
    for child in rule[2:]:
        out += [f for f in rule_features(child) if f not in out]
    return out
