"""Column predicates for declared rules.

Each builder returns a boolean column that is true exactly when a row breaks
the rule.  SQL semantics apply: a check rule fails only when it evaluates to
false, so a null operand passes, and nulls pass enum and length rules too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid time of day: HH:mm or HH:mm:ss, hours 00-23, minutes and seconds 00-59.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
SHORT_TIME = r"^[0-9]{2}:[0-9]{2}\z"


def is_missing(column: str) -> Column:
    return F.col(column).isNull()


def breaks_check(rule_sql: str) -> Column:
    """True when the SQL predicate is false; null (unknown) passes."""
    return F.coalesce(~F.expr(rule_sql), F.lit(False))


def outside_labels(column: str, labels) -> Column:
    """Non-null value not in the label list; case and spaces matter."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(labels))


def too_long(column: str, limit: int) -> Column:
    """Text longer than ``limit`` characters (Unicode code points)."""
    return F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))


def not_a_time(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).rlike(TIME_OF_DAY)


def pad_time(column: str) -> Column:
    """``HH:mm`` becomes ``HH:mm:00``; every other value stays as it is."""
    c = F.col(column)
    return F.when(c.rlike(SHORT_TIME), F.concat(c, F.lit(":00"))).otherwise(c)
