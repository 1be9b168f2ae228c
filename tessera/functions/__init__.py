"""Column expressions shared by reports, checks and loads."""

from tessera.functions.money import (
    SUM_MONEY,
    greater_than_mean,
    line_amount,
    mean_as_double,
    money_sum,
    round_mean_half_away,
)
from tessera.functions.rules import (
    breaks_check,
    is_missing,
    not_a_time,
    outside_labels,
    pad_time,
    too_long,
)

__all__ = ["SUM_MONEY", "breaks_check", "greater_than_mean", "is_missing", "line_amount",
           "mean_as_double", "money_sum", "not_a_time", "outside_labels", "pad_time",
           "round_mean_half_away", "too_long"]
