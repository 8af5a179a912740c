"""Column expressions shared by the jobs."""

from ledgerloom.functions.dates import (calendar_columns, datekey, dd_mon_yyyy, month_index,
                                        month_start, order_date)
from ledgerloom.functions.money import (cents_mean, line_amount, mean_price_half_up,
                                        money_sum, round_half_up_ratio)

__all__ = ["calendar_columns", "cents_mean", "datekey", "dd_mon_yyyy",
           "line_amount", "mean_price_half_up", "money_sum", "month_index", "month_start",
           "order_date",
           "round_half_up_ratio"]
