"""Column expressions and skew-safe building blocks shared by every job."""

from stagehand.functions.columns import (
    ceil_div, floor_div, clock_text, epoch_minutes, is_blank, is_bad_text, key_text, minutes_between,
    plus_minutes, round_half_up_div, set_end,
)
from stagehand.functions.ranking import max_before, ordinal, previous_row
from stagehand.functions.bands import band_join

__all__ = [
    "ceil_div", "floor_div", "clock_text", "epoch_minutes", "is_blank", "is_bad_text", "key_text",
    "minutes_between", "plus_minutes", "round_half_up_div", "set_end", "ordinal",
    "max_before", "previous_row", "band_join",
]
