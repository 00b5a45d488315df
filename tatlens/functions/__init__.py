"""Column expressions: time parsing and arithmetic, predicates, casts, text keys."""

from tatlens.functions.casts import decimal_text, int_flag, truncate_to_int
from tatlens.functions.predicates import exclude_keep_null, normalised_text
from tatlens.functions.time import (
    epoch_seconds,
    minutes_between,
    parse_text_time,
    promise_deadline,
    shift_minutes,
    wall_clock,
)

__all__ = [
    "decimal_text", "int_flag", "truncate_to_int", "exclude_keep_null",
    "normalised_text", "epoch_seconds", "minutes_between", "parse_text_time",
    "promise_deadline", "shift_minutes", "wall_clock",
]
