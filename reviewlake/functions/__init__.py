"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from reviewlake.functions.fields import drop_trailing_empty, field, head_fields, head_is_complete, is_complete, n_fields, split_pieces, split_record
from reviewlake.functions.numbers import float_text, parse_date, parse_float, parse_long, valid_number
from reviewlake.functions.text import tokens, trim_control
from reviewlake.functions.categories import comma_to_pipe, register_comma_to_pipe

__all__ = [
    "comma_to_pipe",
    "drop_trailing_empty",
    "field",
    "float_text",
    "head_fields",
    "head_is_complete",
    "is_complete",
    "n_fields",
    "parse_date",
    "parse_float",
    "parse_long",
    "register_comma_to_pipe",
    "split_pieces",
    "split_record",
    "tokens",
    "trim_control",
    "valid_number",
]
