"""Column functions: splitting, matching, parsing, formatting and sampling."""

from streamgraph.functions.clock import STAMP_PATTERN, format_stamp
from streamgraph.functions.numbers import is_strict_long, parse_strict_long, pick_smaller
from streamgraph.functions.sampling import uniform_draw
from streamgraph.functions.text import (
    ASCII_WHITESPACE,
    concat_text,
    contains_literal,
    lower_unicode,
    replace_all,
    split_keep_leading,
    split_whitespace_runs,
    text_or_null,
)

__all__ = [
    "ASCII_WHITESPACE",
    "STAMP_PATTERN",
    "concat_text",
    "contains_literal",
    "format_stamp",
    "is_strict_long",
    "lower_unicode",
    "parse_strict_long",
    "pick_smaller",
    "replace_all",
    "split_keep_leading",
    "split_whitespace_runs",
    "text_or_null",
    "uniform_draw",
]
