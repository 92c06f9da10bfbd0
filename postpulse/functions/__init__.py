"""Column-level building blocks: text, dates and sentiment expressions."""

from .dates import format_date_utc, seconds_between, utc_day, utc_hour
from .sentiment import DEFAULT_MAX_LITERAL_WORDS, LiteralLexicon, Scorer, ratio
from .text import (
    clean_field,
    flag_value,
    has_tokens,
    lower_contains_any,
    text_or_tags_hit,
    tokens,
)

__all__ = [
    "DEFAULT_MAX_LITERAL_WORDS",
    "LiteralLexicon",
    "Scorer",
    "clean_field",
    "flag_value",
    "format_date_utc",
    "has_tokens",
    "lower_contains_any",
    "ratio",
    "seconds_between",
    "text_or_tags_hit",
    "tokens",
    "utc_day",
    "utc_hour",
]
