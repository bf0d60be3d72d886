"""Column expressions shared by the operators."""

from mentionflow.functions.text import (
    MENTION_PATTERN,
    LIVE_STREAM_TERMS,
    contains_all,
    first_mention,
    weekday_prefix,
)

__all__ = [
    "MENTION_PATTERN",
    "LIVE_STREAM_TERMS",
    "contains_all",
    "first_mention",
    "weekday_prefix",
]
