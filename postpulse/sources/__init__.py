"""Sources and sinks: post tables, word lists, message logs and writers."""

from .lexicon import (
    LEXICON_SCHEMA,
    WORD_SCHEMA,
    empty_word_list,
    lexicon_conflicts,
    read_word_list,
    scoring_lexicon,
)
from .messages import (
    ISO_INSTANT_PATTERN,
    MESSAGE_SCHEMA,
    decode_messages,
    good_posts,
    late_messages,
    latest_post_versions,
    message_decode_stats,
    quarantine,
    set_aside_bad_messages,
    with_decoded_post,
)
from .posts import POST_COLUMNS, POST_SCHEMA, read_posts, typed_posts
from .sinks import write_lines, write_table

__all__ = [
    "ISO_INSTANT_PATTERN",
    "LEXICON_SCHEMA",
    "MESSAGE_SCHEMA",
    "POST_COLUMNS",
    "POST_SCHEMA",
    "WORD_SCHEMA",
    "decode_messages",
    "empty_word_list",
    "good_posts",
    "late_messages",
    "latest_post_versions",
    "lexicon_conflicts",
    "message_decode_stats",
    "quarantine",
    "set_aside_bad_messages",
    "read_posts",
    "read_word_list",
    "scoring_lexicon",
    "typed_posts",
    "with_decoded_post",
    "write_lines",
    "write_table",
]
