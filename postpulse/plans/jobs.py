"""Ready-made jobs over a dataset folder.

Each job takes a SparkSession and the folder holding the tables
(``posts``, ``post_messages``, ``positive_words``, ``negative_words``,
``topic_terms``, ``watch_keywords``, one parquet table each) and returns a
DataFrame; nothing is collected. Keyword and topic default to the flagship
report's. Streaming jobs run their stream over all available input into a
fresh folder under the session's shared work root and return what it wrote.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, associations, influence, learned, post_store, pseudonyms, quality, report, scoring, summaries, token_stats, upsert
from ..operators import flags as flag_ops
from ..sources import lexicon as lexicon_src
from ..sources import messages as message_src
from ..sources import serialized
from ..sources.posts import POST_COLUMNS
from ..sources.versioned import VersionedTable, in_buckets
from ..streaming import jobs as stream
from ..streaming import sessions, tables
from .catalog import DEFAULT_KEYWORD, DEFAULT_TOPIC, TableSet, new_run_dir

# --- reading and typing ------------------------------------------------------


def typed_posts(spark: SparkSession, root: str) -> DataFrame:
    """The post table with its seven declared columns and types."""
    return TableSet(spark, root).posts()


def post_details(spark: SparkSession, root: str) -> DataFrame:
    """Printable details of every post."""
    return report.post_details(TableSet(spark, root).posts())


def scoring_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Both word lists merged into (word, polarity)."""
    return TableSet(spark, root).lexicon()


def lexicon_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Words present in both word lists."""
    t = TableSet(spark, root)
    return lexicon_src.lexicon_conflicts(t.positive_words(), t.negative_words())


# --- flags and tokens ----------------------------------------------------------


def keyword_flag(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Keyword flag of every post."""
    return flag_ops.keyword_flag(TableSet(spark, root).posts(), keyword)


def topic_flag(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic flag of every post."""
    t = TableSet(spark, root)
    return flag_ops.topic_flag(t.posts(), t.terms(topic))


def multi_topic_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every post flagged for every topic of the term table."""
    t = TableSet(spark, root)
    return flag_ops.multi_topic_flags(t.posts(), t.topics())


def watch_keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every post flagged for every watched keyword."""
    t = TableSet(spark, root)
    return flag_ops.watch_keyword_flags(t.posts(), t.watch_keywords())


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every post with its position."""
    return scoring.post_tokens(TableSet(spark, root).posts())


def token_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every post with its polarity."""
    t = TableSet(spark, root)
    return scoring.token_polarity(t.posts(), t.scorer())


# --- sentiment and the report -------------------------------------------------------


def sentiment_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Score per post id, pooling rows that share the id."""
    t = TableSet(spark, root)
    return scoring.sentiment_by_id(t.posts(), t.scorer())


def sentiment_by_text(spark: SparkSession, root: str) -> DataFrame:
    """Score per distinct post text."""
    t = TableSet(spark, root)
    return scoring.sentiment_by_text(t.posts(), t.scorer())


def post_report(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The flagship report: details, topic flag, keyword flag and score per post."""
    t = TableSet(spark, root)
    return report.post_report(t.posts(), t.scorer(), keyword, t.terms(topic))


def post_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The report as comma-joined export lines."""
    return report.report_lines(post_report(spark, root))


def post_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the report's stages."""
    return report.run_counts(TableSet(spark, root).posts())


def match_summary(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                  topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Count and share of keyword and topic hits."""
    t = TableSet(spark, root)
    return report.match_summary(t.posts(), keyword, t.terms(topic))


def details_topic_join(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Details with topic flags attached by id (keyed-join form)."""
    t = TableSet(spark, root)
    return report.details_topic_join(t.posts(), t.terms(topic))


def details_topic_keyword_join(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                               topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Details with topic and keyword flags attached by id (keyed-join form)."""
    t = TableSet(spark, root)
    return report.details_topic_keyword_join(t.posts(), t.terms(topic), keyword)


def joined_report_by_id(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                        topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The report in keyed-join form, with pooled scores per id."""
    t = TableSet(spark, root)
    return report.joined_report_by_id(t.posts(), t.scorer(), keyword, t.terms(topic))


def pooled_report_by_id(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                        topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The keyed-join report with a number of copies instead of repeated rows."""
    t = TableSet(spark, root)
    return report.pooled_report_by_id(t.posts(), t.scorer(), keyword, t.terms(topic))


# --- dashboards -------------------------------------------------------------------


def sentiment_by_country(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Volume, keyword hits and sentiment per country."""
    t = TableSet(spark, root)
    return summaries.sentiment_by_country(t.posts(), t.scorer(), keyword)


def sentiment_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Volume and sentiment per UTC day."""
    t = TableSet(spark, root)
    return summaries.sentiment_by_day(t.posts(), t.scorer())


def daily_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Volume and sentiment per UTC day and country."""
    t = TableSet(spark, root)
    return summaries.daily_country_sentiment(t.posts(), t.scorer())


def sentiment_by_account(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                         topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Volume, hits and sentiment per account name."""
    t = TableSet(spark, root)
    return summaries.sentiment_by_account(t.posts(), t.scorer(), keyword, t.terms(topic))


def top_keyword_accounts(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD, k: int = 20) -> DataFrame:
    """The accounts with the most keyword hits."""
    return summaries.top_keyword_accounts(TableSet(spark, root).posts(), keyword, k)


def flag_crosstab(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                  topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Posts and sentiment per (topic flag, keyword flag)."""
    t = TableSet(spark, root)
    return summaries.flag_crosstab(t.posts(), t.scorer(), keyword, t.terms(topic))


def sentiment_classes(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative, neutral and unscored post counts."""
    t = TableSet(spark, root)
    return summaries.sentiment_classes(t.posts(), t.scorer())


def most_positive_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The highest-scoring posts."""
    t = TableSet(spark, root)
    return summaries.most_positive_posts(t.posts(), t.scorer(), k)


def most_negative_posts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The lowest-scoring posts."""
    t = TableSet(spark, root)
    return summaries.most_negative_posts(t.posts(), t.scorer(), k)


def keyword_daily_counts(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Posts and keyword hits per UTC day."""
    return summaries.keyword_daily_counts(TableSet(spark, root).posts(), keyword)


def topic_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and topic hits per UTC day and topic."""
    t = TableSet(spark, root)
    return summaries.topic_daily_counts(t.posts(), t.topics())


def keyword_hour_profile(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                         topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Posts, keyword and topic hits per UTC hour of day."""
    t = TableSet(spark, root)
    return summaries.keyword_hour_profile(t.posts(), keyword, t.terms(topic))


def topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hits, share and mean sentiment per topic."""
    t = TableSet(spark, root)
    return summaries.topic_summary(t.posts(), t.scorer(), t.topics())


def watch_keyword_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hits, share and mean sentiment per watched keyword."""
    t = TableSet(spark, root)
    return summaries.watch_keyword_summary(t.posts(), t.scorer(), t.watch_keywords())


# --- tokens -------------------------------------------------------------------------


def token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and posts per distinct token."""
    return token_stats.token_frequencies(TableSet(spark, root).posts())


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon words that occur as tokens, with counts."""
    t = TableSet(spark, root)
    return token_stats.lexicon_hits(t.posts(), t.scorer())


def unmatched_tokens(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """The most frequent tokens no word list scores."""
    t = TableSet(spark, root)
    return token_stats.unmatched_tokens(t.posts(), t.scorer(), k)


def approx_top_tokens(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most frequent tokens with their counts."""
    return token_stats.top_tokens(TableSet(spark, root).posts(), k)


# --- quality ------------------------------------------------------------------------


def posts_without_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Posts the report leaves out for lack of tokens."""
    return quality.posts_without_tokens(TableSet(spark, root).posts())


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on more than one row, with their rows and versions."""
    return quality.duplicate_ids(TableSet(spark, root).posts())


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """The post table without exact duplicate rows."""
    return quality.dedupe_posts(TableSet(spark, root).posts())


def repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts on more than one row."""
    return quality.repeated_texts(TableSet(spark, root).posts())


def posts_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Named row counts validating the post table."""
    return quality.posts_quality_check(TableSet(spark, root).posts())


# --- approximate --------------------------------------------------------------------


def approx_distinct_accounts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per UTC day."""
    return approx.approx_distinct_accounts_by_day(TableSet(spark, root).posts())


def approx_distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct texts and accounts."""
    return approx.approx_distinct_texts(TableSet(spark, root).posts())


def approx_score_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile score per country."""
    t = TableSet(spark, root)
    return approx.approx_score_quantiles_by_country(t.posts(), t.scorer())


# --- messages -----------------------------------------------------------------------


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its validity and decoded post."""
    return message_src.decode_messages(TableSet(spark, root).messages())


def decode_serialized_posts(spark: SparkSession, root: str) -> DataFrame:
    """The older log of Java-serialised posts, decoded like the JSON messages."""
    messages = TableSet(spark, root).read("serialized_messages")
    return serialized.decode_serialized_posts(messages, serialized.PostClass("poststore.Post", 7))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that do not decode, unchanged."""
    return message_src.quarantine(TableSet(spark, root).decoded_messages())


def message_decode_stats(spark: SparkSession, root: str) -> DataFrame:
    """Good and bad messages and offsets per topic and partition."""
    return message_src.message_decode_stats(TableSet(spark, root).decoded_messages())


def latest_post_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest decoded version of each post in the message log."""
    return message_src.latest_post_versions(TableSet(spark, root).decoded_messages())


def late_messages(spark: SparkSession, root: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Good messages logged more than the threshold after the post's date."""
    return message_src.late_messages(TableSet(spark, root).decoded_messages(), threshold_seconds)


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct good messages by how long after the post they were logged."""
    return message_src.lateness_profile(TableSet(spark, root).decoded_messages())


def _merged_posts(t: TableSet, run: str) -> VersionedTable:
    """The stored post table in the run folder, with the posts and the message log merged in."""
    table = post_store.post_table(t.spark, f"{run}/posts")
    seen = post_store.seen_posts(t.decoded_messages())
    post_store.merge_latest(table, post_store.unseen_posts(t.posts()).unionByName(seen))
    return table


def upsert_posts_from_messages(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The stored post table after merging the message log by id.

    Run again with the same folder, it merges only what is newer.
    """
    run = run_folder or new_run_dir(spark, "upsert_posts_from_messages")
    return _merged_posts(TableSet(spark, root), run).read().select(*POST_COLUMNS)


def current_report(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                   topic: str = DEFAULT_TOPIC, run_folder: str | None = None) -> DataFrame:
    """The stored report over the merged post table.

    Run again with the same folder, it recomputes only posts that the merge changed.
    """
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "current_report")
    table = VersionedTable(spark, f"{run}/report", stream.REPORT_SCHEMA, in_buckets("id", post_store.BUCKETS))
    scorer, terms = t.scorer(), t.terms(topic)
    post_store.update_report(table, _merged_posts(t, run), lambda posts: report.post_report(posts, scorer, keyword, terms))
    return table.read()


def post_version_history(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Every version of each post in the message log, with the time in which it was current."""
    run = run_folder or new_run_dir(spark, "post_version_history")
    table = post_store.history_table(spark, f"{run}/history")
    post_store.merge_history(table, post_store.seen_posts(TableSet(spark, root).decoded_messages()))
    return post_store.history(table)


# --- streams over the message log -------------------------------------------------

# Each job keeps its progress and output in ``run_folder``. Run again with the same
# folder, it goes on from there; without one, it starts anew in a fresh folder.

# Most files of the log taken into one micro-batch.
MAX_FILES_PER_BATCH = 1_000


def _message_stream(t: TableSet) -> DataFrame:
    """The message table as a stream; a table stored in fewer splits than
    cores is spread over them, as batch scans are."""
    messages = stream.read_message_stream(t.spark, stream.stream_glob(t.path("post_messages")),
                                          max_files_per_trigger=MAX_FILES_PER_BATCH)
    if t.spread_small_scans and t.is_narrow("post_messages"):
        messages = messages.repartition(t.spark.sparkContext.defaultParallelism)
    return messages


def stream_decode_posts(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Decode the message stream into an appended table of posts."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_decode_posts")
    return stream.stream_decode_posts(spark, _message_stream(t), f"{run}/posts", f"{run}/checkpoint")


def stream_post_report(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                       topic: str = DEFAULT_TOPIC, run_folder: str | None = None) -> DataFrame:
    """The post report run over the message stream."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_post_report")
    return stream.stream_post_report(
        spark, _message_stream(t), f"{run}/report", f"{run}/quarantine", f"{run}/checkpoint",
        t.scorer(), keyword, t.terms(topic),
    )


def stream_dedupe_messages(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Each distinct decoded post of the message stream, once."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_dedupe_messages")
    return stream.stream_dedupe_messages(spark, _message_stream(t), f"{run}/posts", f"{run}/checkpoint")


def stream_upsert_posts(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The keyed post table kept current from the message stream."""
    return compact_post_table(spark, root, run_folder).select(*POST_COLUMNS)


def compact_post_table(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The streamed post table after folding its changes into the snapshot, with when each post was seen."""
    run = run_folder or new_run_dir(spark, "compact_post_table")
    posts = tables.StreamedPosts(spark, run)
    return tables.stream_post_table(_message_stream(TableSet(spark, root)), posts, f"{run}/checkpoint").select(
        *POST_COLUMNS, "seen_at", "offset")


def stream_archive_messages(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The raw message stream archived by day, each message once."""
    run = run_folder or new_run_dir(spark, "stream_archive_messages")
    archive = tables.archive_table(spark, f"{run}/archive")
    return tables.stream_archive(_message_stream(TableSet(spark, root)), archive, f"{run}/checkpoint").select(
        *tables.MESSAGE_KEY, "key", "value", "timestamp", "timestampType", "day")


def stream_account_sessions(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """The sessions in which each account of the message stream posts without a long pause."""
    run = run_folder or new_run_dir(spark, "stream_account_sessions")
    table = sessions.slot_table(spark, f"{run}/slots")
    return sessions.stream_sessions(_message_stream(TableSet(spark, root)), table, f"{run}/checkpoint")


def stream_keyword_window_counts(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                                 run_folder: str | None = None) -> DataFrame:
    """Hourly posts and keyword hits of the message stream by post time."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_keyword_window_counts")
    return stream.stream_keyword_windows(_message_stream(t), keyword, f"{run}/counts", f"{run}/checkpoint")


def stream_sentiment_by_day(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Daily volume and sentiment of the message stream."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_sentiment_by_day")
    return stream.stream_sentiment_by_day(_message_stream(t), t.scorer(), f"{run}/counts", f"{run}/checkpoint")


def stream_match_summary(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD,
                         topic: str = DEFAULT_TOPIC, run_folder: str | None = None) -> DataFrame:
    """Running totals of messages, good posts and hits on the stream."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_match_summary")
    return stream.stream_match_summary(_message_stream(t), keyword, t.terms(topic), f"{run}/counts", f"{run}/checkpoint")


def stream_topic_counts(spark: SparkSession, root: str, run_folder: str | None = None) -> DataFrame:
    """Daily topic hits of the message stream for every topic."""
    t = TableSet(spark, root)
    run = run_folder or new_run_dir(spark, "stream_topic_counts")
    return stream.stream_topic_counts(_message_stream(t), t.topics(), f"{run}/counts", f"{run}/checkpoint")


# --- further dashboards -------------------------------------------------------------


def topic_keyword_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Posts hitting each topic together with each watched keyword, and their sentiment."""
    t = TableSet(spark, root)
    return summaries.topic_keyword_matrix(t.posts(), t.scorer(), t.topics(), t.watch_keywords())


def account_daily_activity(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per account and UTC day: posts, keyword hits and sentiment."""
    t = TableSet(spark, root)
    return summaries.account_daily_activity(t.posts(), t.scorer(), keyword)


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The hashtags of each UTC day, ranked by their rise against the week before."""
    return summaries.trending_hashtags(TableSet(spark, root).posts())


def subscriber_matches(spark: SparkSession, root: str) -> DataFrame:
    """The posts that mention a term a subscriber tracks."""
    t = TableSet(spark, root)
    return flag_ops.subscriber_matches(t.posts(), t.read("term_subscriptions"))


def reconcile_posts_with_log(spark: SparkSession, root: str) -> DataFrame:
    """Which posts are missing, outdated or current against the message log."""
    t = TableSet(spark, root)
    return upsert.reconcile_posts(t.posts(), t.decoded_messages())


def topic_term_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Words that the posts of a topic use more often than others, as new terms for it."""
    t = TableSet(spark, root)
    return token_stats.topic_term_candidates(t.posts(), t.topics())


def _store(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """Writes DataFrames to a folder of this run of ``job`` and reads them back."""
    run, steps = new_run_dir(spark, job), count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{run}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return store


def mention_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by the rank of the accounts that mention them."""
    return influence.mention_influence(TableSet(spark, root).posts(), _store(spark, "mention_influence"))


def learned_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment of every post by a classifier that learns from the scored ones."""
    t = TableSet(spark, root)
    return learned.learned_sentiment(t.posts(), t.scorer())


def pseudonymous_posts(spark: SparkSession, root: str, secret: str | None = None, release: str | None = None) -> DataFrame:
    """The post table written to the folder ``release``, without post ids and account names.

    Runs with the same secret give the same pseudonyms. Without one, a new secret is used
    and kept nowhere, so no later run can match this release.
    """
    release = release or f"{new_run_dir(spark, 'pseudonymous_posts')}/posts"
    hidden = pseudonyms.pseudonymous_posts(TableSet(spark, root).posts(), secret or secrets.token_hex(32))
    hidden.write.parquet(release)
    return spark.read.schema(hidden.schema).parquet(release)


def sentiment_shift_words(spark: SparkSession, root: str) -> DataFrame:
    """The words that push each day's sentiment above or below that of the week before."""
    t = TableSet(spark, root)
    return token_stats.sentiment_shift_words(t.posts(), t.scorer())


def hashtag_associations(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that go together, so that whoever tracks one learns of the others."""
    return associations.hashtag_associations(TableSet(spark, root).posts(), _store(spark, "hashtag_associations"))
