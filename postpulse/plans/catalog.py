"""Loading a dataset folder: one parquet table per name under a root path."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.sentiment import DEFAULT_MAX_LITERAL_WORDS, Scorer
from ..operators import flags
from ..operators.partitioning import spread_if_narrow
from ..operators.term_join import TermTable
from ..sources.lexicon import read_word_list, scoring_lexicon
from ..sources.messages import with_decoded_post
from ..sources.posts import typed_posts

# Defaults of the flagship report: the keyword to watch and the topic to flag.
DEFAULT_KEYWORD = "manchester"
DEFAULT_TOPIC = "football"


class TableSet:
    """The tables of one dataset folder, read lazily as ``{root}/{name}.parquet``.

    Small dimension tables (word lists, topic terms, watch keywords) are read
    through size-checked helpers; the post and message tables are only ever
    scanned by Spark.
    """

    def __init__(self, spark: SparkSession, root: str, max_literal_words: int = DEFAULT_MAX_LITERAL_WORDS,
                 spread_small_scans: bool = False, max_literal_terms: int = flags.MAX_TERMS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_literal_words = max_literal_words
        self.max_literal_terms = max_literal_terms
        self.spread_small_scans = spread_small_scans
        self._scorer: Scorer | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def scan(self, name: str) -> DataFrame:
        """Read a fact table. A table stored in fewer splits than the session
        has cores (a small table in one row group) is spread over the cores
        with a round-robin repartition; a large table is used as scanned, so
        at scale this adds nothing."""
        df = self.read(name)
        return spread_if_narrow(df) if self.spread_small_scans else df

    def is_narrow(self, name: str) -> bool:
        """True when a table is stored in fewer splits than the session has cores."""
        return self.read(name).rdd.getNumPartitions() < self.spark.sparkContext.defaultParallelism

    def posts(self) -> DataFrame:
        return typed_posts(self.scan("posts"))

    def messages(self) -> DataFrame:
        return self.scan("post_messages")

    def decoded_messages(self) -> DataFrame:
        return with_decoded_post(self.messages())

    def positive_words(self) -> DataFrame:
        return read_word_list(self.spark, self.path("positive_words"), fmt="parquet")

    def negative_words(self) -> DataFrame:
        return read_word_list(self.spark, self.path("negative_words"), fmt="parquet")

    def lexicon(self) -> DataFrame:
        return scoring_lexicon(self.positive_words(), self.negative_words())

    def scorer(self) -> Scorer:
        if self._scorer is None:
            self._scorer = Scorer.from_word_lists(self.positive_words(), self.negative_words(),
                                                  self.max_literal_words)
        return self._scorer

    def terms(self, topic: str = DEFAULT_TOPIC) -> tuple[str, ...] | TermTable:
        """The terms of one topic: a literal tuple, or a ``TermTable`` matched
        with joins when the topic has more terms than a plan should hold."""
        try:
            return flags.topic_terms(self.read("topic_terms"), topic, self.max_literal_terms)
        except flags.TooManyRows:
            return TermTable.of(self.read("topic_terms"), "topic", "term").for_label(topic)

    def topics(self) -> dict[str, tuple[str, ...]] | TermTable:
        """Every topic with its terms, literal or as a ``TermTable``."""
        try:
            return flags.terms_by_topic(self.read("topic_terms"), self.max_literal_terms)
        except flags.TooManyRows:
            return TermTable.of(self.read("topic_terms"), "topic", "term")

    def watch_keywords(self) -> tuple[str, ...] | TermTable:
        """The watched keywords, literal or as a ``TermTable`` (each keyword
        its own label)."""
        try:
            return flags.watch_keywords(self.read("watch_keywords"), self.max_literal_terms)
        except flags.TooManyRows:
            return TermTable.of(self.read("watch_keywords"), "keyword", "keyword")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it, else from the
    SparkContext's checkpoint directory. Only a local-mode session with
    neither set gets a fresh temporary folder of its own; a cluster session
    without a shared folder is an error, as executors could not see a
    machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "no shared work folder: set spark.checkpoint.dir for the cluster "
                "or call sparkContext.setCheckpointDir(...)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/postpulse/{job}-{uuid.uuid4().hex}"
