"""Word-list sentiment as column expressions.

A post's score is the sum of its token polarities divided by its number of
tokens, empty tokens included, so it lies in [-1, 1]. A token's polarity is
+1 when it equals a positive entry exactly, else -1 when it equals a negative
entry, else 0; tokens keep case and punctuation.

Word lists are small, fixed dimension tables. When a list is within a checked
size bound it is turned into two hashed literal sets (Spark plans a long
``isin`` as a hash set), so scoring is a per-row projection with no shuffle
and no join. Beyond the bound the operators in ``postpulse.operators.scoring``
fall back to an equi-join against the lexicon table instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sqltext import quoted, sql_string


# Largest lexicon held as plan literals; larger lexicons are joined instead.
DEFAULT_MAX_LITERAL_WORDS = 50_000


@dataclass(frozen=True)
class LiteralLexicon:
    """Positive and negative entries as plain sets; a word is in at most one.

    Polarity tests are emitted as one SQL expression with two ``IN`` lists,
    which the optimizer turns into hash-set lookups; building them as one
    expression keeps plan construction to a single call however long the
    lists are.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    def polarity_sql(self, token_sql: str) -> str:
        parts = ["CASE"]
        if self.positive:
            parts.append(f"WHEN {token_sql} IN ({', '.join(map(sql_string, self.positive))}) THEN 1")
        if self.negative:
            parts.append(f"WHEN {token_sql} IN ({', '.join(map(sql_string, self.negative))}) THEN -1")
        parts.append("ELSE 0 END")
        return " ".join(parts)

    def polarity(self, token_column: str) -> Column:
        """Polarity of the token held in the named string column."""
        return F.expr(f"CAST({self.polarity_sql(quoted(token_column))} AS INT)")

    def polarity_sum(self, tokens_column: str) -> Column:
        """Sum of polarities over the named array-of-tokens column."""
        return F.expr(f"aggregate({quoted(tokens_column)}, 0, (acc, t) -> acc + {self.polarity_sql('t')})")


class Scorer:
    """Scores tokens against a word-to-polarity lexicon.

    ``lexicon`` is a DataFrame of (word string, polarity int) with one row per
    word, as built by :func:`postpulse.sources.lexicon.scoring_lexicon`. At most
    ``max_literal_words + 1`` rows are fetched to decide whether the lexicon
    fits the literal path; nothing larger ever reaches the Spark driver.
    """

    def __init__(self, lexicon: DataFrame | Callable[[], DataFrame], max_literal_words: int = DEFAULT_MAX_LITERAL_WORDS,
                 literal: LiteralLexicon | None = None, probe: bool = True):
        self._lexicon = lexicon
        self.literal = literal
        if literal is None and probe:
            rows = self.lexicon.select("word", "polarity").limit(max_literal_words + 1).collect()
            if len(rows) <= max_literal_words:
                positive = tuple(sorted(r.word for r in rows if r.polarity > 0))
                negative = tuple(sorted(r.word for r in rows if r.polarity < 0))
                self.literal = LiteralLexicon(positive, negative)

    @property
    def lexicon(self) -> DataFrame:
        """The (word, polarity) table; built on first use when given lazily."""
        if callable(self._lexicon):
            self._lexicon = self._lexicon()
        return self._lexicon

    @classmethod
    def from_word_lists(cls, positive: DataFrame, negative: DataFrame,
                        max_literal_words: int = DEFAULT_MAX_LITERAL_WORDS) -> Scorer:
        """Build a scorer straight from the two word lists (column ``word``).

        Both lists are lower-cased by Spark and fetched in one bounded scan,
        with no shuffle; repeats are merged on the driver. Lists beyond the
        bound leave the scorer on the join path.
        """
        from ..sources.lexicon import scoring_lexicon

        def lexicon() -> DataFrame:
            return scoring_lexicon(positive, negative)

        both = positive.select(F.lower("word").alias("w"), F.lit(True).alias("pos")).unionByName(
            negative.select(F.lower("word").alias("w"), F.lit(False).alias("pos"))
        )
        rows = both.where(F.col("w").isNotNull()).limit(2 * max_literal_words + 1).collect()
        pos = {r.w for r in rows if r.pos}
        neg = {r.w for r in rows if not r.pos} - pos
        if len(rows) > 2 * max_literal_words or len(pos) + len(neg) > max_literal_words:
            return cls(lexicon, max_literal_words, probe=False)
        return cls(lexicon, max_literal_words, literal=LiteralLexicon(tuple(sorted(pos)), tuple(sorted(neg))))

    @property
    def is_literal(self) -> bool:
        return self.literal is not None


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
