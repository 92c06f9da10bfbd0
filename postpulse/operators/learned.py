"""A text classifier that learns sentiment from the posts the word lists score.

Most posts hold no listed word and score 0. The posts with another score are examples
for a logistic regression on their words, which then classes every post from its text.
Training runs on the cluster. Equal texts are one weighted example, so that a text
repeated on very many posts costs no more than one.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from .scoring import with_score

#: Words are hashed to so many features.
FEATURES = 1 << 18
#: One in so many distinct texts is held out.
HELD_OUT = 5
#: Ways to hold texts out, of which the one nearest to its share of posts is taken.
DEALS = 16
_WORDS, _VECTOR = "__words", "__vector"


def _dealt(deal: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(deal), "text"), F.lit(HELD_OUT)) == 0


def choose_deal(examples: DataFrame) -> int:
    """The way to hold out texts that leaves out nearest to one in ``HELD_OUT`` examples.

    A text that many examples share can make any one way hold out far too many.
    """
    total, *held = examples.agg(F.sum("n"), *(F.sum(F.when(_dealt(d), F.col("n")).otherwise(0)) for d in range(DEALS))).head()
    return min(range(DEALS), key=lambda d: abs(held[d] - total / HELD_OUT)) if total else 0


def learned_sentiment(posts: DataFrame, scorer) -> DataFrame:
    """(id, text, score, held_out, predicted, probability) for every post with tokens.

    Posts with a score other than 0 are examples; ``held_out`` marks those that are never
    learnt from. ``probability`` is that the post is positive. If there is nothing to
    learn from, it is 0.5 and the post counts as positive.
    """
    scored = with_score(posts.select("id", "text"), scorer, scored="__scored").where(F.col("__scored"))
    examples = (
        scored.where(F.col("score") != 0).groupBy("text", (F.col("score") > 0).cast("double").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    deal = choose_deal(examples)
    words = HashingTF(inputCol=_WORDS, outputCol=_VECTOR, numFeatures=FEATURES)

    def with_vector(rows: DataFrame) -> DataFrame:
        return words.transform(rows.withColumn(_WORDS, tokens("text")))

    learnt = with_vector(examples.where(~_dealt(deal))).withColumn("weight", F.col("n").cast("double"))
    result = scored.withColumn("held_out", (F.col("score") != 0) & _dealt(deal))
    if learnt.isEmpty():
        result = result.withColumn("probability", F.lit(0.5))
    else:
        model = LogisticRegression(featuresCol=_VECTOR, labelCol="label", weightCol="weight", regParam=0.001, maxIter=30,
                                   probabilityCol="__probability", predictionCol="__predicted", rawPredictionCol="__raw").fit(learnt)
        result = model.transform(with_vector(result)).withColumn("probability", vector_to_array("__probability")[1])
    predicted = F.when(F.col("probability") >= 0.5, "positive").otherwise("negative")
    return result.select("id", "text", "score", "held_out", predicted.alias("predicted"), "probability")
