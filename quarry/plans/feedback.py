"""Route feedback by its words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.text import tokens
from quarry.operators.sizing import broadcast_if_small
from quarry.plans.coupons import FEEDBACK_TYPES, feedback_checked
from quarry.sources.tables import read_table


def word_weights(training: DataFrame) -> DataFrame:
    """For every word of the ``comment`` of training rows, how much it speaks
    for each ``type``: the log of its smoothed share of the type's words."""
    words = training.select("type", F.explode(tokens(F.col("comment"))).alias("word"))
    counts = words.groupBy("word").agg(*[F.count_if(F.col("type") == t).alias(t) for t in FEEDBACK_TYPES])
    sums = counts.agg(F.count("*").alias("words"), *[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in FEEDBACK_TYPES]).first()
    return counts.select("word", *[F.log((F.col(t) + 1) / F.lit(max(1, sums[t] + sums.words))).alias(t) for t in FEEDBACK_TYPES])


def route_feedback(requests: DataFrame) -> DataFrame:
    """Type and its probability for feedback that has a comment but no usable
    type, by naive Bayes over the words of feedback that has both.

    The model is a table of word weights. Comments are joined to it word by
    word; words that training rows don't have are skipped, and equal scores
    mean ``app``.
    """
    checked = feedback_checked(requests)
    training = checked.where("reject_reason is null").select("type", "comment")
    weights = word_weights(training)
    rows = {t: training.where(F.col("type") == t).count() for t in FEEDBACK_TYPES}
    open_ = checked.where("reject_reason = 'bad_type'").where(r"NOT coalesce(comment, '') RLIKE '^\\s*$'")
    words = (open_.select("request_id", F.explode_outer(tokens(F.col("comment"))).alias("word"))
             .groupBy("request_id", "word").agg(F.count("*").alias("n")))
    scored = words.join(broadcast_if_small(weights), "word", "left").groupBy("request_id").agg(*[
        (F.coalesce(F.sum(F.col("n") * F.col(t)), F.lit(0.0)) + math.log((rows[t] + 1) / (sum(rows.values()) + 2))).alias(t)
        for t in FEEDBACK_TYPES])
    lead = F.col("pass") - F.col("app")
    return scored.select("request_id", F.when(lead > 0, "pass").otherwise("app").alias("type"),
                         (1 / (1 + F.exp(-F.abs(lead)))).alias("probability"))


def run_feedback_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Routes of all feedback without a usable type."""
    return route_feedback(read_table(spark, folder, "pass_requests"))
