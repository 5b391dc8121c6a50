"""Words and phrases that tell good documents from others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.operators.sizing import broadcast_if_small
from quarry.sources.tables import read_table

STOP_WORDS = ["the", "a", "an", "i", "he", "she", "they", "to", "of", "it", "from"]


def content_words(text: Column) -> Column:
    """Lower-cased words without digits, ASCII punctuation and stop words."""
    words = F.split(F.lower(F.regexp_replace(text, r"[0-9\p{Punct}]", " ")), r"\s+")
    return F.filter(words, lambda w: (w != "") & ~w.isin(STOP_WORDS))


def with_pairs(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.size(words))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following,
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, pairs))


def class_terms(docs: DataFrame, text: str, good: str) -> DataFrame:
    """Documents of both classes that hold each term, and a chi-square test of
    the term against the boolean column ``good``; 0 if either is constant.

    Counts per term are summed before they are shuffled, and no vocabulary
    leaves the executors.
    """
    totals = docs.agg(F.count("*").alias("n"), F.count_if(good).alias("good")).first()
    terms = docs.select(F.col(good).alias("is_good"), F.explode(with_pairs(content_words(F.col(text)))).alias("term"))
    counts = terms.groupBy("term").agg(F.count_if("is_good").alias("good_docs"), F.count_if(~F.col("is_good")).alias("other_docs"))
    n, a, b = F.lit(float(totals.n)), F.col("good_docs").cast("double"), F.col("other_docs").cast("double")
    c, d = float(totals.good) - a, float(totals.n - totals.good) - b
    return counts.withColumn("chi_square", F.coalesce(
        F.try_divide(n * (a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d)), F.lit(0.0)))


def run_document_quality_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of all documents whose quality is known."""
    labels = read_table(spark, folder, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    docs = read_table(spark, folder, "documents").where("text is not null").select("doc_id", "text")
    return class_terms(docs.join(broadcast_if_small(labels), "doc_id"), "text", "good")
