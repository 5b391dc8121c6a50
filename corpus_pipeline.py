"""From raw documents to a tokenised training corpus.

Each stage takes the documents that the one before it kept, and is written to
the shared folder before the next one starts, so a lost executor or a restart
costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.jaccard_join import keep_one_per_group
from quarry.llm.mixing import choose_corpus
from quarry.llm.passages import cut_repeated_passages
from quarry.llm.pieces import encode_documents
from quarry.llm.storage import saved
from quarry.llm.toxicity import drop_toxic
from quarry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; the documents stay."""
    cut = cut_repeated_passages(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards the target shares of the corpus."""
    return choose_corpus(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers."""
    return encode_documents(docs).select("row.doc_id", "row.source", "row.lang", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus_" + name.replace(" ", "_"))
    return docs
