"""From raw documents to packed training sequences, in five stages.

Toxic and poor documents go, one document of each group of near-duplicates
stays, personal data is replaced, and what is left is packed into sequences of
2,048 tokens.  Each stage reads what the one before has written, so a failed
run can go on from its last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beneflux.llm.forest import without_near_duplicates
from beneflux.llm.packing import pack_texts
from beneflux.llm.pii import without_private
from beneflux.llm.quality import without_poor
from beneflux.llm.tables import saved
from beneflux.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a string-kernel classifier, trained on the labels, doesn't take for toxic."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, judged by their form and their site."""
    return without_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return without_near_duplicates(docs)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return without_private(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
