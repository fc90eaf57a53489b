"""From raw documents to token files: the stages of a training corpus.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import contamination, language, mixing, near_duplicates, tokens
from roadflow.llm.membership import not_listed
from roadflow.llm.tables import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set `lang` to the language found in the text; documents without a letter go.

    The languages are learned from the labels that are there.  Without any
    label nothing can be told, and all documents stay as they are.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("lang", language.identifier(spark, model)("text")["lang_pred"])
    return found.where(F.col("lang") != language.UNDETERMINED).select(*[f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group.

    Rows are told apart by a number, not by doc_id, so of rows that repeat a
    doc_id and its text one stays, and rows with different texts are judged one by
    one.  Texts without words have no duplicates and stay.
    """
    numbered = written(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "numbered")
    groups = near_duplicates.near_duplicates(numbered.select("doc_id", F.col("row")["text"].alias("text")))
    gone = written(groups.where("not kept").select("doc_id"), "near_duplicates")
    return not_listed(numbered, gone).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; rows without a doc_id stay, and rows that repeat one go together."""
    found = contamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return not_listed(docs, written(found.select("doc_id").distinct(), "contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as the mix of sources wants it, none to two times; a null source is one of its own."""
    return mixing.mixed_documents(docs, [5, 2, 1], share=1.5, max_epochs=2)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files of the corpus and list what they hold of each document; a null text has the end id alone."""
    return tokens.write_and_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus_{name}")
    return docs
