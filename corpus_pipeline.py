"""Prepare a document corpus for training: filter, deduplicate and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import best_fit, language, passage_quality, repeated_passages, simhash_groups
from podium.session import new_job_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality."""
    model = passage_quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(passage_quality.quality_score(model) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, those whose language stays in doubt, and those in none of the known languages.

    If no language can be learned, all documents with letters stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Packed into one column, the documents may have columns of any names.
    found = language.identify(docs.select(F.struct("*").alias("row")), model, "row.text",
                              declared=F.col("row.lang"), host=F.col("row.source"))
    return found.where("confidence >= 0.5 AND usual").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    return simhash_groups.drop_near_copies(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds too."""
    report = "_".join(["repeats", *docs.columns])  # longer than any column's name
    kept = repeated_passages.remove_repeats(docs, report=report).drop(report)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return best_fit.pack(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage over the documents of `folder`; each stage's table stays in the job's folder."""
    job = new_job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{job}/{step}")
        docs = spark.read.parquet(f"{job}/{step}")
    return docs
