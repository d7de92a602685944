"""From raw documents to training files, in five stages.

Each stage takes (spark, docs, data_dir) and works on all rows that the one before
it kept, written as Parquet in between.  All but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import decontamination, mixing, reports, simhash, token_files, toxicity
from vidpulse.llm.storage import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that a model learnt from all labels finds toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.score(docs, model)
    return scored.where(F.col("score") < reports.TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate component, the one with the least id."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that contain a benchmark item."""
    found = decontamination.with_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as the mix wants them; copies are rows of their own."""
    mixed = mixing.mix(docs, mixing.weights_in_order(docs, reports.SOURCE_WEIGHTS), budget=1.5, max_epochs=2.0)
    taken = mixed.where("repeats > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats"))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place and checksum in them."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(docs, path, reports.END_OF_TEXT)
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
