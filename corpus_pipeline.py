"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the documents that the stage before it left and
the folder of input tables, and returns a table.  ``run`` writes every stage's
result as Parquet and reads it back for the next one, so a stage that is lost
starts again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm import decontamination, jobs, mixing, near_duplicates, token_files, toxicity
from recordforge.plans.jobs import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that are more likely toxic than not."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources towards the square root of their sizes, and shuffle."""
    return mixing.mix_sources(docs, mixing.source_rates(docs), seed=1)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into token files, all copies shuffled; returns what the files hold of each document."""
    folder = run_folder(spark, "corpus")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shuffled = F.xxhash64("doc_id", "copy_no", "text", F.lit(1))
    token_files.write_tokens(docs, folder, tokenizer, order=shuffled)
    return token_files.read_tokens(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
