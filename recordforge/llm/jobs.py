"""Ready-made corpus jobs over a folder of parquet tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm import (
    decontamination,
    filter_audit,
    languages,
    legacy_archives,
    line_cleaning,
    mixing,
    near_duplicates,
    repeated_passages,
    shards,
    token_files,
    toxicity,
    url_rules,
    vector_codes,
)
from recordforge.plans.jobs import run_folder


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def held_out(folds: int, fold: int):
    """Whether a row is kept from training: by the checksum of its document id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


#: Which parts of the web this crawl may take.
CRAWL_RULES = [
    url_rules.address_rule("org/", "allow"),
    url_rules.address_rule("example.org/es/", "block"),
    url_rules.address_rule("example.org/en/1", "block"),
    url_rules.address_rule("com/fr/", "allow"),
    url_rules.address_rule("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict and deciding rule for the URL of every page: the crawl's address rules, else spam words."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    judged = url_rules.judge_urls(pages, [*CRAWL_RULES, *url_rules.SPAM_RULES])
    addresses = [r.text for r in CRAWL_RULES]
    return judged.select(
        "page_id", "host", "path", F.when(F.col("rule").isin(addresses), F.col("rule")).alias("rule"), "verdict",
        F.when(~F.col("rule").isin(addresses), F.col("rule")).alias("spam_word"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group every document with its near copies: 85 percent of three-word shingles in common."""
    return near_duplicates.near_duplicates(_documents(spark, tables), words=3, percent=85)


def shard_places(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shards.assign_shards(docs, 24, seed=1).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every document line by line and say which documents are worth keeping."""
    cleaned = line_cleaning.clean_lines(_documents(spark, tables).select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words", "clean_text"
    )


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix: every source at the square root of its size, all copies shuffled."""
    docs = _documents(spark, tables)
    return mixing.mix_sources(docs, mixing.source_rates(docs), seed=1)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of every document, learned from the labelled three quarters of them."""
    docs = _documents(spark, tables).select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(~held_out(4, 2)))
    found = languages.identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or with a few edits."""
    return decontamination.find_leaks(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of over 50 words that a document shares with others."""
    return repeated_passages.repeated_passages(_documents(spark, tables))


def token_files_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    folder = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_documents(spark, tables), folder, tokenizer)
    return token_files.read_tokens(spark, folder)


def toxicity_model(spark: SparkSession, docs: DataFrame, tables: str) -> toxicity.Model:
    """Learned from ``docs`` and the labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    return toxicity.fit(docs, labels.where(~held_out(5, 0)))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with the fifth of them that no label was learned from."""
    docs = _documents(spark, tables).select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, tables))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of eight parts for every usable embedding, with their errors and the codebooks' checksum."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    coded, codebooks = vector_codes.compress_vectors(vectors, keep=["label"], parts=8, entries=16, rounds=6)
    described = vector_codes.with_group_error(coded, "label", "label_error")
    return described.select("vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))


#: Filters of the audit beside repeated texts: too few words, few distinct ones, many capitals, any symbol.
AUDITED_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
}


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each source's documents, in all 120 orders."""
    measured = filter_audit.measure_texts(_documents(spark, tables), keep=["doc_id", "source"])
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    lost = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}
    counts = filter_audit.failure_counts(
        measured.join(labels, "doc_id", "left"), F.coalesce("source", F.lit("")), AUDITED_FILTERS, repeated="E", tallies=lost
    )
    return filter_audit.interactions(counts, "ABCDE", list(lost))


def archived_pages(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Convert ARC files (column ``path``) of numbered pages to WARC and describe every page from the new archives.

    A page's number is the header field X-Page-Id of its response.  Of pages
    with the same content, the one with the largest number keeps it.
    """
    folder = run_folder(spark, "warc")
    number = F.col("http")["x-page-id"].cast("bigint")
    legacy_archives.convert_archives(archives, folder, rank=number)
    read = legacy_archives.read_archives(spark, folder, payloads=False).where("type <> 'warcinfo'")
    pages = read.select(number.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "record_id", "refers_to").checkpoint()
    kept = pages.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"))
    # Spark takes both sides for as small as the list of archives they were read from, and would broadcast one.
    return pages.join(kept.hint("merge"), "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to"), "record_id"
    )
