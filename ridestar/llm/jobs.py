"""The operators of this package, each applied to its whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.config import checkpoint_root, fresh_dir
from ridestar.llm import (
    copies,
    decontamination,
    language,
    mixing,
    passages,
    quality,
    simhash,
    toxicity,
    urls,
    warc,
    whitening,
)
from ridestar.llm.words import word_count
from ridestar.sources.tables import read_table


URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def held_out() -> Column:
    """The third of all documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents, labels.filter(~held_out()))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether it is kept."""
    checkpoint_root(spark)
    measures = quality.with_measures(read_table(spark, data_dir, "documents")).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.judge(measures).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash class of every document: 3-word shingles, at most 2 bits apart."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train_on(documents.filter(~held_out()))
    return language.identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from every document;
    sources weigh 3, 1 and 2 in turn."""
    sized = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mixing.mix_sources(sized, mixing.cycle_weights((3, 1, 2)), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat a passage of an earlier
    document, and a digest of the others."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = passages.remove_repeats(documents)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select(
        "doc_id",
        (word_count(F.col("text")) + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(words, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives, reads them back and lists the records."""
    path = fresh_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return archive_records(spark, path)


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``.  Length and digest are those of
    the payload that is there; revisits have none, so theirs are as stated."""
    there = F.col("record_type") == "response"
    return warc.read_warc(spark, path).select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        F.when(there, F.col("stored_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(there, F.col("stored_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components, each scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), most=16)


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return copies.find_copies(read_table(spark, data_dir, "documents"))
