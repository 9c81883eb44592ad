"""Turns the documents of a data folder into a training corpus, stage by stage.

Each stage takes (spark, documents, data_dir) and decides about every document
that the stage before it kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.llm import decontamination, language, mixing, passages, simhash
from ridestar.llm.words import word_count
from ridestar.sources.tables import read_table

# Documents whose best language has a lower probability are in no one language.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out texts without letters and those in no language that the corpus names."""
    model = language.train_on(documents)
    found = documents.select(F.struct("*").alias("document"), language.language_of(model)(F.col("text")).alias("found"))
    known = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, once."""
    groups = simhash.near_duplicates(documents, shingle=3, radius=2)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    left = documents.join(first, "doc_id", "left_semi").select(F.struct("*").alias("document"), copy.alias("number"))
    return left.filter("number = 1").select("document.*")


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has."""
    # Numbered names can't clash with the count of removed words.
    names = [c if c in ("doc_id", "text", "n_chars") else f"c{i}" for i, c in enumerate(documents.columns)]
    kept = passages.remove_repeats(documents.toDF(*names))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size.cast("long")).select(*names).toDF(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontamination.find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources weigh 3, 1 and 2 in turn."""
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.emit_copies(documents, mixing.mix_sources(sized, mixing.cycle_weights((3, 1, 2))))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_items", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus made of the folder's documents; every stage is written and read again."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
