"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the dataset
folder, and returns documents with the same columns; the last returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.files import new_folder
from tallyframe.llm.languages import UNKNOWN, fit_languages, held_out_fold, text_language
from tallyframe.llm.line_quality import quality_score, train_line_quality
from tallyframe.llm.mixing import mix_sources
from tallyframe.llm.near_copies import near_duplicates
from tallyframe.llm.packing import pack_texts
from tallyframe.llm.word_columns import word_count
from tallyframe.sources.tables import read_table

LEAST_QUALITY = 0.5
LEAST_LANGUAGE_SHARE = 0.35  # below it, a text has no main language
COPY_SIMILARITY = 0.8  # from it, two texts are near copies


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad; trained on the labels outside the held-out third."""
    model = train_line_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out_fold(3, 1)))
    return docs.where(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a main language."""
    model = fit_languages(docs)
    found = docs.withColumn("_found", text_language(model, F.col("text")))
    return found.where((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SHARE)).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one of rows that are repeated whole."""
    copies = near_duplicates(docs, COPY_SIMILARITY).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so each source nears its target weight."""
    rows = docs.withColumns({"_members": F.array("source"), "_words": word_count(F.col("text"))})
    mix = mix_sources(rows, "_members", "_words").documents
    return mix.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in the training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder and reading it back."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
