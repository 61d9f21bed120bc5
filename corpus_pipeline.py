"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, raw_root)`` and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import decontamination, jaccard_join, language, packing, repeats
from shelfline.llm.tokens import tokenizer_path
from shelfline.sources.tables import shared_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A language that fits a text no better than this is no identification.
LEAST_LANGUAGE_SCORE = 0.5


def _with_text(documents: DataFrame, text) -> DataFrame:
    """The documents with another text and its length."""
    return documents.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Drop documents that are in no known language; label the rest with the one they are in."""
    told = language.identify_languages(docs, language.train_language_model(docs))
    known = told.where((F.col(language.LANG) != language.UNKNOWN) & (F.col(language.SCORE) >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col(language.LANG)).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates; one without an id only if none has one.

    Different texts are different documents, even if they share an id or have none.
    """
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    classes = jaccard_join.near_duplicate_classes(rows, doc_id="row").select("row", jaccard_join.CLASS).distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.select("doc_id", "row").join(classes, "row").groupBy(jaccard_join.CLASS).agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row").dropDuplicates(["row"]).select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Take out passages that an earlier document holds; documents left without words go."""
    left = repeats.remove_repeated_passages(docs)
    touched = F.col(repeats.N_REMOVED) > 0
    left = left.where(~touched | (F.col(repeats.KEPT) != ""))
    return _with_text(left, F.when(touched, F.col(repeats.KEPT)).otherwise(F.col("text")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    marked = decontamination.mark_benchmark_passages(docs, spark.read.parquet(f"{raw_root}/benchmark.parquet"))
    return marked.where(~decontamination.is_contaminated()).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, raw_root: str) -> DataFrame:
    """Cut the documents into pieces and place these in training sequences."""
    return packing.pack_sequences(packing.cut_into_pieces(docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, raw_root: str) -> DataFrame:
    """Take the documents through all stages; each one's result stays in the cluster's shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{raw_root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, raw_root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
