"""The corpus jobs with production settings, each ``(spark, raw_root) -> DataFrame`` over whole tables.

They return one digest row per document or page; the modules they call return
the texts, spans and files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    collocations,
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    licenses,
    ngram_model,
    packing,
    page_text,
    repeats,
    token_counts,
    warc,
)
from .tokens import tokenizer_path

#: Documents of more tokens than this need cutting for the models in use.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: str = "doc_id", folds: int = 5):
    """The fold of a document, from its id alone, to keep some documents out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its predicted language; fold 0 is never learned from."""
    documents = _table(spark, root, "documents")
    model = language.train_language_model(documents.where(fold() != 0))
    told = language.identify_languages(documents.select("doc_id", "text"), model)
    return told.select("doc_id", (fold() == 0).alias("held_out"), language.LANG, F.col(language.SCORE).alias("score"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items and whether that contaminates it."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    marked = decontamination.mark_benchmark_passages(documents, _table(spark, root, "benchmark"))
    items = F.col(decontamination.ITEMS)
    return marked.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat an earlier document and a digest of what is left."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    left = repeats.remove_repeated_passages(documents)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(repeats.KEPT, 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its size in bytes and tokens and whether it exceeds the token limit."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer_path("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the packed training sequences."""
    pieces = packing.cut_into_pieces(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packing.pack_sequences(pieces)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its fingerprint and how near those of an edited copy and of the next document are."""
    return fingerprints.compare_with_edits(_table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_text(_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page as WARC records and report, from the archives, how each is stored."""
    return warc.archive_round_trip(_table(spark, root, "pages"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the class of near duplicates it belongs to and how many it is linked with."""
    return jaccard_join.near_duplicate_classes(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its log10 probability under an n-gram model that never learns from fold 1."""
    scored, n_train = ngram_model.score_texts(_table(spark, root, "documents"), fold() != 1)
    return scored.select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score"
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that belong together most, per language."""
    return collocations.mine_collocations(_table(spark, root, "documents"))


def license_scans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the licenses and rights notices it names and how sure the surest is."""
    scanned = licenses.scan_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    place, phrase_labels = F.col(f"{licenses.PHRASES_FOUND}.word"), F.col(f"{licenses.PHRASES_FOUND}.label")
    all_labels = F.array_union(phrase_labels, F.col(f"{licenses.LICENSES}.label"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(place).cast("long").alias("n_base"),
        F.array_min(place).alias("first_word"),
        F.array_max(place).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(phrase_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(all_labels), ",").alias("labels"),
        F.coalesce(F.array_max(f"{licenses.LICENSES}.certainty"), F.lit(0.0)).alias("score"),
    )
