"""Corpus jobs over a folder of Parquet tables: ``documents`` and, where a model learns, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockroom.llm.bpe import decode_documents, encode_documents
from stockroom.llm.columns import held_out
from stockroom.llm.exact_dedup import exact_duplicates
from stockroom.llm.fingerprints import fingerprint_with_next
from stockroom.llm.language import identify_language, train_language_model
from stockroom.llm.mixing import mix_sources, word_count
from stockroom.llm.near_dedup import near_duplicates
from stockroom.llm.quality import grade_quality, train_quality_model
from stockroom.llm.resampling import resample
from stockroom.llm.secrets import scan_secrets
from stockroom.llm.signature_join import similar_documents
from stockroom.llm.substring_dedup import remove_repeated_passages
from stockroom.llm.toxicity import score_toxicity, train_toxicity_model


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, which every executor can open."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return identify_language(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the labels outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity_model(docs.join(labels, "doc_id")), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known format a document holds, and where all of them are."""
    found = scan_secrets(read(spark, folder, "documents"), ["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("novel"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of each document's token ids, and the digest of the text they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_documents(read(spark, folder, "documents"), tokenizer, keep=["doc_id"])
    return decode_documents(encoded, tokenizer).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def published_half(docs: DataFrame) -> Column:
    """The lower half of the range of ids counts as the published snapshot, the rest as the new batch."""
    ends = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= (0 if ends[0] is None else (ends[0] + ends[1]) // 2)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays."""
    docs = read(spark, folder, "documents")
    return exact_duplicates(docs, published_half(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, directly or through others."""
    return near_duplicates(read(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document: 0 unusable, 1 readable but toxic, 2 good.

    Learned from the labels outside the held-out fifth. ``selected`` marks texts
    that are more likely usable than not.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out()).select(
        "doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))
    graded = grade_quality(docs, train_quality_model(docs.join(labels, "doc_id")), ["doc_id"])
    return graded.select("doc_id", held_out().alias("held_out"), "expected_grade", "tail_chances",
                         F.coalesce(F.get("tail_chances", F.lit(0)) >= 0.5, F.lit(True)).alias("selected"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a mixture in which small sources are repeated up to twice, in training order."""
    docs = read(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count().alias("n_words"))
    return mix_sources(sized, repeat_limit=2.0, tokens=F.col("n_words"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of a half-replaced copy, and how alike these and the next document are."""
    found = fingerprint_with_next(read(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 50 or more words that an earlier one has."""
    kept = remove_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences, directly or through others."""
    return similar_documents(read(spark, folder, "documents"), percent=85, length=4)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark items."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=10, least_words=20)
