"""From raw documents to token ids: language, exact copies, near copies, source mixture, tokens.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table.
Each stage works on all that the one before kept and is written to the shared
scratch folder; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.llm.bpe import encode_documents
from stockroom.llm.columns import among, held_out
from stockroom.llm.exact_dedup import exact_duplicates
from stockroom.llm.jobs import published_half, read, tokenizer_file
from stockroom.llm.language import identify_language, train_language_model
from stockroom.llm.mixing import mix_sources
from stockroom.llm.near_dedup import near_duplicates
from stockroom.sources.warehouse import stage


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be seen (no letters) and fills in a missing ``lang``.

    Without a labelled document there is nothing to learn from, and all stay.
    """
    model = train_language_model(docs.where(~held_out()), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    if not model.languages:
        return docs
    rest = [c for c in docs.columns if c not in ("text", "lang")]
    # The other columns travel in one, so that none can clash with the prediction.
    rows = docs.select(F.struct(*rest).alias("rest"), "text", "lang")
    found = identify_language(rows, model).where("lang_pred != 'und'")
    return found.select("rest.*", "text", F.coalesce("lang", "lang_pred").alias("lang")).select(*docs.columns)


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` keeps, each doc_id once; rows without a doc_id stay."""
    decisions = stage(decisions.where("doc_id is not null").select("doc_id", "kept"), "decisions")
    dropped = decisions.where("not kept").select("doc_id")
    rows = among(docs, dropped)
    stay = rows.where("not _maybe").unionByName(rows.where("_maybe").join(dropped, "doc_id", "left_anti")).select(*docs.columns)
    again = decisions.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not again.isEmpty():
        once = stay.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        stay = stay.join(again, "doc_id", "left_anti").unionByName(once)
    return stay.select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_duplicates(docs, published_half(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs, percent=80))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice."""
    return mix_sources(docs, repeat_limit=2.0).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    ids = encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep=["doc_id", "lang", "source"])
    return ids.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", in_known_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("mixture", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    docs = read(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
