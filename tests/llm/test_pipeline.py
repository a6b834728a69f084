"""The corpus pipeline end to end on small documents made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm.columns import among


def test_rows_are_looked_up_by_id_before_texts_are_shuffled(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    found = among(docs, docs.where("doc_id % 10 = 3"))
    assert found.where("doc_id % 10 = 3 and not _maybe").isEmpty()
    assert found.where("_maybe").count() < 110
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
