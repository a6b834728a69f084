"""Models: held-out quality on disjoint train and test sets, and sane outputs."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stockroom.plans import models
from stockroom.plans.inputs import Inputs


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_payment_failure_auc_on_held_out_invoices(spark, large_dir, tmp_path):
    scored = models.payment_failure_model(spark, large_dir, str(tmp_path / "model"))
    assert os.path.isdir(tmp_path / "model")
    labels = Inputs(spark, large_dir).billing.select(
        "billing_id", (F.col("status") == "failed").cast("double").alias("label"))
    ev = scored.join(labels, "billing_id")
    assert ev.where(~models.is_test_invoice()).count() == 0
    assert scored.where((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).count() == 0
    failed = ev.where(F.col("label") == 1).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_failed", labelCol="label").evaluate(ev)
    assert failed < 200 or auc >= 0.65


def test_category_accuracy_on_held_out_products(spark, large_dir, tmp_path):
    pred = models.product_category_classifier(spark, large_dir, str(tmp_path / "model"))
    truth = models.product_texts(Inputs(spark, large_dir)).select("product_id", "category")
    joined = pred.join(truth, "product_id")
    assert pred.where(F.substring("product_id", -1, 1) != "7").count() == 0
    assert pred.where(~F.col("predicted_category").isin(*models.CATEGORIES)).count() == 0
    accuracy = joined.where(F.col("category") == F.col("predicted_category")).count() / joined.count()
    assert accuracy >= 0.75


def test_other_models_give_sane_outputs(spark, small_dir, tmp_path):
    seg = models.customer_segments_kmeans(spark, small_dir, model_folder=str(tmp_path / "k"))
    assert seg.select("segment").distinct().count() <= 5
    assert seg.count() == Inputs(spark, small_dir).sales.select("customer_id").distinct().count()
    fc = models.demand_forecast_weekly(spark, small_dir)
    assert fc.where(F.col("forecast_units") < 0).count() == 0 and fc.count() > 0
    recs = models.product_recommendations(spark, small_dir, model_folder=str(tmp_path / "r")).cache()
    bought = Inputs(spark, small_dir).sales.select("customer_id", "product_id").distinct()
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_id").count().where(F.col("count") > 10).count() == 0
    churn = models.customer_churn_model(spark, small_dir, model_folder=str(tmp_path / "c"))
    assert churn.where((F.col("p_churn") < 0) | (F.col("p_churn") > 1)).count() == 0


@pytest.mark.parametrize("model", [models.customer_segments_kmeans, models.customer_churn_model, models.payment_failure_model])
def test_scoring_reads_written_features_not_raw_sales(spark, small_dir, tmp_path, model):
    files = model(spark, small_dir, model_folder=str(tmp_path / "model")).inputFiles()
    assert files and not any("sales_raw" in f for f in files)


def test_recommendations_are_the_best_new_products_across_blocks(spark, monkeypatch):
    """Factors and purchases are made up for the test."""
    for name, size in [("CUSTOMER_BLOCK", 16), ("PRODUCT_BLOCK", 64), ("PRODUCTS_AT_ONCE", 16)]:
        monkeypatch.setattr(models, name, size)
    random = np.random.default_rng(1)
    customers, products = random.normal(size=(40, 4)).astype("float32"), random.normal(size=(150, 4)).astype("float32")
    bought = {(u, i) for u in range(40) for i in np.argsort(-customers[u] @ products.T)[:u * 3:2].tolist()} | {(0, 5)}
    factors = lambda rows: spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "id int, features array<float>")
    found = models.recommend_new(factors(customers), factors(products), spark.createDataFrame(list(bought), "user int, item int"), 5)
    lists = {}
    for r in found.orderBy("user", "rank").collect():
        lists.setdefault(r["user"], []).append(r["item"])
    assert lists == {u: [i for i in np.argsort(-customers[u] @ products.T).tolist() if (u, i) not in bought][:5] for u in range(40)}
