"""Machine-learning jobs on Spark ML: invoice failure, product category, customer
segments, weekly demand, product recommendations and customer churn.

Training and scoring run as Spark ML pipelines on the cluster; models are
saved to the shared scratch folder (or a folder the caller names). Train and
test sets are split by a rule on the id, so they never mix and a rerun uses
the same split. Features are written down once, since every stage of a pipeline
reads them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import standardize
from stockroom.operators.history import current_versions, versions_at
from stockroom.operators.latest import latest_per_key
from stockroom.plans import params
from stockroom.plans.inputs import Inputs
from stockroom.session import new_folder
from stockroom.sources.warehouse import stage


# Customers and products that are scored against each other at a time, and the products of one step of that.
CUSTOMER_BLOCK, PRODUCT_BLOCK, PRODUCTS_AT_ONCE = 2048, 32768, 2048


def _save(model, spark: SparkSession, name: str, folder: str | None) -> str:
    path = folder or new_folder(spark, f"model-{name}")
    model.write().overwrite().save(path)
    return path


# -- invoice payment failure ---------------------------------------------------------

def invoice_features(inp: Inputs) -> DataFrame:
    """Per invoice with a final paid or failed status: label and features known at first delivery.

    Method, terms and amount come from the invoice's first delivered record;
    the basket (lines, units, products, gross, channel) from its clean sale lines.
    """
    raw = inp.raw("billing_raw").where(F.col("_corrupt_record").isNull() & F.col("billing_id").isNotNull())
    first = latest_per_key(
        raw.select("billing_id", (-F.unix_micros("_ingest_ts")).alias("_first"),
                   standardize("payment_method").alias("payment_method"), "terms", "amount"),
        ["billing_id"], [F.col("_first")]).drop("_first")
    labels = inp.billing.where(F.col("status").isin("paid", "failed")).select(
        "billing_id", (F.col("status") == "failed").cast("double").alias("label"))
    basket = inp.sales.where(F.col("billing_id").isNotNull()).groupBy("billing_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.countDistinct("product_id").alias("products"), F.sum("gross_amount").alias("lines_gross"),
        F.max(F.when(F.col("channel") == "store", 1.0).otherwise(0.0)).alias("in_store"))
    return (labels.join(first, "billing_id", "left").join(basket, "billing_id", "left")
            .fillna({"payment_method": "none", "terms": "none", "amount": 0.0, "lines": 0, "units": 0,
                     "products": 0, "lines_gross": 0.0, "in_store": 0.0})
            .withColumn("log_amount", F.log1p(F.greatest(F.col("amount"), F.lit(0.0))))
            .withColumn("method_terms", F.concat_ws("|", "payment_method", "terms")))


def is_test_invoice(billing_id: str = "billing_id"):
    """Held-out invoices: ids ending in 0 or 1."""
    return F.substring(F.col(billing_id), -1, 1).isin("0", "1")


def payment_failure_model(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Train a gradient-boosted classifier of invoice failure on training invoices; score the test invoices."""
    data = stage(invoice_features(Inputs(spark, tables_dir)), "invoices")
    cats = ["payment_method", "terms", "method_terms"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["amount", "log_amount", "lines", "units",
                                                                         "products", "lines_gross", "in_store"],
                                  outputCol="features"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=42))
    model = Pipeline(stages=stages).fit(data.where(~is_test_invoice()))
    _save(model, spark, "payment-failure", model_folder)
    scored = model.transform(data.where(is_test_invoice()))
    return scored.select("billing_id", vector_to_array("probability")[1].alias("p_failed"))


# -- product category from text -----------------------------------------------------

# The ten product categories a product can be labelled with.
CATEGORIES = ["Fiction", "Children's Books", "Science", "History", "Comics", "Board Games", "Puzzles", "Plush",
              "Building Sets", "Outdoor Toys"]


def product_texts(inp: Inputs) -> DataFrame:
    """Current product versions with their latest description and, where valid, their category label."""
    current = current_versions(inp.product_versions).select("product_id", "title", "category")
    described = latest_per_key(inp.products.select("product_id", "effective_from", "description"),
                               ["product_id"], [F.col("effective_from")]).drop("effective_from")
    return (current.join(described, "product_id", "left")
            .withColumn("text", F.concat_ws(" ", F.coalesce("title", F.lit("")),
                                            F.coalesce("description", F.lit(""))))
            .where(F.col("category").isin(*CATEGORIES)))


def product_category_classifier(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Learn category from title and description (TF-IDF, multinomial logistic regression);
    predict it for held-out products (ids ending in 7)."""
    data = product_texts(Inputs(spark, tables_dir))
    test = F.substring("product_id", -1, 1) == "7"
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    pipeline = Pipeline(stages=[
        labels,
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01,
                           family="multinomial"),
    ])
    model = pipeline.fit(data.where(~test))
    _save(model, spark, "product-category", model_folder)
    names = IndexToString(inputCol="prediction", outputCol="predicted_category",
                          labels=model.stages[0].labels)
    # Without the label indexer: a category that only held-out products have is no error.
    return names.transform(PipelineModel(model.stages[1:]).transform(data.where(test))).select("product_id", "predicted_category")


# -- customer segments ----------------------------------------------------------------

def customer_behaviour(sales: DataFrame, reference_day: str = "2025-01-01") -> DataFrame:
    """Spend, frequency, recency and channel mix per buying customer."""
    return sales.groupBy("customer_id").agg(
        F.sum("gross_amount").alias("monetary"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sale_date").alias("frequency"),
        F.datediff(F.lit(reference_day).cast("date"), F.max("sale_date")).alias("recency_days"),
        *[F.avg((F.col("channel") == c).cast("double")).alias(f"share_{c}") for c in ["store", "web", "app"]])


def customer_segments_kmeans(spark: SparkSession, tables_dir: str, k: int = 5,
                             model_folder: str | None = None) -> DataFrame:
    """Cluster buying customers into ``k`` behavioural segments (k-means on standardized features)."""
    feats = stage(customer_behaviour(Inputs(spark, tables_dir).sales).withColumn("log_monetary", F.log1p("monetary")), "customers")
    cols = ["log_monetary", "frequency", "recency_days", "share_store", "share_web", "share_app"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=42, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    _save(model, spark, "customer-segments", model_folder)
    return model.transform(feats).select("customer_id", "segment", "monetary", "frequency", "recency_days",
                                         "share_store", "share_web", "share_app")


# -- weekly demand forecast ------------------------------------------------------------

FORECAST_SCHEMA = "category string, channel string, week_start date, forecast_units double, fitted_on_weeks int"


def _holt_forecast(horizon: int, last_week: dt.date, alpha: float = 0.3, beta: float = 0.1):
    """Holt's linear exponential smoothing of one weekly series up to ``last_week``, projected ``horizon`` weeks ahead."""
    def fit(pdf):
        import pandas as pd
        pdf = pdf.sort_values("week_start")
        weeks = pd.date_range(pdf["week_start"].min(), last_week, freq="7D")
        units = pdf.set_index(pd.to_datetime(pdf["week_start"]))["units"].reindex(weeks, fill_value=0.0)
        level, trend = float(units.iloc[0]), 0.0
        for y in units.iloc[1:]:
            prev = level
            level = alpha * float(y) + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        last = weeks[-1]
        rows = [{"category": pdf["category"].iloc[0], "channel": pdf["channel"].iloc[0],
                 "week_start": (last + pd.Timedelta(days=7 * h)).date(),
                 "forecast_units": max(0.0, level + h * trend), "fitted_on_weeks": len(units)}
                for h in range(1, horizon + 1)]
        return pd.DataFrame(rows)
    return fit


def demand_forecast_weekly(spark: SparkSession, tables_dir: str, horizon: int = 4, as_of=params.AS_OF) -> DataFrame:
    """Forecast units per current product category and channel for the ``horizon`` weeks after the history.

    The history is every clean sale up to ``as_of`` whose day lies at most a year
    before its delivery, so that mistyped days start no series. All series run to
    the last week of the whole history. Weekly units are aggregated in Spark;
    each (category, channel) series, one row per week, is smoothed in its own
    pandas group.
    """
    inp = Inputs(spark, tables_dir)
    cat = current_versions(inp.product_versions).select("product_id", "category")
    delivered = F.to_date("_ingest_ts")
    sales = inp.sales.where((F.col("sale_date") < F.lit(as_of.date().isoformat()).cast("date"))
                            & F.col("sale_date").between(F.date_sub(delivered, 365), F.date_add(delivered, 1)))
    weekly = (sales.join(cat, "product_id", "left").fillna({"category": "unknown"})
              .groupBy("category", "channel", F.date_trunc("week", "sale_date").cast("date").alias("week_start"))
              .agg(F.sum("quantity").cast("double").alias("units")))
    last_week = weekly.agg(F.max("week_start")).first()[0]
    return weekly.groupBy("category", "channel").applyInPandas(_holt_forecast(horizon, last_week), FORECAST_SCHEMA)


# -- product recommendations -----------------------------------------------------------

def best_new_products(customers: pa.StructArray, products: pa.StructArray, n: int) -> pa.RecordBatch:
    """The ``n`` products with the greatest scores for each customer, without those bought already.

    Products are scored from the longest factors to the shortest, so a customer is
    done when not even the longest factor left could beat the products found.
    """
    matrix = lambda rows: rows.field("features").flatten().to_numpy().reshape(len(rows), -1)
    wanted, offered, ids = matrix(customers), matrix(products), products.field("id").to_numpy()
    bought = customers.field("bought")
    owner, owned = pc.list_parent_indices(bought).to_numpy(), bought.flatten().to_numpy()
    length = np.linalg.norm(offered, axis=1)
    order = np.argsort(-length, kind="stable")
    offered, ids, length = offered[order], ids[order], length[order]
    by_id = np.argsort(ids)
    place = by_id[np.minimum(np.searchsorted(ids, owned, sorter=by_id), len(ids) - 1)]
    owner, place = owner[ids[place] == owned], place[ids[place] == owned]
    reach = np.linalg.norm(wanted, axis=1) * 1.0001  # room for rounding
    scores = np.full((len(wanted), n), -np.inf, np.float32)
    found = np.full((len(wanted), n), -1, np.int32)
    for start in range(0, len(ids), PRODUCTS_AT_ONCE):
        open_ = np.flatnonzero(reach * length[start] >= scores.min(1))
        if not len(open_):
            break
        part = slice(start, start + PRODUCTS_AT_ONCE)
        new = np.full((len(wanted), len(ids[part])), -np.inf, np.float32)
        new[open_] = wanted[open_] @ offered[part].T
        here = (place >= start) & (place < start + PRODUCTS_AT_ONCE)
        new[owner[here], place[here] - start] = -np.inf
        rows = np.flatnonzero(new.max(1) > scores.min(1))
        both = np.hstack([scores[rows], new[rows]])
        best = np.argpartition(-both, n - 1, axis=1)[:, :n]
        held = np.hstack([found[rows], np.broadcast_to(ids[part], (len(rows), len(ids[part])))])
        scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(held, best, 1)
    row, column = np.nonzero(scores > -np.inf)
    return pa.RecordBatch.from_arrays([customers.field("id").take(pa.array(row)), pa.array(found[row, column]),
                                       pa.array(scores[row, column])], names=["user", "item", "score"])


def recommend_new(customers: DataFrame, products: DataFrame, bought: DataFrame, n: int) -> DataFrame:
    """(user, item, score, rank): the ``n`` best products by factors that each customer has not bought.

    ``customers`` and ``products`` hold dense ids and factors (id, features). Every block
    of customers meets every block of products and keeps only ``n`` of it for each customer.
    """
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return stage(rows.groupBy(F.floor(F.col("id") / size).alias("block")).agg(
            F.collect_list(F.struct(*rows.columns)).alias(name)).select(name), name)

    baskets = bought.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("bought"))
    pairs = blocks(customers.join(baskets, "id"), CUSTOMER_BLOCK, "customers").crossJoin(blocks(products, PRODUCT_BLOCK, "products"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column("customers"), batch.column("products")):
                yield best_new_products(one.values, other.values, n)

    found = pairs.mapInArrow(score, "user int, item int, score float")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def product_recommendations(spark: SparkSession, tables_dir: str, n: int = 10,
                            model_folder: str | None = None) -> DataFrame:
    """Top ``n`` products each customer has not bought yet, from implicit-feedback ALS factors.

    Customers and products get dense integer ids from the distributed
    ``number_rows``, so no id list is held on the driver.
    """
    from stockroom.operators.keys import number_rows
    sales = Inputs(spark, tables_dir).sales
    bought = stage(sales.groupBy("customer_id", "product_id").agg(F.sum("quantity").cast("float").alias("units")), "bought")
    dense = lambda key, out: stage(number_rows(bought.select(key).distinct(), [key], out, start=-1).withColumn(
        out, F.col(out).cast("int")), out)
    users, items = dense("customer_id", "user"), dense("product_id", "item")
    ratings = stage(bought.join(users, "customer_id").join(items, "product_id").select("user", "item", "units"), "ratings")
    als = ALS(userCol="user", itemCol="item", ratingCol="units", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.1, alpha=10.0, coldStartStrategy="drop", seed=42)
    model = als.fit(ratings)
    _save(model, spark, "product-recommendations", model_folder)
    top = recommend_new(model.userFactors, model.itemFactors, ratings, n)
    return top.join(users, "user").join(items, "item").select("customer_id", "rank", "product_id", "score")


# -- customer churn --------------------------------------------------------------------

def churn_features(sales: DataFrame, customers: DataFrame, until: dt.date) -> DataFrame:
    """Purchase and profile features of customers from their clean sales before ``until``."""
    before = sales.where(F.col("sale_date") < F.lit(until.isoformat()).cast("date"))
    feats = customer_behaviour(before, until.isoformat())
    first = before.groupBy("customer_id").agg(F.datediff(F.lit(until.isoformat()).cast("date"),
                                                         F.min("sale_date")).alias("tenure_days"))
    last90 = before.where(F.col("sale_date") >= F.date_sub(F.lit(until.isoformat()).cast("date"), 90)).groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("lines_90d"))
    return (feats.join(first, "customer_id").join(last90, "customer_id", "left").fillna({"lines_90d": 0})
            .join(customers.select("customer_id", "country"), "customer_id", "left").fillna({"country": "none"}))


def customer_churn_model(spark: SparkSession, tables_dir: str, horizon_days: int = 180,
                         model_folder: str | None = None, as_of=params.AS_OF) -> DataFrame:
    """Probability that each active customer buys nothing in the next ``horizon_days``.

    Trained on history: features up to a cutoff ``horizon_days`` before the
    last sale day and the country of that time, label = no purchase after the
    cutoff. Sales after ``as_of`` don't count. Scored on features up
    to the last sale day, for customers whose current version is active.
    """
    inp = Inputs(spark, tables_dir, as_of)
    sales = stage(inp.sales.where(F.col("sale_date") <= F.lit(as_of.date().isoformat()).cast("date"))
                  .select("customer_id", "sale_date", "gross_amount", "channel"), "sales")
    last_day = sales.agg(F.max("sale_date")).first()[0]
    cutoff = last_day - dt.timedelta(days=horizon_days)
    current = current_versions(inp.customer_versions)
    train = churn_features(sales, versions_at(inp.customer_versions, dt.datetime.combine(cutoff, dt.time())), cutoff)
    later = sales.where(F.col("sale_date") >= F.lit(cutoff.isoformat()).cast("date")).select("customer_id").distinct()
    train = stage(train.join(later.withColumn("_back", F.lit(1)), "customer_id", "left").withColumn(
        "label", F.col("_back").isNull().cast("double")), "customers")
    cols = ["monetary", "lines", "frequency", "recency_days", "share_store", "share_web", "share_app",
            "tenure_days", "lines_90d"]
    model = Pipeline(stages=[
        StringIndexer(inputCol="country", outputCol="country_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_i"], outputCols=["country_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=cols + ["country_v"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=42),
    ]).fit(train)
    _save(model, spark, "customer-churn", model_folder)
    active = current.where(F.col("is_active"))
    now = churn_features(sales, active, last_day + dt.timedelta(days=1)).join(
        active.select("customer_id"), "customer_id", "left_semi")
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("p_churn"),
                                       "recency_days", "frequency", "monetary")
