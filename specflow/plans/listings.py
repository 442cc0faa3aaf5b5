"""Listing queries: preparation, target encoding, TF-IDF and a price error baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators import encoders, metrics
from specflow.plans.inputs import tables


def listing_prepare(spark: SparkSession, folder: str) -> DataFrame:
    return encoders.listing_prepare(*tables(spark, folder, "listing_train", "listing_test"))


def _condition_encoding(spark, folder):
    lt, le = tables(spark, folder, "listing_train", "listing_test")
    fit = lt.filter(F.col("price") > 0)
    enc, prior = encoders.target_encode_fit(fit, "item_condition_id", "price")
    return fit, le, enc, prior


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    fit, le, enc, prior = _condition_encoding(spark, folder)
    rows = (fit.select(F.lit("train").alias("role"), F.col("train_id").alias("listing_id"), "item_condition_id")
            .unionByName(le.select(F.lit("test").alias("role"), F.col("test_id").alias("listing_id"), "item_condition_id")))
    return encoders.target_encode_apply(rows, "item_condition_id", enc, prior).select(
        "role", "listing_id", "item_condition_id", "encoded")


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    fit, _le, enc, prior = _condition_encoding(spark, folder)
    scored = encoders.target_encode_apply(fit.select("price", "item_condition_id"), "item_condition_id", enc, prior)
    return metrics.regression_errors(scored, "price", "encoded")


def tfidf(spark: SparkSession, folder: str, max_features: int = 100000) -> DataFrame:
    prep = listing_prepare(spark, folder)
    is_fit = F.col("role") == "train"
    name = encoders.tfidf(prep, ["role", "listing_id"], "name_text", is_fit, n_max=1, max_features=max_features)
    text = encoders.tfidf(prep, ["role", "listing_id"], "text", is_fit, n_max=2, max_features=max_features)
    return (name.select("role", "listing_id", F.lit("name").alias("block"), "term", "weight")
            .unionByName(text.select("role", "listing_id", F.lit("text").alias("block"), "term", "weight")))


# Reference SQL (DuckDB) for the queries above.
LISTING_PREPARE_SQL = """
SELECT 'train' AS role, train_id AS listing_id,
  coalesce(name, '') || ' ' || coalesce(brand_name, '') AS name_text,
  coalesce(item_description, '') || ' ' || coalesce(name, '') || ' ' || coalesce(brand_name, '') || ' '
    || coalesce(category_name, '') AS text, item_condition_id, shipping, ln(1 + price) AS label
FROM listing_train WHERE price > 0
UNION ALL
SELECT 'test', test_id, coalesce(name, '') || ' ' || coalesce(brand_name, ''),
  coalesce(item_description, '') || ' ' || coalesce(name, '') || ' ' || coalesce(brand_name, '') || ' '
    || coalesce(category_name, ''), item_condition_id, shipping, NULL
FROM listing_test"""

_ENCODING = """
WITH fit AS (SELECT * FROM listing_train WHERE price > 0),
p AS (SELECT avg(price) AS prior FROM fit),
e AS (SELECT item_condition_id, CASE WHEN count(*) = 1 THEN any_value(prior)
        ELSE (1 / (1 + exp(-(count(*) - 1)))) * avg(price) + (1 - 1 / (1 + exp(-(count(*) - 1)))) * any_value(prior) END AS enc
      FROM fit, p WHERE item_condition_id IS NOT NULL GROUP BY item_condition_id)
"""

TARGET_ENCODE_SQL = _ENCODING + """
SELECT 'train' AS role, train_id AS listing_id, f.item_condition_id, coalesce(e.enc, p.prior) AS encoded
FROM fit f LEFT JOIN e USING (item_condition_id), p
UNION ALL
SELECT 'test', test_id, t.item_condition_id, coalesce(e.enc, p.prior)
FROM listing_test t LEFT JOIN e USING (item_condition_id), p"""

RMSE_SQL = _ENCODING + """, s AS (
  SELECT price, coalesce(e.enc, p.prior) AS pred FROM fit f LEFT JOIN e USING (item_condition_id), p)
SELECT count(*) AS n, sqrt(avg((price - pred) ^ 2)) AS rmse, sqrt(avg((ln(1 + price) - ln(1 + pred)) ^ 2)) AS rmsle
FROM s"""
