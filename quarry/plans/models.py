"""Models over the star schema: customer segments, revenue forecasts, repurchase propensity.

Features are built with DataFrame aggregations and the models are Spark ML
estimators or closed-form fits from grouped sums, so training data never
leaves the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import month_start
from quarry.plans.gold import gold_from_extracts
from quarry.plans.reports import report_customers
from quarry.session import load_time, shared_dir

RFM = ("recency", "frequency", "monetary")


def _log1p_positive(c: str) -> Column:
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def customer_segments(customer_report: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers with a dated order on log-scaled, standardized RFM values (k-means).

    The values are stored once, because scaling, clustering and labelling each read them.
    """
    shared_dir(customer_report.sparkSession)
    base = customer_report.where(F.col("last_order").isNotNull()).select(
        "customer_key", F.col("days_since_last").alias("recency"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary")).checkpoint()
    features = base.withColumns({f"_{c}": _log1p_positive(c) for c in RFM})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in RFM], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_key", "recency", "frequency", "monetary", F.col("segment").cast("int"))


def _month_index(c: str | Column) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 12 + F.month(d) - 1).cast("long")


def monthly_revenue_forecast(star: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue per category for the next ``horizon`` months: a linear trend plus a month-of-year level.

    The model is revenue = slope * month_index + level[calendar month], fitted
    by least squares per category. The slope is the within-month estimator
    (deviations from each calendar month's means), so trend and season are
    fitted jointly, and every sum it needs comes from grouped aggregations.
    Months without sales count as zero revenue between a category's first and
    last month. A calendar month without history takes the mean level. Sales
    whose product has no category name are not forecast.
    """
    monthly = (star.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
               .groupBy("category", month_start("order_date").alias("month"))
               .agg(F.sum(F.col("sales_amount").cast("double")).alias("revenue")))
    span = monthly.groupBy("category").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = span.select("category", F.explode(
        F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    history = (months.join(monthly, ["category", "month"], "left")
               .select("category", F.month("month").alias("calendar_month"),
                       F.coalesce("revenue", F.lit(0.0)).alias("y"),
                       _month_index("month").cast("double").alias("t")))
    per_month = history.groupBy("category", "calendar_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"))
    within = per_month.select(
        "category", (F.col("sty") - F.col("st") * F.col("sy") / F.col("n")).alias("wty"),
        (F.col("stt") - F.col("st") * F.col("st") / F.col("n")).alias("wtt"))
    trend = within.groupBy("category").agg(
        F.when(F.sum("wtt") > 0, F.sum("wty") / F.sum("wtt")).otherwise(F.lit(0.0)).alias("slope"))
    levels = per_month.join(trend, "category").select(
        "category", "calendar_month", "slope",
        (F.col("sy") / F.col("n") - F.col("slope") * F.col("st") / F.col("n")).alias("level"))
    mean_level = levels.groupBy("category").agg(F.avg("level").alias("mean_level"), F.first("slope").alias("slope"))
    future = (span.join(mean_level, "category")
              .select("category", "slope", "mean_level", F.explode(F.sequence(
                  F.add_months("_last", 1), F.add_months("_last", horizon),
                  F.expr("interval 1 month"))).alias("month"))
              .withColumn("calendar_month", F.month("month")))
    joined = future.join(levels.select("category", "calendar_month", "level"),
                         ["category", "calendar_month"], "left")
    return joined.select(
        "category", "month",
        (F.col("slope") * _month_index("month").cast("double")
         + F.coalesce(F.col("level"), F.col("mean_level"))).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"))


def _customer_days(fact: DataFrame) -> DataFrame:
    """Lines and revenue of each customer and order date, stored once for all features and labels.

    A customer has at most one row per calendar day here, so all of them can lie in one partition,
    and no later step moves them again.
    """
    shared_dir(fact.sparkSession)
    return (fact.where(F.col("order_date").isNotNull()).groupBy("customer_key", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales_amount").cast("double")).alias("revenue"))
            .repartition("customer_key").checkpoint())


def _customer_features(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Order-history features of each customer as known on ``cutoff`` (orders before it)."""
    day = F.lit(cutoff.isoformat()).cast("date")
    per_customer = days.where(F.col("order_date") < day).groupBy("customer_key").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("order_days"),
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monetary"))
    return per_customer.select(
        "customer_key",
        F.datediff(day, "_last").cast("double").alias("recency"),
        F.col("order_days").cast("double").alias("frequency"),
        "monetary",
        F.datediff(day, "_first").cast("double").alias("tenure"),
        F.col("lines").cast("double").alias("lines"))


def _labelled(days: DataFrame, cutoff: dt.date, window_days: int) -> DataFrame:
    """Features at ``cutoff`` and whether the customer ordered within ``window_days`` after it."""
    start = F.lit(cutoff.isoformat()).cast("date")
    end = F.date_add(start, window_days)
    buyers = (days.where((F.col("order_date") >= start) & (F.col("order_date") < end))
              .select("customer_key").distinct().withColumn("label", F.lit(1.0)))
    return (_customer_features(days, cutoff).join(buyers, "customer_key", "left")
            .fillna(0.0, subset=["label"]))


FEATURES = ("recency", "frequency", "monetary", "tenure", "lines")


def repurchase_propensity(fact: DataFrame, as_of: str, window_days: int = 90) -> tuple[DataFrame, float]:
    """Probability that each customer orders within ``window_days`` after the load date.

    A logistic regression learns from the history before an earlier cutoff
    (two windows back) and is validated on the next cutoff (one window back),
    whose outcomes are known. Returns the scores as of the load date and the
    held-out area under the ROC curve.
    """
    today = dt.date.fromisoformat(as_of[:10])
    train_cut = today - dt.timedelta(days=2 * window_days)
    valid_cut = today - dt.timedelta(days=window_days)
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in FEATURES]

    def prepared(df: DataFrame) -> DataFrame:
        return df.select("customer_key", *logs, *([F.col("label")] if "label" in df.columns else []))

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    days = _customer_days(fact)
    model = pipeline.fit(prepared(_labelled(days, train_cut, window_days)))
    validated = model.transform(prepared(_labelled(days, valid_cut, window_days)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(validated)
    current = _customer_features(days, today)
    scored = model.transform(prepared(current)).select(
        "customer_key", F.element_at(vector_to_array("probability"), 2).alias("propensity"))
    result = current.join(scored, "customer_key").select(
        "customer_key", F.col("recency").cast("int"), F.col("frequency").cast("long"),
        F.col("monetary").cast("long"), "propensity", F.lit(auc).alias("holdout_auc"))
    return result, auc


def customer_segments_kmeans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = gold_from_extracts(spark, source_dir)
    # Clusters depend on the order of rows, which follows from how sales meet their products.
    return customer_segments(report_customers(g.fact(products_sent=0), g.dim_customers, load_time(spark)))


def monthly_revenue_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_forecast(gold_from_extracts(spark, source_dir).star())


def repurchase_propensity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = gold_from_extracts(spark, source_dir).fact(products_sent=0)  # the same order of rows as for the segments
    return repurchase_propensity(fact, load_time(spark))[0]

