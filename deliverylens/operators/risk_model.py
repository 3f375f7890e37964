"""Late-delivery risk model: learn from delivered order items which order,
route, seller and product traits go with a late delivery, and score the items
of orders that are still open.

Only traits known before delivery are used (promised days, purchase month
and weekday, distance, same-state route, states, price, freight, weight and
volume, and the item count of the order), so the model can score open
orders.  Training is Spark ML logistic regression on the whole delivered
fact; classes are re-weighted because late rows are rare.

Every stage of the model reads the training rows anew.  Callers with a shared
folder pass a ``keep`` callback that writes them once, so that the items of
each order are brought together once and not for every reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.columns import haversine_km, try_parse_timestamp, whole_days

NUMERIC_FEATURES = [
    "estimated_delivery_days", "purchase_month", "purchase_weekday", "distance_km", "same_state",
    "price", "freight_value", "product_weight_g", "product_volume_cm3", "items_in_order",
]
CATEGORICAL_FEATURES = ["seller_state", "customer_state"]
OPEN_STATUSES = ["created", "approved", "invoiced", "processing", "shipped"]

Keep = Callable[[DataFrame], DataFrame]


def _not_kept(rows: DataFrame) -> DataFrame:
    return rows


def risk_features(rows: DataFrame) -> DataFrame:
    """Traits known at purchase time, from typed fact-like rows."""
    traits = rows.withColumns(
        {
            "purchase_month": F.month("order_purchase_timestamp").cast("double"),
            "purchase_weekday": F.dayofweek("order_purchase_timestamp").cast("double"),
            "distance_km": haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"),
            "same_state": (F.col("seller_state") == F.col("customer_state")).cast("double"),
            "product_volume_cm3": F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"),
            "estimated_delivery_days": F.col("estimated_delivery_days").cast("double"),
        }
    )
    # Counted last, so that finished traits are shuffled and not the columns they come from.
    return traits.withColumn("items_in_order", F.count(F.lit(1)).over(Window.partitionBy("order_id")).cast("double"))


def training_rows(fact: DataFrame, seed: int = 42) -> DataFrame:
    """What the model reads of each delivered item: traits, label and class weight.

    ``split`` deals the orders into 1,000 groups by a hash, so that whole orders can be held out.
    """
    late = F.col("is_late").cast("double")
    rate = fact.agg(F.avg(late).alias("_rate"))
    return risk_features(fact).crossJoin(F.broadcast(rate)).select(
        *NUMERIC_FEATURES, *CATEGORICAL_FEATURES,
        late.alias("label"),
        F.when(F.col("is_late"), 0.5 / F.col("_rate")).otherwise(0.5 / (1 - F.col("_rate"))).alias("weight"),
        (F.abs(F.xxhash64(F.col("order_id"), F.lit(seed))) % 1000).alias("split"),
    )


def open_rows(merged: DataFrame) -> DataFrame:
    """Items of orders that are not yet delivered, typed like the fact."""
    typed = merged.where(F.col("order_status").isin(OPEN_STATUSES) & F.col("order_item_id").isNotNull())
    typed = typed.withColumns(
        {
            "order_purchase_timestamp": try_parse_timestamp("order_purchase_timestamp"),
            "order_estimated_delivery_date": try_parse_timestamp("order_estimated_delivery_date"),
        }
    ).dropDuplicates(["order_id", "order_item_id"])
    typed = typed.withColumn(
        "estimated_delivery_days", whole_days("order_purchase_timestamp", "order_estimated_delivery_date")
    )
    return risk_features(typed)


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=NUMERIC_FEATURES, outputCols=[f"{c}_f" for c in NUMERIC_FEATURES], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_f" for c in NUMERIC_FEATURES], outputCol="numeric", handleInvalid="keep"
    )
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(
        inputCols=["numeric_scaled"] + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, scaler, features, model])


def _saved(spark: SparkSession, model_path: str) -> PipelineModel | None:
    """The first model whose save was finished, or None."""
    try:
        done = spark.read.schema("path string").json(f"{model_path}/finished-*").orderBy("path").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return PipelineModel.load(done["path"]) if done else None


def fit(train: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit the pipeline; with ``model_path``, reuse the model saved there.

    Every save has a folder of its own and is marked as finished afterwards, so
    a save that was cut short is never read and never in the way.
    """
    spark = train.sparkSession
    if model_path and (saved := _saved(spark, model_path)):
        return saved
    model = build_pipeline().fit(train)
    if model_path:
        attempt = uuid.uuid4().hex[:12]
        path = f"{model_path}/model-{attempt}"
        model.write().save(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.json(f"{model_path}/finished-{attempt}")
    return model


def holdout_auc(fact: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> float:
    """Area under the ROC curve on held-out delivered rows, split by order."""
    rows = training_rows(fact, seed)
    train = rows.where(F.col("split") >= int(test_fraction * 1000))
    test = rows.where(F.col("split") < int(test_fraction * 1000))
    scored = fit(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def score_open_orders(fact: DataFrame, merged: DataFrame, threshold: float = 0.5,
                      model_path: str | None = None, keep: Keep = _not_kept) -> DataFrame:
    """Late probability for each item of an open order."""
    model = fit(keep(training_rows(fact)), model_path)
    scored = model.transform(open_rows(merged))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "order_id", "order_item_id", "order_status", "seller_id", "seller_state", "customer_state",
        prob.alias("late_probability"),
        (prob >= threshold).alias("predicted_late"),
    )


def holdout_report(fact: DataFrame, test_fraction: float = 0.2, seed: int = 42, threshold: float = 0.5,
                   model_path: str | None = None, keep: Keep = _not_kept) -> DataFrame:
    """Quality of the risk model on delivered orders held out from training
    (split by a hash of the order id): area under the ROC and PR curves, and
    precision and recall at the scoring threshold."""
    rows = keep(training_rows(fact, seed))
    cut = int(test_fraction * 1000)
    train, test = rows.where(F.col("split") >= cut), rows.where(F.col("split") < cut)
    scored = fit(train, model_path).transform(test).withColumn(
        "_hit", vector_to_array(F.col("probability"))[1] >= threshold
    )
    roc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    late = F.col("label") == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(late, 1)).alias("test_late_rows"),
        F.count(F.when(F.col("_hit") & late, 1)).alias("_tp"),
        F.count(F.when(F.col("_hit"), 1)).alias("_flagged"),
    )
    return counts.select(
        "test_rows", "test_late_rows",
        F.lit(roc).alias("area_under_roc"), F.lit(pr).alias("area_under_pr"),
        F.try_divide(F.col("_tp").cast("double"), F.col("_flagged")).alias("precision"),
        F.try_divide(F.col("_tp").cast("double"), F.col("test_late_rows")).alias("recall"),
    )
