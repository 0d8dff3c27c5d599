"""Learning from the deal history: win likelihood of open deals and expected close dates.

Both jobs train on Spark: the win model is a Spark ML pipeline (indexers, one-hot
encoding, logistic regression, fitted with distributed tree aggregation), the close-date
forecast uses approximate percentiles of stage durations computed per stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.functions.parse import to_bool, to_float, to_int
from crmlake.plans import common, feed

# Categorical and numeric inputs of the win model. Stage and probability are left out:
# on closed deals they restate the outcome.
WIN_CATEGORIES = ["Type", "Account_Type__c", "RecordTypeId", "LeadSource", "Industry_Segment__c", "Product__c"]
CLOSED_STAGES = ("Closed Won", "Closed Lost")


def win_features(opps: DataFrame) -> DataFrame:
    """One row per opportunity with the model's inputs and the outcome of closed deals."""
    rows = opps.select(
        "Id", "IsClosed", "IsWon", "Amount", "Opportunity_Age__c", "Users_Total__c", "Competition_Present__c", "Created_From_Lead__c", *WIN_CATEGORIES
    ).dropDuplicates(["Id"])
    amount = to_float("Amount", "double")
    return rows.select(
        F.col("Id").alias("opportunity_id"),
        F.col("IsClosed").eqNullSafe("True").alias("closed"),
        F.when(F.col("IsWon") == "True", 1.0).otherwise(0.0).alias("label"),
        F.log1p(F.when(amount.isNotNull() & ~F.isnan(amount) & (amount > 0), amount).otherwise(0.0)).alias("log_amount"),
        F.coalesce(to_int("Opportunity_Age__c").cast("double"), F.lit(0.0)).alias("age"),
        F.coalesce(to_int("Users_Total__c").cast("double"), F.lit(0.0)).alias("users"),
        F.coalesce(to_bool("Competition_Present__c").cast("double"), F.lit(0.0)).alias("competition"),
        F.coalesce(to_bool("Created_From_Lead__c").cast("double"), F.lit(0.0)).alias("from_lead"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in WIN_CATEGORIES],
    )


def win_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in WIN_CATEGORIES]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in WIN_CATEGORIES], outputCols=[f"{c}_vec" for c in WIN_CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(
        inputCols=["log_amount", "age", "users", "competition", "from_lead", *[f"{c}_vec" for c in WIN_CATEGORIES]], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def opportunity_win_model(opps: DataFrame, seed: int = 7) -> DataFrame:
    """Fit on closed deals, score open ones: ``opportunity_id, win_probability``."""
    feats = win_features(opps)
    closed = feats.where("closed")
    model = win_pipeline().fit(closed)
    scored = model.transform(feats.where(~F.col("closed")))
    return scored.select("opportunity_id", vector_to_array("probability")[1].alias("win_probability"))


def opportunity_win_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return opportunity_win_model(common.opportunities(spark, folder))


def held_out_accuracy(opps: DataFrame, seed: int = 7, train_share: float = 0.8) -> tuple[float, float]:
    """Accuracy of the model on closed deals held out from training, and the share of the
    majority outcome among them (the accuracy of always guessing it)."""
    closed = win_features(opps).where("closed")
    train, test = closed.randomSplit([train_share, 1 - train_share], seed)
    model = win_pipeline().fit(train)
    pred = model.transform(test).select((F.col("prediction") == F.col("label")).cast("double").alias("ok"), "label")
    acc, won = pred.agg(F.avg("ok"), F.avg("label")).first()
    return float(acc or 0.0), float(max(won or 0.0, 1 - (won or 0.0)))


def stage_duration_forecast(history: DataFrame, current: DataFrame, as_of: str, accuracy: int = 1000) -> DataFrame:
    """Expected close date of each open opportunity.

    From the stage history: for every stage, the median time from entering that stage to
    entering a closed stage, over opportunities that did close. An open opportunity is
    expected to close that long after it entered its current stage (not before ``as_of``);
    a stage that is unknown, or that no closed opportunity went through, gives no date.
    """
    closed_at = history.where(F.col("stage_name").isin(*CLOSED_STAGES)).groupBy("opportunity_id").agg(F.min("modified_at").alias("closed_at"))
    entered = history.join(closed_at, "opportunity_id").where(F.col("modified_at") < F.col("closed_at"))
    to_close = (F.unix_micros("closed_at") - F.unix_micros("modified_at")) / 86_400_000_000.0
    per_stage = entered.groupBy("stage_name").agg(
        F.percentile_approx(to_close, 0.5, accuracy).alias("median_days_to_close"), F.count(F.lit(1)).alias("observations")
    )
    latest = history.groupBy("opportunity_id", "stage_name").agg(F.max("modified_at").alias("entered_at"))
    open_deals = current.where(F.coalesce(~F.col("stage_name").isin(*CLOSED_STAGES), F.lit(True)))
    joined = open_deals.join(latest, ["opportunity_id", "stage_name"], "left").join(per_stage, "stage_name", "left")
    start = F.coalesce(F.col("entered_at"), F.col("modified"))
    expected = F.date_add(F.to_date(start), F.ceil(F.col("median_days_to_close")).cast("int"))
    return joined.select(
        "opportunity_id",
        "stage_name",
        start.alias("entered_stage_at"),
        F.col("median_days_to_close"),
        F.when(expected.isNotNull(), F.greatest(expected, F.lit(as_of).cast("date"))).alias("expected_close"),
    )


def stage_duration_forecast_job(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    updates = feed.feed(spark, folder)
    history = feed.opportunity_stage_history(updates)
    state, _ = feed.upsert_opportunity_updates(updates)
    current = feed.opportunity_snapshot_merge(common.opportunities(spark, folder), state)
    return stage_duration_forecast(history, current, common.run_date(spark, as_of))


