"""Risk model for payments that remain pending."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from bunkhouse.analytics.money import stay_payments
from bunkhouse.sources.scratch import materialize_with_metric, scratch_folder
from bunkhouse.sources.tables import open_tables

CURRENT_YEAR_START = date(2025, 8, 1)

# Numeric features are binned so that similar payments aggregate into a single weighted training row.
PREDICTORS = {
    "study_program": "study_program",
    "room_type": "string(room_type_id)",
    "months_into_stay": "least(greatest(round(months_between(payment_month, trunc(assigned_from, 'month'))), 0), 12)",
    "amount_level": "round(ln(1 + amount_paid), 1)",
    "share_of_rent": "string(round(least(coalesce(try_divide(double(amount_paid), monthly_price), 1), 4) * 2))",
}
HASHED_COLUMNS = 4096


def predict_pending_payment(
    spark: SparkSession, data_dir: str, cutoff: date = CURRENT_YEAR_START
) -> DataFrame:
    """Score payments billed on or after ``cutoff`` with a logistic regression trained on earlier payments.

    Features are hashed, so an unseen category simply has no weight. If the training data is empty or has only one
    class, every payment gets the same Laplace-smoothed base rate.
    """
    tables = open_tables(spark, data_dir)
    payments = (
        stay_payments(tables)
        .join(
            tables["applications"].join(tables["students"], "student_id"),
            "application_id",
        )
        .join(tables["rooms"], "room_id")
        .selectExpr(
            "payment_id",
            "payment_month",
            "payment_status = 'Pending' AS is_pending",
            *(f"{expression} AS {name}" for name, expression in PREDICTORS.items()),
        )
    )
    history = payments.filter(col("payment_month") < cutoff)
    current = payments.filter(col("payment_month") >= cutoff)
    train_df = history.groupBy(
        *PREDICTORS, col("is_pending").cast("double").alias("label")
    ).count()
    label_counts = expr(
        "array(coalesce(sum(count * label), 0), coalesce(sum(count), 0))"
    )
    train_df, (num_pending, num_payments) = materialize_with_metric(
        train_df, "payment-cases", label_counts
    )
    if num_pending in (0, num_payments):
        return current.select(
            "payment_id",
            "is_pending",
            lit((num_pending + 1) / (num_payments + 2)).alias("risk"),
        )

    hasher = FeatureHasher(
        inputCols=list(PREDICTORS), outputCol="features", numFeatures=HASHED_COLUMNS
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(hasher.transform(train_df))
    # Save and reload the model to drop its training summary, which references the SparkSession and so cannot be
    # serialized to executors.
    model_path = scratch_folder(spark, "payment-risk-model")
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(current)
    )
    return scored.select(
        "payment_id", "is_pending", vector_to_array("probability")[1].alias("risk")
    )
