"""Additive group effects, fitted with aggregations and joins.

Effects are stored in a DataFrame. This suits high-cardinality factors that grow with the data, such as staff members
or cities, which would not fit in a model's coefficient vector.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bunkhouse.sources.scratch import materialize


def add_effects(
    df: DataFrame, factors: Sequence[Sequence[str]], shrinkage: float
) -> DataFrame:
    """For each factor in turn, add the group's mean residual (``label - estimate``) to ``estimate``.

    Rows with a null label are scored but excluded from fitting. Each mean is shrunk toward zero by a pseudo-count of
    ``shrinkage`` zero-residual rows, so small groups get a small adjustment and unseen groups get none.
    """
    effect = F.sum(col("label") - col("estimate")) / (count("*") + shrinkage)
    for factor in factors:
        effects = (
            df.dropna(subset=["label"]).groupBy(*factor).agg(effect.alias("effect"))
        )
        joined = df.join(materialize(effects, "effects"), list(factor), "left")
        df = joined.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
            "effect"
        )
    return df


def add_trait_effects(
    df: DataFrame, traits: DataFrame, key: str, model_col: str, shrinkage: float
) -> DataFrame:
    """Like :func:`add_effects`, but for a multi-valued factor: each ``key`` has any number of ``trait`` rows.

    A trait's effect is the shrunk mean residual of its rows. Summing the effects of correlated traits would
    overcorrect, so the sum is rescaled by least squares. A separate model is fitted per value of ``model_col``.
    """
    residuals = df.withColumn("error", expr("label - estimate"))
    trait_rows = residuals.select(key, model_col, "error").join(traits, key)
    effects = trait_rows.groupBy(model_col, "trait").agg(
        (F.sum("error") / (count("error") + shrinkage)).alias("effect")
    )
    effect_sums = (
        trait_rows.join(effects, [model_col, "trait"])
        .groupBy(key, model_col)
        .agg(F.sum("effect").alias("pull"))
    )
    joined = materialize(
        residuals.join(effect_sums, [key, model_col], "left").fillna(0, ["pull"]),
        "pulls",
    )
    slope = "covar_pop(error, pull) / (var_pop(pull) + 1e-9)"
    coefficients = expr(f"{slope} AS slope"), expr(
        f"avg(error) - {slope} * avg(pull) AS shift"
    )
    fitted = joined.join(
        joined.dropna(subset=["error"]).groupBy(model_col).agg(*coefficients),
        model_col,
        "left",
    )
    return fitted.withColumn(
        "estimate", expr("estimate + coalesce(shift + slope * pull, 0)")
    ).select(df.columns)
