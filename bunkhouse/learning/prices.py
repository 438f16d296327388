"""Room price estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr

from bunkhouse.analytics.features import feature_bridge
from bunkhouse.learning.effects import add_effects, add_trait_effects
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import Tables, open_tables

NUM_FOLDS = 5
SHRINKAGE = 3

# Each pass fits its factors in order, then the room features. The second pass refines the first and adds
# finer-grained factors.
BACKFITTING_PASSES = (
    (["room_type_id"], ["city"], ["floor_number"]),
    (["room_type_id"], ["capacity"], ["city"], ["city", "district"]),
)


def _build_cv_folds(tables: Tables) -> DataFrame:
    """Return one row per room and ``held_out`` fold. ``label`` is the log price, or null if held out or unpriced.

    The initial ``estimate`` is the mean of each fold's training labels; ``lowest`` and ``highest`` are their bounds.
    """
    rooms = tables["rooms"].join(
        tables["dormitories"].select("dormitory_id", "city", "district"), "dormitory_id"
    )
    fold_exprs = (
        f"pmod(xxhash64(room_id), {NUM_FOLDS}) AS fold",
        f"explode(sequence(0, {NUM_FOLDS - 1})) AS held_out",
    )
    label = expr("IF(monthly_price > 0 AND fold != held_out, ln(monthly_price), NULL)")
    folds = rooms.selectExpr("*", *fold_exprs).withColumn("label", label)
    label_stats = (
        avg("label").alias("estimate"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    return folds.join(
        broadcast(folds.groupBy("held_out").agg(*label_stats)), "held_out"
    )


def estimate_room_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair monthly price for every room, to identify mispriced rooms.

    Room type, capacity, floor, city, district and each feature have a multiplicative effect, with no limit on
    cardinality. Rooms are assigned to folds by id and predicted out of fold, so a room's price never leaks into its
    own estimate. Estimates are clipped to the training price range, and are 0 if no other fold has a priced room.
    """
    tables = open_tables(spark, data_dir)
    features = feature_bridge(tables).withColumnRenamed("feature_code", "trait")
    rooms = materialize(_build_cv_folds(tables), "blinded-rooms")
    for factors in BACKFITTING_PASSES:
        rooms = add_effects(
            rooms, [["held_out", *factor] for factor in factors], SHRINKAGE
        )
        rooms = add_trait_effects(
            materialize(rooms, "estimates"), features, "room_id", "held_out", SHRINKAGE
        )
        rooms = materialize(rooms, "estimates")
    return rooms.filter("fold = held_out").selectExpr(
        "room_id",
        "monthly_price",
        "coalesce(exp(least(greatest(estimate, lowest), highest)), 0) AS estimated_price",
    )
