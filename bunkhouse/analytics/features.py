"""Room feature analytics. Features come from the room feed, as neither the store nor the warehouse persists them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from bunkhouse.analytics.money import stay_payments
from bunkhouse.functions.numbers import total
from bunkhouse.functions.text import split_distinct, sorted_string_agg
from bunkhouse.plans.star import with_feature_names
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import Tables, open_tables


def feature_bridge(tables: Tables) -> DataFrame:
    """Materialize the (``room_id``, ``feature_code``) bridge table from each stored room's latest delivery."""
    feed_rows = tables.lines("room").select("room_code", "load_date", "feature_codes")
    latest_loads = (
        feed_rows.groupBy("room_code")
        .agg(F.max("load_date").alias("load_date"))
        .join(tables["rooms"], "room_code")
    )
    latest_rows = feed_rows.join(latest_loads, ["room_code", "load_date"])
    pairs = latest_rows.select(
        "room_id", explode(split_distinct("feature_codes")).alias("feature_code")
    )
    return materialize(pairs.distinct(), "bridge-room-feature")


def room_features_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count and sorted feature names for each room that has features in the feed."""
    tables = open_tables(spark, data_dir)
    bridge = feature_bridge(tables)
    # Deriving a name requires a regex, so do it once per distinct feature instead of once per room.
    feature_names = with_feature_names(bridge.select("feature_code").distinct())
    return (
        bridge.join(materialize(feature_names, "feature-names"), "feature_code")
        .groupBy("room_id")
        .agg(
            count("*").cast("int").alias("feature_count"),
            sorted_string_agg("feature_name").alias("features"),
        )
        .join(tables["rooms"], "room_id")
        .join(tables["room_types"], "room_type_id")
        .select("room_code", "room_type_name", "feature_count", "features")
    )


def revenue_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum room revenue per feature, both in full and split evenly across a room's features to avoid double counting."""
    tables = open_tables(spark, data_dir)
    bridge = feature_bridge(tables)
    room_revenue = (
        stay_payments(tables)
        .groupBy("room_id")
        .agg(total("amount_paid").alias("revenue"))
    )
    rooms = bridge.groupBy("room_id").count().join(room_revenue, "room_id", "left")
    # Use decimals for deterministic totals; floating-point sums depend on the order of addition.
    shares = rooms.selectExpr(
        "room_id",
        "revenue",
        "CAST(coalesce(revenue, 0) / count AS decimal(28,14)) AS share",
    )
    return (
        bridge.join(materialize(shares, "room-shares"), "room_id")
        .groupBy("feature_code")
        .agg(
            count("*").alias("rooms_count"),
            total("revenue").alias("revenue"),
            F.sum("share").cast("double").alias("shared_revenue"),
        )
    )
