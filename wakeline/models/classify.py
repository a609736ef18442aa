"""Classifiers that impute unreported vessel groups and navigation statuses.

MMSIs divisible by five are held out, so test accuracy reflects performance on unseen vessels.
"""

from collections.abc import Sequence

from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    nullif,
    some,
    try_divide,
    when,
)

from wakeline.functions.geodesy import signed_angle_diff
from wakeline.operators.polygons import PolygonIndex
from wakeline.scratch import checkpoint
from wakeline.tracks.fixes import STATIONARY_THRESHOLD_KN, with_legs
from wakeline.vessels.registry import (
    UNKNOWN_GROUP,
    get_latest_values,
    with_vessel_group,
)

# Navigation status codes: under way, anchored, moored, fishing.
STATUSES = (0, 1, 5, 7)
MIN_FIXES_PER_DAY = 10
SEED = 17

# Sentinel for missing values. All features are non-negative, so a tree can split it off.
_MISSING = -1.0


def classify(
    df: DataFrame, feature_cols: Sequence[str], classifier: Classifier
) -> DataFrame:
    """Fit on the training rows with a ``label``, then add ``split`` and ``predicted`` to all rows."""
    is_test = col("mmsi") % 5 == 0
    raw_features = [col(name).cast("double") for name in feature_cols]
    imputed_features = [
        when(F.abs(feature) < float("inf"), feature).otherwise(_MISSING)
        for feature in raw_features
    ]
    df = checkpoint(
        df.withColumns(
            {
                "split": when(is_test, "test").otherwise("train"),
                "features": array(*imputed_features),
            }
        ).drop(*feature_cols)
    ).withColumn("features", array_to_vector("features"))

    train_df = df.filter(~is_test & col("label").isNotNull())
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    if len(labels) < 2:
        constant_prediction = lit(labels[0] if labels else None).cast(
            df.schema["label"].dataType
        )
        return df.withColumn("predicted", constant_prediction)
    label_array = lit(labels)
    indexed_df = train_df.withColumn(
        "class", array_position(label_array, col("label")) - 1
    )
    model = (
        classifier.setLabelCol("class")
        .setRawPredictionCol("")
        .setProbabilityCol("")
        .fit(indexed_df)
    )
    return model.transform(df).withColumn(
        "predicted", label_array[col("prediction").cast("int")]
    )


def _course_change() -> Column:
    return when(col("is_leg"), F.abs(signed_angle_diff("prev_cog", "cog")))


def predict_groups(
    fixes: DataFrame, broadcasts: DataFrame, type_codes: DataFrame
) -> DataFrame:
    """Predict a vessel's group for each day from its movement, status, size and transceiver."""
    sog = col("sog")
    is_moving = sog >= STATIONARY_THRESHOLD_KN
    daily_features = {
        "distance_m": F.sum(when(col("is_leg"), col("step_m"))),
        "cruising_sog": avg(when(is_moving, sog)),
        "sog_max": F.max(sog),
        "moving_share": avg(is_moving.cast("int")),
        "turn": avg(when(is_moving, _course_change())),
        "draft": avg("draft"),
        **{
            f"status_{code}": avg((col("status") == code).cast("int"))
            for code in STATUSES
        },
    }
    vessel_days = (
        with_legs(fixes, previous=["cog"])
        .groupBy("mmsi", "day")
        .agg(
            count("*").alias("n_fixes"),
            *(expr.alias(name) for name, expr in daily_features.items()),
        )
        .filter(col("n_fixes") >= MIN_FIXES_PER_DAY)
    )
    static_features = {
        "length": when(col("length") > 0, col("length")),
        "width": when(col("width") > 0, col("width")),
        "slenderness": try_divide("length", "width"),
        "class_a": col("transceiver") == "A",
    }
    latest_attributes = get_latest_values(
        broadcasts, ["vessel_type", "length", "width", "transceiver"]
    )
    vessels = with_vessel_group(latest_attributes, type_codes).select(
        "mmsi",
        nullif("vessel_group", lit(UNKNOWN_GROUP)).alias("label"),
        *(expr.alias(name) for name, expr in static_features.items()),
    )
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=SEED)
    predictions = classify(
        vessel_days.join(vessels, "mmsi"), [*daily_features, *static_features], forest
    )
    return predictions.select("mmsi", "day", "split", "label", "predicted")


def predict_status(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Predict the navigation status at each fix from vessel motion and zone membership."""
    zone_kinds = ("port", "anchorage")
    zone_flags = (
        PolygonIndex(zones.filter(col("kind").isin(*zone_kinds)), keep=["kind"])
        .locate(fixes)
        .groupBy("timestamp", "mmsi")
        .agg(*(some(col("kind") == kind).alias(kind) for kind in zone_kinds))
    )
    flagged_fixes = fixes.join(zone_flags, ["timestamp", "mmsi"], "left").fillna(
        False, list(zone_kinds)
    )
    leg_speed = when(col("is_leg"), col("step_m") / col("step_s"))
    features_df = with_legs(
        flagged_fixes, previous=["sog", "cog"], following=["sog"]
    ).select(
        *("mmsi", "timestamp", "sog", "prev_sog", "next_sog", *zone_kinds),
        leg_speed.alias("leg_speed"),
        _course_change().alias("turn"),
        when(col("status").isin(*STATUSES), col("status")).alias("label"),
    )
    feature_cols = ["sog", "prev_sog", "next_sog", "leg_speed", "turn", *zone_kinds]
    tree = DecisionTreeClassifier(
        maxDepth=7, maxBins=64, minInstancesPerNode=5, seed=SEED
    )
    return classify(features_df, feature_cols, tree).select(
        "mmsi", "timestamp", "split", "label", "predicted"
    )
