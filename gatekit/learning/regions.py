"""Impute the region of a feed row from its customer attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.text import matches, normalise
from gatekit.operators.groups import pick_and_aggregate, value_counts
from gatekit.operators.joins import lookup
from gatekit.operators.reshape import alias_columns
from gatekit.sources.scratch import materialize

# Pseudocount of disagreeing orders added per feature. An email address identifies one customer,
# a name may be shared, and an email domain is a weak signal until it has many orders.
CONFIDENCE_SMOOTHING = {"address": 0.01, "name": 1.0, "domain": 5.0}


def valid_region() -> Column:
    """Return the row's region if it consists of uppercase ASCII letters, else null."""
    region = F.col("order_region")
    return F.when(matches(region, "[A-Z]+"), region)


def _feature_columns() -> dict[str, Column]:
    email = normalise(F.col("email"))
    return {
        "address": email,
        "name": normalise(F.col("customer_name")),
        "domain": F.substring_index(email, "@", -1),
    }


def fit_region_model(orders: DataFrame) -> DataFrame:
    """Compute the most frequent ``region`` and its ``confidence`` for each feature value."""
    features = orders.withColumns(
        {"region": valid_region(), **_feature_columns(), "nothing": F.lit("")}
    )
    region_counts = value_counts(
        features.dropna(subset="region"), ["region"], [*CONFIDENCE_SMOOTHING, "nothing"]
    )
    top_regions = pick_and_aggregate(
        region_counts.dropna(subset="value"),
        ["value", "column_name"],
        lambda row: F.min_by(row, F.struct(-F.col("row_count"), "region")),
        orders=F.sum("row_count"),
    )
    smoothing = F.map_from_arrays(
        F.lit(list(CONFIDENCE_SMOOTHING)), F.lit(list(CONFIDENCE_SMOOTHING.values()))
    )[F.col("column_name")]
    return top_regions.select(
        F.col("column_name").alias("clue"),
        "value",
        "region",
        (F.col("row_count") / (F.col("orders") + smoothing)).alias("confidence"),
    )


def suggest_regions(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Predict each row's region from its highest-confidence feature, else use the global mode."""
    model = materialize(fit_region_model(orders), "region-model", partition_by=["clue"])
    df = feed.select(
        "row_id",
        valid_region().alias("known_region"),
        *alias_columns(_feature_columns()),
    )
    for feature in CONFIDENCE_SMOOTHING:
        predictions = model.where(F.col("clue") == feature).select(
            F.col("value").alias(feature),
            F.struct("confidence", "region").alias(f"by_{feature}"),
        )
        df = lookup(df, predictions, [feature]).drop(feature)
    best_region = F.greatest(*(f"by_{feature}" for feature in CONFIDENCE_SMOOTHING))[
        "region"
    ]
    fallback_region = model.where(F.col("clue") == "nothing").select("region").scalar()
    return df.select(
        "row_id",
        "known_region",
        F.coalesce(best_region, fallback_region).alias("predicted_region"),
    )
