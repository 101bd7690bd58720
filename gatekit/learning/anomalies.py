"""Detect anomalous rows that pass every quality rule but deviate from previously loaded orders."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.dates import iso_date
from gatekit.functions.numbers import lenient_number
from gatekit.operators.joins import lookup
from gatekit.operators.timeline import Timeline
from gatekit.quality.rules import violates_any_rule
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize

# Minimum spread per feature, so that small deviations in a low-variance feature are not scored
# as anomalies. Prices, quantities and totals are on a log scale; dates are in days.
MIN_SPREAD = {
    "unit_price": 0.1,
    "quantity": 0.6,
    "discount": 10.0,
    "order_date": 180.0,
    "total_amount": 0.05,
}
# Products with fewer orders than this fall back to the global baseline.
MIN_PRODUCT_ORDERS = 8
# The z-score assigned to unparseable values, and the threshold above which z-scores are damped.
UNREADABLE, FAR = 6.0, 50.0
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


def _with_numeric_features(orders: DataFrame) -> DataFrame:
    """Convert raw strings to numeric features; the total is relative to its expected value."""
    amount_cols = ("quantity", "unit_price", "total_amount", "discount")
    parsed = {name: lenient_number(F.col(name)) for name in amount_cols}
    quantity, price, total, discount = map(F.col, amount_cols)
    features = {
        "unit_price": F.log(price),
        "quantity": F.log(quantity),
        "discount": discount,
        "order_date": F.unix_date(iso_date(F.col("order_date"))).cast("double"),
        "total_amount": F.log1p(total)
        - F.log1p(quantity * price * (1 - discount / 100)),
    }
    finite = {
        name: F.when(F.abs(name) < float("inf"), F.col(name)) for name in features
    }
    return orders.withColumns(parsed).withColumns(features).withColumns(finite)


def fit_baselines(orders: DataFrame) -> DataFrame:
    """Compute each feature's median and spread per common product and globally (``overall``)."""

    def compute_baseline(name: str) -> Column:
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75], 1000)
        robust_stddev = (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
        spread = F.greatest(robust_stddev, F.lit(MIN_SPREAD[name]))
        return F.struct(quartiles[1].alias("centre"), spread.alias("spread")).alias(
            name
        )

    return (
        _with_numeric_features(orders)
        .rollup("product_name")
        .agg(
            (F.grouping("product_name") == 1).alias("overall"),
            F.count("*").alias("orders"),
            F.struct(*map(compute_baseline, MIN_SPREAD)).alias("norms"),
        )
        .where(F.col("overall") | (F.col("orders") >= MIN_PRODUCT_ORDERS))
    )


def score_anomalies(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Score every valid feed row and rank it within its batch, most anomalous first.

    The score is the Euclidean norm of the row's robust z-scores against its product's baseline.
    ``oddest_column`` names the feature that contributes the most.
    """
    model = materialize(fit_baselines(orders), "norms")
    global_baseline = model.where("overall").select("norms").scalar()
    product_baselines = model.where(~F.col("overall")).select("product_name", "norms")

    def compute_z_score(name: str) -> Column:
        baseline = F.col("norms")[name]
        z_score = F.coalesce(
            F.abs(F.col(name) - baseline["centre"]) / baseline["spread"], F.lit(0.0)
        )
        return F.when(F.col(name).isNull(), UNREADABLE).otherwise(z_score)

    def dampen_z_score(name: str) -> Column:
        """Log-compress extreme z-scores, preserving their order and keeping their squares finite."""
        excess = F.least(F.col(name) - FAR, F.lit(sys.float_info.max))
        return F.when(excess > 0, FAR + F.log1p(excess)).otherwise(F.col(name))

    def label_z_score(name: str) -> Column:
        return F.struct(F.col(name).alias("distance"), F.lit(name).alias("name"))

    features = _with_numeric_features(feed.where(~violates_any_rule(feed))).select(
        "row_id", "batch_id", KEY, "product_name", *MIN_SPREAD
    )
    # Scoring in the same stage as the rules would generate a method too large for the JVM to compile.
    scores = (
        lookup(materialize(features, "aspects"), product_baselines, ["product_name"])
        .withColumn("norms", F.coalesce("norms", global_baseline))
        .withColumns({name: compute_z_score(name) for name in MIN_SPREAD})
        .withColumns({name: dampen_z_score(name) for name in MIN_SPREAD})
        .select(
            "row_id",
            "batch_id",
            KEY,
            F.sqrt(sum(F.col(name) ** 2 for name in MIN_SPREAD)).alias("anomaly_score"),
            F.greatest(*map(label_z_score, MIN_SPREAD))["name"].alias("oddest_column"),
        )
    )
    with_sort_key = materialize(scores, "scores").withColumn(
        "normality", -F.col("anomaly_score")
    )
    return (
        Timeline.of(with_sort_key, ["batch_id"], ["normality", "row_id"])
        .with_earlier(odder_rows=(F.sum, F.lit(1)))
        .rows()
        .select(
            *scores.columns,
            (F.coalesce("odder_rows", F.lit(0)) + 1).alias("batch_rank")
        )
    )
