"""Predict order return probability with a logistic regression trained on completed orders."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import plain_number
from gatekit.operators.groups import pick_and_aggregate
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize
from gatekit.warehouse.current import LOAD_ORDER, select_keyed_loads

INPUT_COLUMNS = ("product_name", "order_region", "quantity", "unit_price", "discount")
# Precision of the prior on each weight: a feature seen in about fifty orders is shrunk by half.
PRIOR_PRECISION = 6.0


def labelled_orders(warehouse: DataFrame, test_from: datetime) -> DataFrame:
    """Return current orders with their ``label`` and ``data_split``; later orders are held out."""
    orders = pick_and_aggregate(
        select_keyed_loads(warehouse, [*INPUT_COLUMNS, "status"]),
        [KEY],
        lambda row: F.max_by(row, F.struct(*LOAD_ORDER)),
        first_loaded_at=F.min("loaded_at"),
    )
    label = F.when(F.col("status") == "Returned", 1).when(
        F.col("status") == "Delivered", 0
    )
    split = (
        F.when(label.isNull(), "score")
        .when(F.col("first_loaded_at") < F.lit(test_from), "train")
        .otherwise("test")
    )
    return orders.select(
        KEY, *INPUT_COLUMNS, split.alias("data_split"), label.alias("label")
    )


def _feature_tokens() -> Column:
    """Encode an order as string tokens. Product name words help generalise to unseen products."""
    quantity, price, discount = (
        plain_number(F.col(name)) for name in ("quantity", "unit_price", "discount")
    )
    features = {
        "product": F.col("product_name"),
        "region": F.col("order_region"),
        "quantity": F.rint(F.log2(quantity + 1)),
        "price": F.rint(F.log2(price + 1)),
        "discount": F.rint(discount / 10),
    }
    words = F.regexp_extract_all(
        F.coalesce("product_name", F.lit("")), F.lit(r"(\p{L}+)")
    )
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return F.concat(F.array(*tokens), words)


def predict_return_risk(orders: DataFrame, feature_bits: int = 16) -> DataFrame:
    """Train on the ``train`` rows of :func:`labelled_orders` and predict ``risk`` for every row."""
    orders = materialize(orders, "labelled-orders")
    is_training = F.col("data_split") == "train"
    passthrough_cols = (KEY, "data_split", "label")
    training = orders.where(is_training)
    training_count, return_rate = training.agg(F.count("*"), F.avg("label")).first()
    if not training_count or return_rate in (0, 1):
        constant_risk = return_rate if training_count else 0.5
        return orders.select(*passthrough_cols, F.lit(constant_risk).alias("risk"))

    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=2**feature_bits,
        binary=True,
    )
    with_tokens = orders.withColumn("traits", _feature_tokens())
    examples = with_tokens.where(is_training).groupBy("traits", "label").count()
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / training_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(hasher.transform(materialize(examples, "examples")))
    scored = model.transform(hasher.transform(with_tokens))
    return scored.select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias("risk")
    )
