"""Imputation of missing products from the device serial number and location.

The model is a decision list. Each row belongs to several contexts: serial ranges of different
widths, its city, its department and the whole country. Each context votes for its most frequent
product, and the vote with the highest Wilson lower confidence bound is the prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    floor,
    greatest,
    lit,
    log10,
    posexplode,
    regexp_extract,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from lakeprep.functions.numbers import parse_double
from lakeprep.operators.joins import broadcast_if_small
from lakeprep.plans.geocoding import PLACE_KEYS
from lakeprep.plans.orders import received_before
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage

_SIGNIFICANT_DIGITS = (2, 3, 4)
_CONTEXT_COLUMNS = (
    *(f"_range_{digits}" for digits in _SIGNIFICANT_DIGITS),
    "_city",
    "_department",
)
_HEX_SERIAL_PATTERN = r"\A *SN-(\p{XDigit}{1,15}) *\z"
_Z_SCORE = 2.0


def fit_product_rules(training_df: DataFrame) -> DataFrame:
    """Return the ``vote`` of each ``context``, with the index of its context type in ``kind``.

    Contexts with few rows get a low confidence bound, so no minimum support is needed.
    """
    contexts = posexplode(array(*_CONTEXT_COLUMNS, lit(0))).alias("kind", "context")
    product_contexts = _with_context_keys(training_df).select("producto", contexts)
    counts_by_context = (
        product_contexts.groupBy(*product_contexts.columns)
        .count()
        .groupBy("kind", "context")
    )
    top_products = counts_by_context.agg(
        F.sum("count").alias("support"),
        F.max(struct("count", "producto")).alias("leader"),
    )
    confidence = _wilson_lower_bound(col("leader.count"), col("support"))
    vote = struct(confidence.alias("confidence"), "leader.producto")
    return stage(
        top_products.select("kind", "context", vote.alias("vote")), "product_rules"
    )


def predict_products(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Append ``predicted_product``, which is null only if ``rules`` is empty.

    Broadcasting is decided per rule kind, so one large kind does not force the others to shuffle.
    """
    with_votes = _with_context_keys(df)
    for kind, context in enumerate(_CONTEXT_COLUMNS):
        votes = (
            rules.filter(col("kind") == kind)
            .drop("kind")
            .toDF(context, f"{context}_vote")
        )
        with_votes = with_votes.join(broadcast_if_small(votes), context, "left")
    fallback = (
        rules.filter(col("kind") == len(_CONTEXT_COLUMNS)).agg(F.max("vote")).scalar()
    )
    best_vote = greatest(*(f"{context}_vote" for context in _CONTEXT_COLUMNS), fallback)
    return with_votes.select(
        *df.columns, best_vote["producto"].alias("predicted_product")
    )


def _with_context_keys(df: DataFrame) -> DataFrame:
    """Append a 64-bit join key for each context. Unparseable serials share a separate range."""
    serial, number = col("serial"), col("_number")
    parsed_hex = conv(regexp_extract(serial, _HEX_SERIAL_PATTERN, 1), 16, 10)
    magnitude = floor(log10(number))
    ranges = [
        (magnitude, floor(try_divide(number, F.pow(10.0, magnitude + 1 - digits))))
        for digits in _SIGNIFICANT_DIGITS
    ]
    keys = {
        context: xxhash64(lit(context), *values)
        for context, values in zip(
            _CONTEXT_COLUMNS, [*ranges, PLACE_KEYS, ["departamento"]], strict=True
        )
    }
    parsed_df = df.withColumn(
        "_number", coalesce(parse_double(serial), parsed_hex.try_cast("double"))
    )
    return parsed_df.withColumns(keys)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * sqrt(
        successes / trials * (trials - successes) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def predict_missing_product(
    spark: SparkSession, data_dir: str, *, train_before: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict the product for installations that lack one or arrived after the training period."""
    installations = read_raw(spark, data_dir, "installations")
    is_training = received_before(train_before) & col("producto").isNotNull()
    rules = fit_product_rules(installations.filter(is_training))
    return predict_products(installations.filter(~is_training), rules).select(
        "id_orden", "recibido_en", "serial", "producto", "predicted_product"
    )
