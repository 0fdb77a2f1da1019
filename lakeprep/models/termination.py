"""Predict the risk of early termination for new services.

The model is additive in log-odds: a base rate plus product, department and city effects. Effects
are fitted sequentially on the residuals and shrunk towards zero for categories with few orders.
Unseen categories have zero effect.
"""

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_diff,
    exp,
    lit,
    log,
    log1p,
    trim,
    upper,
)

from lakeprep.operators.joins import broadcast_if_small
from lakeprep.plans.orders import service_periods
from lakeprep.sources.raw import read_raw
from lakeprep.storage import stage

EARLY_TERMINATION_DAYS = 180

# Feature name -> (source columns, weight of the zero-effect prior in number of orders).
_FEATURES = {
    "_product": (["producto"], 20),
    "_department": (["departamento"], 150),
    "_city": (["departamento", "ciudad"], 1000),
}


@dataclass(frozen=True)
class TerminationModel:
    """A base rate plus one lookup table per feature, mapping values to a log-odds ``effect``."""

    base_rate: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a ``risk`` column with each order's probability of early termination."""
        return self.with_risk(_with_features(orders)).drop(*_FEATURES)

    def with_risk(self, features_df: DataFrame) -> DataFrame:
        """Add ``risk`` to a DataFrame that already has the feature columns."""
        scored = features_df.withColumn("risk", _logit(lit(self.base_rate)))
        for feature, effects in self.effects.items():
            log_odds = col("risk") + coalesce("effect", lit(0.0))
            joined = scored.join(effects, feature, "left")
            scored = joined.withColumn("risk", log_odds).drop("effect")
        return scored.withColumn("risk", 1 / (1 + exp(-col("risk"))))


def ended_early() -> Column:
    """Return whether a service period lasted at most ``EARLY_TERMINATION_DAYS``. Never null."""
    return coalesce(date_diff("end", "start") <= EARLY_TERMINATION_DAYS, lit(False))


def fit_termination_model(periods: DataFrame) -> TerminationModel:
    """Fit the model to service periods that are old enough for their outcome to be known."""
    count_exprs = [
        count("*").alias("n_orders"),
        count_if(ended_early()).alias("n_early"),
    ]
    counts = stage(
        _with_features(periods).groupBy(*_FEATURES).agg(*count_exprs),
        "termination_counts",
    )
    n_orders = F.sum("n_orders")
    n_early = F.sum("n_early")
    model = TerminationModel(
        counts.agg((n_early + 1) / (n_orders + 2)).first()[0] or 0.5
    )
    expected_rate = F.sum(col("risk") * col("n_orders")) / n_orders
    for feature, (_, prior_weight) in _FEATURES.items():
        smoothed_rate = (n_early + prior_weight * expected_rate) / (
            n_orders + prior_weight
        )
        effect = (_logit(smoothed_rate) - _logit(expected_rate)).alias("effect")
        effects = stage(model.with_risk(counts).groupBy(feature).agg(effect), "effects")
        model = replace(
            model, effects=model.effects | {feature: broadcast_if_small(effects)}
        )
    return model


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            feature: upper(concat_ws("/", *map(trim, source_cols)))
            for feature, (source_cols, _) in _FEATURES.items()
        }
    )


def _logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def predict_early_termination(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2023, 7, 1),
    score_from: date = date(2024, 1, 1),
    score_through: date = date(2024, 8, 31),
) -> DataFrame:
    """Predict the probability that each installation in the scoring window ends within 180 days."""
    periods = service_periods(read_raw(spark, data_dir, "installations"))
    is_training = col("start") < train_before
    is_scoring = col("start").between(score_from, score_through)
    model_input = periods.filter(is_training | is_scoring).select(
        "id_orden", "producto", "departamento", "ciudad", "start", "end"
    )
    orders = stage(model_input, "service_periods")
    scored = fit_termination_model(orders.filter(is_training)).predict(
        orders.filter(is_scoring)
    )
    return scored.select("id_orden", ended_early().alias("ended_early"), "risk")
