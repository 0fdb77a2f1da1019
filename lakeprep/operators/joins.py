"""Helpers for joining large fact tables to dimension tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from lakeprep.functions.names import column
from lakeprep.operators.columns import find_field, require_field

MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(dim: DataFrame) -> DataFrame:
    """Measure a dimension table in one pass and add a broadcast hint if it is small enough.

    Spark's automatic broadcast relies on a size estimate, which can be far too high for a derived
    table and force a shuffle of the entire fact table. Above the threshold the join does shuffle,
    and adaptive query execution splits skewed partitions.
    """
    n_bytes = dim.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(dim) if n_bytes <= MAX_BROADCAST_BYTES else dim


def enrich_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Sequence[str],
    dim_key: str | Sequence[str],
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Enrich a fact table with ``columns`` from a dimension table using an equi-join.

    Join keys may be composite and have different names. Null keys never match, and duplicate
    dimension keys fan out the matching fact rows. ``how`` is ``inner``, ``left`` or ``anti``.
    """
    conflicting_cols = [name for name in columns if find_field(fact, name)]
    if conflicting_cols:
        raise ValueError(f"The facts already have the columns {conflicting_cols}")
    key_pairs = list(
        zip(
            _resolve_key_names(fact, fact_key),
            _resolve_key_names(dim, dim_key),
            strict=True,
        )
    )
    lookup = dim.select(
        *(
            column(dim_col).alias(_right_key_alias(fact_col))
            for fact_col, dim_col in key_pairs
        ),
        *map(column, columns),
    )
    conditions = [
        column(fact_col) == column(_right_key_alias(fact_col))
        for fact_col, _ in key_pairs
    ]
    return fact.join(lookup, conditions, how).drop(
        *(_right_key_alias(fact_col) for fact_col, _ in key_pairs)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    renamed = right.withColumnsRenamed({key: _right_key_alias(key) for key in keys})
    condition = reduce(
        operator.and_,
        (column(key).eqNullSafe(column(_right_key_alias(key))) for key in keys),
    )
    return left.join(renamed, condition, how).drop(*map(_right_key_alias, keys))


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"


def _resolve_key_names(df: DataFrame, key: str | Sequence[str]) -> list[str]:
    return [
        require_field(df, name).name
        for name in ([key] if isinstance(key, str) else key)
    ]
