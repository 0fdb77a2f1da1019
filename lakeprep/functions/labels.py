"""Column expressions that label rows with the rules they match."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule, or ``otherwise`` if none match."""
    labels = [when(rule, name) for name, rule in rules.items()]
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, or an empty string if none match."""
    return concat_ws(",", *(when(rule, name) for name, rule in rules.items()))
