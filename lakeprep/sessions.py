"""Isolated Spark sessions for steps that override configuration without affecting the caller."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def copy_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Return a new session with the current config of ``spark`` and ``overrides`` applied."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            # Application-wide configs cannot be set at runtime, but both sessions share them.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
