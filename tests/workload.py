"""Collect Spark stage metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of ``scanned`` and ``shuffled`` rows, populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # Skipped stages may already have been evicted from the status store.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                scanned=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
