"""Shared utilities for training MLlib models."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from stayline.sources.scratch import checkpoint

MAX_ROWS_PER_PARTITION = 1_000_000
# Row limit for MLlib's solvers. Their caching and repeated passes are too costly on larger tables.
MAX_MLLIB_ROWS = 100_000

Stages = list[Estimator | Transformer]


def prepare_training_data(
    df: DataFrame, key: str, min_rows_per_task: int
) -> tuple[DataFrame, int]:
    """Partition and sort by ``key``, drop it, and return the checkpointed data and its row count.

    MLlib seeds its sampling per partition, so reproducible fits need a deterministic layout. A fit
    also runs hundreds of short jobs, where scheduling overhead dominates for tasks smaller than
    ``min_rows_per_task``. The partition count grows with the square root of the row count,
    balancing work per task against the number of partial results to merge, until partitions reach
    ``MAX_ROWS_PER_PARTITION``. It is independent of the cluster, so the model is too.
    """
    row_count = df.count()
    num_partitions = max(
        1,
        round(math.sqrt(row_count / min_rows_per_task)),
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
    )
    return (
        checkpoint(
            df.repartition(num_partitions, key).sortWithinPartitions(key).drop(key)
        ),
        row_count,
    )


def fit_pipeline(stages: Stages, df: DataFrame) -> PipelineModel:
    """Fit the stages, and detach the training summaries from the resulting models.

    A summary references the session and would be serialized with every scoring task. In Spark 4.1
    this raises a serialization error once an ``Observation`` has been used in the session.
    """
    model = Pipeline(stages=stages).fit(df)
    for stage in model.stages:
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model
