"""Context managers that override query planning settings or collect stage metrics on the shared Spark session."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from quarterlight.operators import joins, ordering, ranking


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@contextmanager
def plans_of_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data query plans on small inputs: no broadcast joins, many tasks and many range partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, settings),
        patch.object(joins, "MAX_BROADCAST_ROWS", 0),
        patch.object(ranking, "ROWS_PER_PIECE", 25),
        patch.object(ordering, "ROWS_PER_BLOCK", 25),
    ):
        yield


@contextmanager
def completed_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with Spark's metrics for every stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages += map(
        scala_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
