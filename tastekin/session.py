"""A Spark session builder tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # AQE uses runtime statistics to split skewed join partitions and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rating rows are narrow, so even a small partition has enough rows to justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Jobs with many stages generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings``, ``spark-submit`` and cluster config override the defaults."""
    # SparkConf only picks up spark-submit options if it is created after the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    for key, value in RECOMMENDED_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
