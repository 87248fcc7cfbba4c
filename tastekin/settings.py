"""Partitioning and skew settings. Each can be set on the Spark session; none affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A user or movie with more rows than this is a hot key and is always split across tasks.
HOT_KEY_ROWS = Setting("spark.tastekin.hotKeyRows", 50_000)

# Maximum hubs (popular movies or very active users) handled separately in a similarity search.
MAX_HUBS = Setting("spark.tastekin.maxHubs", 32)

# Number of products computed per tile of a similarity search.
TILE_PRODUCTS = Setting("spark.tastekin.tileProducts", 2**24)

# Query and candidate vector entries per similarity tile. A task needs about 80 bytes per entry.
TILE_ENTRIES = Setting("spark.tastekin.tileEntries", 2**21)

# Number of ratings per tile when training a factor model.
TILE_RATINGS = Setting("spark.tastekin.tileRatings", 2**19)

# Maximum (follower, movie) pairs for which one neighbour's support is scored exhaustively.
NEIGHBOUR_FAN_OUT = Setting("spark.tastekin.neighbourFanOut", 2**28)

# State store partitions for a new stream, unless the session sets its shuffle partitions.
STATE_PARTITIONS = Setting("spark.tastekin.statePartitions", 32)

# Partitions per batch of a stored table; an update reads only the affected ones. The count is
# rounded up to a power of two, capped at 4096, and may change between batches.
TABLE_PARTS = Setting("spark.tastekin.tableParts", 8)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run in the block, and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
