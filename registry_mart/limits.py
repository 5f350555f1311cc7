"""Size thresholds at which operators switch execution strategy.

Each limit is a Spark configuration setting. It affects how a result is computed, never the result itself.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Lookup tables whose measured size exceeds this many bytes use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = ConfigLimit("spark.registry_mart.broadcastBytes", 64 * 1024 * 1024)

# Inputs larger than this many bytes per core are repartitioned for writing without being sampled first.
SAMPLED_BYTES_PER_CORE = ConfigLimit(
    "spark.registry_mart.sampledBytesPerCore", 512 * 1024 * 1024
)

# Target number of rows per task when rows must be sorted for a write or merge.
TASK_SORT_ROWS = ConfigLimit("spark.registry_mart.taskSortRows", 250_000)

# Hot keys with more rows than this are split across several tasks in ordered scans.
HOT_KEY_ROWS = ConfigLimit("spark.registry_mart.hotKeyRows", 200_000)

# Subgraphs with more edges than this are contracted with joins before being labeled in a single task.
TASK_GRAPH_EDGES = ConfigLimit("spark.registry_mart.taskGraphEdges", 1_000_000)

# Spatial grid cells (cubes) with more points than this are subdivided before the neighbor search.
CUBE_POINTS = ConfigLimit("spark.registry_mart.cubePoints", 2048)
