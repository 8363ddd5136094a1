"""Spark session settings that the jobs rely on."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Split skewed join partitions aggressively, even if that adds a shuffle downstream.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
}
# Feeds and tables decompress to 10x their size on disk, all of which a scan task may have to sort or cache.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults without overriding existing settings. They never affect results.

    Cluster sessions get only the skew join and scan settings. The rest are tuned for local mode.
    """
    defaults = _SKEW_SETTINGS | _SCAN_SETTINGS
    context = spark.sparkContext
    if context.master.partition("[")[0] == "local":
        defaults |= {
            # A small batch can still write hundreds of date partitions, so avoid coalescing it into one task.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            # Daily tables have many small files, and parsing is costly enough to justify splitting small feed files.
            "spark.sql.files.openCostInBytes": "1m",
            # On a local disk, parallel file listing is no faster than a single thread.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for batch or streaming jobs. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.scheduler.mode": "FAIR",
        # Every refresh runs the same several hundred distinct stages, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Capturing the Python call site of every Column doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return apply_session_defaults(
        builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def once_per_application[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize `build` per SparkContext. Its Columns take several Py4J calls to create and are bound to the JVM."""
    cached_build = lru_cache(maxsize=64)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
