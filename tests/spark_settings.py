"""Spark session configuration for the tests."""

SESSION_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time; results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The tests run thousands of tiny jobs that finish before the optimizing JIT compiler pays off.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Disable automatic broadcast joins and partition coalescing so small inputs use large-data plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
