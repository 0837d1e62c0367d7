"""Spark settings for the tests."""

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the session time zone, so test with an unusual UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
    # The remaining settings reduce the overhead of running thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.buffer.pageSize": "1m",
}

# Disable partition coalescing and broadcast joins so that small inputs are shuffled like large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.filingdesk.broadcastBytes": "-1",
}
