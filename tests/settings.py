"""Spark SQL settings that force small inputs to use the same query plans as large inputs."""

LARGE_INPUT_PLANS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
