"""Spark session settings suited to the warehouse jobs.

Nothing here is required: every function of the library takes an existing SparkSession.
`build_session` is a convenience for scripts and the command line. The settings that matter
at scale are adaptive execution (re-plans joins and coalesces small partitions at run time),
its skew-join splitting, the UTC session time zone, and shuffle partitions sized to the data
rather than to the 200 default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
