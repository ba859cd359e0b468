"""Session settings and shared storage locations.

Jobs that write tables or checkpoints put them under one shared root: the
folder named by ``spark.checkpoint.dir`` when the cluster sets it. Each job run
gets its own sub-folder so that runs never see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from; none changes results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tunestar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. When it is unset (a local
    session), a folder under the session's warehouse location is used. The
    context's checkpoint folder is set to it if it has none, so
    ``DataFrame.checkpoint`` works as well.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tunestar_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder under the checkpoint root for one run of one job; writers create it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
