"""Session settings the pipelines rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every pipeline expects: UTC time; adaptive execution, which coalesces
# small shuffle partitions and splits skewed join partitions; and a bounded number
# of tasks to look up landing files, of which Spark starts one per file otherwise.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def use_pipeline_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the pipelines depend on (UTC, AQE)."""
    for key, value in PIPELINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep landing copies, change logs, stream checkpoints and stored
    schemas below it, so every executor sees them and they survive the loss
    of any one machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session (tests, local runs) gets its own scratch folder.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder (see :func:`shared_folder`).

    A reliable checkpoint cuts the lineage, so later reads neither recompute
    the plan nor depend on executors that may be lost.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
