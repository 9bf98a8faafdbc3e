"""Session settings and lineage cutting.

Jobs never pick a storage location of their own: reliable checkpoints go to the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes
# (broadcast only below the threshold, sort-merge beyond it), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Ledger rows shrink to a tenth or less in a shuffle, and a sort or a window holds them in full.
    # Tasks of Spark's usual 64 MB would run out of memory and spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An aggregate by (user_id, x) after a join by user_id gets a shuffle of its own, on
    # partly aggregated rows. Otherwise both run in one task per holder, and the join of
    # a holder with very many transactions can't be split.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on (safe to call repeatedly)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder configured for this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared, fault-tolerant location"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job keeps its outputs for one folder of tables; every run replaces those of the run before."""
    import zlib

    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/stresslens-outputs/{job}-{zlib.crc32(tables_dir.encode()):08x}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, beside the session's checkpoints."""
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/stresslens-runs/{name}-{uuid.uuid4().hex[:12]}"
