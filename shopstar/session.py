"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: ANSI casts, adaptive execution with skew
# splitting, and wall-clock timestamps read without a session time zone.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "shopstar", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's defaults applied.

    On a cluster the master and resources come from spark-submit; ``master`` is
    only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so the
    folder must be visible to every executor. Spark takes the setting only when
    the session is built (``get_session(conf=...)`` or ``spark-submit --conf``).
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A local session runs on one machine, so a private temporary folder is shared enough.
        root = tempfile.mkdtemp(prefix="shopstar-checkpoint-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write rows once as a table in the shared folder and read them back.

    Cuts lineage like a checkpoint but computes the rows only once, and later
    reads prune columns. The table stays until the shared folder is emptied.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
