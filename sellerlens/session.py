"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sellerlens", memory: str = "8g"
) -> SparkSession:
    """A local session with adaptive execution and no web UI.

    In local mode all tasks run in the driver's JVM, so `memory` is its heap.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a local session without that setting gets a folder of its own; a
    cluster must name a shared folder, because a machine-local one would be
    lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sellerlens-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"sellerlens-{purpose}-{uuid.uuid4().hex[:12]}")


def settled(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back, for frames made from themselves round after round.

    A checkpointed frame keeps the size that Spark estimated for it, and joins multiply estimates. After
    some rounds these numbers have millions of digits and planning takes minutes; files have their real size.
    """
    folder = new_work_folder(df.sparkSession, "rounds")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
