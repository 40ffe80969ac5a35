"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that save tables, models or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when the session
has none (a local run) do we create one, and we register it as the checkpoint
folder so that ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "caseflow") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved tables, models and stream checkpoints.

    A local session without the setting gets a new temporary folder.  On a
    cluster every machine must see the folder, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="caseflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
        root = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    return root.rstrip("/")
