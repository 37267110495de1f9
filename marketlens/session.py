"""Session-level locations the jobs need: checkpoints and stored tables.

Both come from the session so that a cluster's shared storage is used. A job
only chooses its own location when the session names none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.marketlens.warehouse.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which stored tables live.

    ``spark.marketlens.warehouse.dir`` if set, else a ``marketlens`` folder inside
    ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "marketlens")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if unset.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    context) is used as is. Only when neither exists is a ``_checkpoints``
    folder inside the warehouse root set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    target = conf_dir or _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
