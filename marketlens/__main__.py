"""Run one named job from the command line.

    spark-submit --py-files marketlens.zip marketlens/__main__.py JOB DATASET_FOLDER [OUTPUT_FOLDER]
    python -m marketlens JOB DATASET_FOLDER [OUTPUT_FOLDER]

The job's result is shown, or written as Parquet to OUTPUT_FOLDER when given.
Settings the jobs rely on at scale are applied only where the session leaves
them unset: adaptive execution with skew-join splitting, and a shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens import jobs
from marketlens.session import ensure_checkpoint_dir

# Session settings applied when the cluster configuration does not set them.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
        and n != "store_for"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("dataset")
    parser.add_argument("output", nargs="?")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"marketlens {args.job}")
        # Checkpoints of exact tiles are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    for key, value in SCALE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    result = getattr(jobs, args.job)(spark, args.dataset)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
