"""What a folder on any file system that Spark reads holds."""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, folder: str) -> bool:
    """True if ``folder`` holds a finished Spark write (its commit marker)."""
    return exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents where they are missing, so that a stream can watch it."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def newest_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The highest N of the finished writes ``folder/batch_id=N``, if given below ``before``."""
    if not exists(spark, folder):
        return None
    fs, p = _fs(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(p))
    numbers = (int(name.partition("=")[2]) for name in names if name.startswith("batch_id="))
    found = sorted((n for n in numbers if before is None or n < before), reverse=True)
    return next((n for n in found if committed(spark, f"{folder.rstrip('/')}/batch_id={n}")), None)
