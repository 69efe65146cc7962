"""Directory helpers and atomic writes for any Hadoop file system.

Atomic writes rely on an atomic directory rename, as provided by HDFS, POSIX file systems and object
stores with a hierarchical namespace. Nothing here deletes or overwrites existing data: the only
directory ever removed is the temporary one created by :func:`staged`.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickcast.runtime import resolve_output_dir


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def write_atomic_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> str:
    """Call ``write`` on a hidden temporary path and rename it to ``path``, unless ``path`` exists.

    ``path`` is never partially written, so a restarted job can skip completed outputs.
    """
    if not exists(spark, path):
        tmp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        write(tmp_path)
        move(spark, tmp_path, path)
    return path


@contextmanager
def staged(df: DataFrame, split_by: str) -> Iterator[DataFrame]:
    """Stage ``df`` as Parquet under the shared directory for reuse within the ``with`` block.

    The staged data uses no executor memory and survives executor loss, and filters on ``split_by``
    benefit from partition pruning. The staging directory is deleted on exit.
    """
    spark = df.sparkSession
    staging_dir = resolve_output_dir(spark, None)
    df.write.partitionBy(split_by).parquet(staging_dir)
    try:
        yield spark.read.schema(df.schema).parquet(staging_dir).select(df.columns)
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
