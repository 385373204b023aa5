"""Folder operations for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_URIS_PER_TASK = 4000


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether the path resolves to the local (``file``) file system."""
    fs, _ = resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted child names matching a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Join the paths into one string to fetch them all from the JVM in a single call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(map(posixpath.basename, listing.split("\n")))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file Spark has listed for ``df``, including empty files.

    ``inputFiles()`` would fetch them into Python with one JVM call per file.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toVector()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_rdd = spark._jsc.sc().parallelize(
        uris, uris.size() // _URIS_PER_TASK + 1, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, encoder).toDF(), spark
    ).toDF("uri")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_atomically_if_absent(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> bool:
    """Create ``folder`` atomically using ``write``; return False if it already exists.

    Data is written to a hidden staging folder, which is renamed on completion. Readers never see
    partial output, retrying after a crash is safe, and existing data is never overwritten.
    """
    if exists(spark, folder):
        return False
    staging_folder = posixpath.join(
        posixpath.dirname(folder.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    write(staging_folder)
    rename(spark, staging_folder, folder)
    return True
