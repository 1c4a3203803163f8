"""I/O for reports, commit markers and other small files on any Hadoop-compatible file system."""

import json
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def claim_output_dir(spark: SparkSession, path: str) -> str:
    """Mark a new or empty directory as owned by this library and return its path.

    Every directory overwrite calls this first, so a wrong path raises instead of deleting data.
    The marker file is a sibling of the directory, so it survives an interrupted write.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, marker_path = _get_fs_and_path(
        spark, f"{path}/../.{hadoop_path.getName()}.claim"
    )
    if not fs.exists(marker_path):
        if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
            raise FileExistsError(
                f"{path} holds data that was not written by this library"
            )
        fs.create(marker_path, True).close()
    return path


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(
            json.dumps(document, ensure_ascii=False, default=str).encode() + b"\n"
        )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document, raising ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} is damaged") from error
        raise


def find_document(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON document, or return None if it is missing, corrupt or partially written."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, ValueError):
        return None


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    n_files, digest = files_df.agg(F.count("*"), digest_expr).first()
    return f"{n_files}:{digest}"
