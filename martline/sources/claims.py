"""A file that only one of several writers can create, to settle who goes first."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import SparkSession
from py4j.protocol import Py4JJavaError


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def claim(spark: SparkSession, path: str) -> bool:
    """Create the empty file ``path``; False if it exists.

    The store decides between writers that start together. HDFS does so when a file is
    created without overwriting; for mounted disks Hadoop looks first and creates then, so
    there the operating system's exclusive create is used.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    try:
        if files.getUri().getScheme() == "file":
            open(unquote(urlparse(path).path), "x").close()
        else:
            files.create(target, False).close()
    except FileExistsError:
        return False
    except (CapturedException, Py4JJavaError):
        if files.exists(target):
            return False
        raise
    return True
