"""Replacing an output only after its successor is complete."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then put it in ``path``'s place.

    The data is written once.  Earlier output is renamed to
    ``<path>.replaced-<id>`` at the last moment and never deleted here, so a
    stop at any point leaves a complete copy; clearing old copies is up to whoever
    owns the folder.
    """
    tag = uuid.uuid4().hex[:12]
    fresh = f"{path.rstrip('/')}.new-{tag}"
    write(fresh)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and not files.rename(target, hadoop(f"{path.rstrip('/')}.replaced-{tag}")):
        raise OSError(f"could not set the old output at {path} aside")
    if not files.rename(hadoop(fresh), target):
        raise OSError(f"could not move {fresh} to {path}")
    spark.catalog.refreshByPath(path)


def _files(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    return hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def replace_partitions(spark: SparkSession, path: str, staged: str, depth: int) -> None:
    """Put the partition folders of ``staged``, ``depth`` levels deep, in the place of those at ``path``.

    Folders are moved, so data is written once.  What is to be moved is noted first:
    if a stop leaves some partitions old and some new, :func:`finish_replacing` moves the
    rest.  Replaced partitions are set aside under ``_replaced``, which readers skip.
    """
    files, hadoop = _files(spark, path)
    note = files.create(hadoop(f"{path}/_replacing"), True)
    note.writeUTF(f"{staged}\n{depth}")
    note.close()
    finish_replacing(spark, path)


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Move the partitions that a noted replacement of ``path`` has not moved yet."""
    files, hadoop = _files(spark, path)
    note = hadoop(f"{path}/_replacing")
    if not files.exists(note):
        return
    content = files.open(note)
    staged, depth = content.readUTF().split("\n")
    content.close()
    tag = uuid.uuid4().hex[:12]
    for found in files.globStatus(hadoop(staged + "/*=*" * int(depth))) or []:
        part = "/".join(found.getPath().toString().rsplit("/", int(depth))[1:])
        target, aside = hadoop(f"{path}/{part}"), hadoop(f"{path}/_replaced/{tag}/{part}")
        for folder in (target.getParent(), aside.getParent()):
            files.mkdirs(folder)
        if files.exists(target) and not files.rename(target, aside):
            raise OSError(f"could not set {target} aside")
        if not files.rename(found.getPath(), target):
            raise OSError(f"could not move {found.getPath()} to {target}")
    files.mkdirs(hadoop(f"{path}/_replaced/{tag}"))
    files.rename(note, hadoop(f"{path}/_replaced/{tag}/note"))
    spark.catalog.refreshByPath(path)
