"""Files that tasks write and read directly, in a folder shared by the cluster."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from ..session import ensure_checkpoint_dir


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file named as Spark names it."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    uri = re.sub(r"^file:/+", "/", uri)
    return (pafs.LocalFileSystem(), uri) if uri.startswith("/") else pafs.FileSystem.from_uri(uri)


def new_folder(spark: SparkSession, name: str) -> str:
    """Make an empty folder for one run beneath the session's shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return folder


def mapped_array(uri: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    system, path = file_system(uri)
    if not system.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, kind, mode="r")
    with system.open_input_stream(path) as stream:
        return np.frombuffer(stream.read(), kind)
