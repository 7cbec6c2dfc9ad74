"""Files and tables that tasks share.

Tasks write into a folder of the shared file system that the cluster names in
`spark.checkpoint.dir`. Each attempt of a task writes files under names of its
own and reports them in its result; files of attempts that were lost or
repeated are in no result and are never read.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from factorlake.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, computed once, written as Parquet to a new shared
    folder and read back; a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_file(folder: str, suffix: str):
    """A new file in the folder, open for writing, and its path."""
    system, path = pafs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{path}/{name}"), f"{folder}/{name}"


def open_file(path: str):
    """The file at the path, open for reading anywhere in it."""
    system, inner = pafs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def map_file(path: str) -> np.ndarray:
    """The file's bytes, mapped into memory. A file that is not on a mounted
    disk is copied to an unnamed temporary file, which goes with the worker."""
    system, inner = pafs.FileSystem.from_uri(path)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(inner, np.uint8, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(inner) as source:
        while part := source.read(8 << 20):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")
