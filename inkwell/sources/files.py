"""File listings (``path, modification_time, length, content``) as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Path up to (not including) the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def once_per_path(files: DataFrame) -> DataFrame:
    """A file listed more than once counts once (listings of one path are copies)."""
    return files.dropDuplicates(["path"])
