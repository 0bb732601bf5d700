"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def storage(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow file system and path of a folder or file named as Spark names it
    (``file:/…``, ``hdfs://…``, ``s3://…`` or a plain absolute path)."""
    local = re.sub(r"^file:/+", "/", uri)
    return (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(uri)
