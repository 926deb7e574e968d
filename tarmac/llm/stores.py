"""Opening files by byte range from tasks, in whatever store holds the work folder."""

from __future__ import annotations

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style URI or absolute path, and the path in it."""
    for hadoop, plain in (("s3a://", "s3://"), ("s3n://", "s3://")):
        if uri.startswith(hadoop):
            uri = plain + uri[len(hadoop):]
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[len("file:/"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)
