"""Files in the folders that all machines share, opened inside tasks."""

from __future__ import annotations

from urllib.parse import unquote

from pyarrow.fs import FileSystem


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + unquote(path[5:]).lstrip("/")
    return FileSystem.from_uri(path)
