"""Small driver-side file operations on shared storage: markers and pointers.

Tables are written by Spark; these helpers only create, read and move tiny
control files (batch markers, ``_current`` pointers) through the Arrow
filesystem of the root URI, so they work the same on local disks, HDFS and
object stores. A pointer is replaced by writing a new file and moving it
over the old one, which readers observe atomically.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _resolve(path: str):
    return fs.FileSystem.from_uri(path)


def is_local(path: str) -> bool:
    """Whether ``path`` lies on a local or mounted disk, as plain paths do."""
    return path.startswith(("/", "file:"))


def exists(path: str) -> bool:
    filesystem, p = _resolve(path)
    return filesystem.get_file_info(p).type != fs.FileType.NotFound


def existing(paths: list[str]) -> list[str]:
    """Those of ``paths`` (of one filesystem) that exist."""
    if not paths:
        return []
    filesystem, _ = _resolve(paths[0])
    infos = filesystem.get_file_info([_resolve(p)[1] for p in paths])
    return [p for p, info in zip(paths, infos) if info.type != fs.FileType.NotFound]


def write_text(path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically (temporary file, then move)."""
    filesystem, p = _resolve(path)
    parent = p.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    filesystem.move(tmp, p)


def read_text(path: str) -> str | None:
    filesystem, p = _resolve(path)
    if filesystem.get_file_info(p).type == fs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(p) as f:
        return f.read().decode("utf-8")


def remove_tree(path: str) -> None:
    """Remove a folder this process created in the same run (staging data)."""
    filesystem, p = _resolve(path)
    if filesystem.get_file_info(p).type != fs.FileType.NotFound:
        filesystem.delete_dir(p)


def list_dirs(path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it is missing)."""
    filesystem, p = _resolve(path)
    if filesystem.get_file_info(p).type == fs.FileType.NotFound:
        return []
    return [i.base_name for i in filesystem.get_file_info(fs.FileSelector(p)) if i.type == fs.FileType.Directory]


def file_fingerprint(path: str) -> tuple:
    """``(name, size, modification time)`` of a file, or of every file under
    a folder, to tell whether a table changed."""
    filesystem, p = _resolve(path)
    info = filesystem.get_file_info(p)
    if info.type == fs.FileType.File:
        infos = [info]
    elif info.type == fs.FileType.Directory:
        infos = [i for i in filesystem.get_file_info(fs.FileSelector(p, recursive=True)) if i.type == fs.FileType.File]
    else:
        return ()
    return tuple(sorted((i.path, i.size, i.mtime_ns) for i in infos))
