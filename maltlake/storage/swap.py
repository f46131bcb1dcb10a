"""Replace a stored folder with a staged version.

Jobs never modify live data in place. They write to a staging folder and then rename:

1. the old folder to ``_outgoing/<name>``,
2. the staged folder to ``<name>``,
3. the outgoing folder to ``_superseded/<name>/<time>``, where it is archived so that a run can be rolled back.

Readers fall back to the outgoing folder, so they see a complete version no matter where a job is interrupted.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from contextlib import AbstractContextManager

from maltlake.errors import LakeError
from maltlake.storage import files

READY_MARKER = "_READY"
OUTGOING_FOLDER = "_outgoing"

MoveFunction = Callable[[str, str], None]


def staging_folder(root: str) -> AbstractContextManager[str]:
    """Provide a private staging folder on the same file system as ``root``, hidden from readers of ``root``."""
    return files.private_folder(f"{root}/_staging")


def swap_in(staging_path: str, target: str, move: MoveFunction | None = None) -> None:
    """Replace ``target`` with ``staging_path``. Calling it again completes an interrupted swap.

    ``move`` performs the renames; pass ``trees.move_folder`` for folders that may contain many files.
    """
    move = move or files.move
    if files.exists(staging_path):
        if files.exists(target):
            _archive_version(_outgoing(target), target, move)
            move(target, _outgoing(target))
        move(staging_path, target)
    elif not files.exists(target):
        raise LakeError(f"nothing was staged for {target}")
    _archive_version(_outgoing(target), target, move)


def withdraw(target: str) -> None:
    """Archive ``target``, if it exists, without replacing it."""
    for version_path in (_outgoing(target), target):
        _archive_version(version_path, target, files.move)


def resolve_current_path(target: str) -> str | None:
    """Return the path of the current version of ``target``, or None if there is none."""
    return next(
        (path for path in (target, _outgoing(target)) if files.exists(path)), None
    )


def list_current_folders(root: str, prefix: str) -> list[str]:
    """List the names of the folders in ``root`` that start with ``prefix`` and have a current version."""
    return sorted(
        {
            *files.list_folder_names(root, prefix),
            *files.list_folder_names(f"{root}/{OUTGOING_FOLDER}", prefix),
        }
    )


def mark_ready(folder: str) -> None:
    """Mark ``folder`` as ready for the next stage. Marking a staged folder publishes the data and marker together."""
    files.write_bytes(f"{folder}/{READY_MARKER}", b"")


def unmark_ready(folder: str) -> None:
    """Undo ``mark_ready``."""
    if files.exists(f"{folder}/{READY_MARKER}"):
        files.move(f"{folder}/{READY_MARKER}", f"{folder}/_REOPENED")


def is_ready(folder: str) -> bool:
    """Return whether the current version of ``folder`` has a ready marker."""
    path = resolve_current_path(folder)
    return path is not None and files.exists(f"{path}/{READY_MARKER}")


def _outgoing(target: str) -> str:
    parent, name = posixpath.split(target)
    return f"{parent}/{OUTGOING_FOLDER}/{name}"


def _archive_version(version_path: str, target: str, move: MoveFunction) -> None:
    parent, name = posixpath.split(target)
    if files.exists(version_path):
        move(
            version_path, f"{parent}/_superseded/{name}/{files.generate_unique_name()}"
        )
