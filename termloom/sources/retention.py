"""Cleanup of data that is no longer referenced by any version of a table or index.

Only folders written by the current application are ever deleted. Folders from earlier runs are reported instead, for
their owner's retention job to handle, so a misconfigured root cannot cause data loss.
"""

import time
from collections.abc import Collection
from datetime import timedelta
from typing import NamedTuple

from termloom.sources.files import Folder

DEFAULT_GRACE_PERIOD = timedelta(days=1)


class CleanupResult(NamedTuple):
    """The unused folders that were ``removed``, and those that were ``left`` because another run wrote them."""

    removed: list[str]
    left: list[str]


def find_unused_data(root: Folder, used_paths: Collection[str]) -> list[str]:
    """Return the data folders, or partitions of shared folders, that are not in ``used_paths``."""
    used_parents = {path.rpartition("/")[0] for path in used_paths}
    unused_paths = []
    for folder in (f"data/{name}" for name in root.children("data")):
        partitions = (
            [f"{folder}/{name}" for name in root.children(folder) if "=" in name]
            if folder in used_parents
            else None
        )
        unused_paths += [
            path for path in partitions or [folder] if path not in used_paths
        ]
    return unused_paths


def reclaim(
    root: Folder, used_paths: Collection[str], grace_period: timedelta
) -> CleanupResult:
    """Delete unused data last modified at least ``grace_period`` ago. Newer data may belong to a pending commit."""
    result = CleanupResult([], [])
    for path in find_unused_data(root, used_paths):
        if not is_within_grace_period(root, path, grace_period):
            (result.removed if root.remove_own(path) else result.left).append(
                root / path
            )
    return result


def is_within_grace_period(root: Folder, path: str, grace_period: timedelta) -> bool:
    return (
        grace_period > timedelta(0)
        and root.modified_at(path) > time.time() - grace_period.total_seconds()
    )
