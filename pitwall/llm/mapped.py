"""Arrays in files that workers map into memory and look values up in."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession

from pitwall.session import fresh_dir


def new_array_folder(spark: SparkSession, label: str, folder: str | None = None) -> str:
    """A folder for arrays: ``folder``, or a new one in the session's shared folder."""
    folder = folder or fresh_dir(spark, label)
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        raise ValueError(f"Workers map the arrays' files into memory, so {folder} must be a folder that every machine has mounted")
    os.makedirs(folder, exist_ok=True)
    return folder


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file whole or not at all; tasks that run twice write the same."""
    draft = f"{folder}/{name}-{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        np.save(file, array)
    os.replace(draft, f"{folder}/{name}.npy")


class MappedArrays:
    """The arrays of one folder, dealt over numbered parts."""

    def __init__(self, folder: str, parts: int) -> None:
        self.folder, self.parts, self.files = folder, parts, {}

    def array(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            path = f"{self.folder}/{name}.npy"
            # A part without values has no file.
            self.files[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.files[name]

    def find(self, kind: str, parts: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each part, which keys its sorted array ``kind`` has, and where."""
        order = np.argsort(parts.astype(np.uint16) if self.parts < 1 << 16 else parts, kind="stable")
        bounds = np.searchsorted(parts[order], np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(bounds)):
            known = self.array(f"{kind}-{part}")
            if known is not None and len(known):
                rows = order[bounds[part]:bounds[part + 1]]
                place = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
                hit = known[place] == keys[rows]
                yield part, rows[hit], place[hit]
