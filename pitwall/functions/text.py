"""Column expressions for names and display texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(forename: Column, surname: Column) -> Column:
    """``forename surname``; null when either part is null, nothing trimmed."""
    return F.concat(forename, F.lit(" "), surname)


def blank_piece(name: Column, index: int) -> Column:
    """The ``index``-th (0-based) blank-separated piece of a text, or null."""
    return F.get(F.split(name, " "), index)


def joined_ref(left: Column, right: Column, sep: str = "-") -> Column:
    """Two texts joined by ``sep``; null when either is null."""
    return F.concat(left, F.lit(sep), right)
