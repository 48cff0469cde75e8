"""Small helpers shared by the column-function modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def to_col(c: ColumnOrName) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c
