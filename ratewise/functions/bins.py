"""Histogram bin expressions.

Bins of width ``w`` are centred on multiples of ``w`` and right-closed:
bin ``b`` covers ((b - 0.5) w, (b + 0.5) w].  The lowest bin also includes
its left edge, so the smallest value goes to the bin whose left edge it
sits on.  Values within ``eps`` of an edge count as on it, so float noise
in computed values cannot move them across a boundary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowest_bin(minimum: float, width: float, eps: float = 0.0) -> int:
    """Index of the bin that holds the smallest value, its left edge included."""
    return math.floor(minimum / width - 0.5 + eps / width) + 1


def bin_index(value: Column, width: float, first_bin: int, eps: float = 0.0) -> Column:
    """Right-closed bin index of ``value``, never below ``first_bin``."""
    raw = F.ceil(value / F.lit(width) - F.lit(0.5) - F.lit(eps / width))
    return F.greatest(raw, F.lit(first_bin)).cast("bigint")
