"""Columns of the caller that share a name with columns of an operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_aside(columns: list[str], taken: tuple[str, ...]) -> dict[str, str]:
    """New names for the ``columns`` that clash with ``taken``, whatever their case."""
    return {c: f"_own_{c}" for c in columns if c.lower() in taken}


def restored(columns: list[str], aside: dict[str, str]) -> list[Column]:
    """All ``columns`` under their first names."""
    return [F.col(aside.get(c, c)).alias(c) for c in columns]
