"""Column-expression helpers shared by the rule and license operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str) -> Column:
    """Non-empty pieces of ``text`` between characters of the class ``separators``."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")
