"""Validation and repair of the dirty L1 delivery lines and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import PARTIAL_DATE, WS_CLASS, strip


def fix_swapped(records: DataFrame, date_col: str = "publisheddate",
                categories_col: str = "categories") -> DataFrame:
    """Swap date and categories where categories is a partial date and the date is blank.

    The test ignores outer white space in categories; the values move unchanged.
    """
    cat_is_date = F.coalesce(strip(categories_col).rlike(PARTIAL_DATE), F.lit(False))
    date_blank = F.col(date_col).isNull() | F.col(date_col).rlike(f"^{WS_CLASS}*\\z")
    swap = cat_is_date & date_blank
    return records.withColumns({
        date_col: F.when(swap, F.col(categories_col)).otherwise(F.col(date_col)),
        categories_col: F.when(swap, F.col(date_col)).otherwise(F.col(categories_col)),
    })
