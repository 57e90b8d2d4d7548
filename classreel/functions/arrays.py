"""Helpers for array columns in documents."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct


def array_or_empty(items: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(items, array())


def collect_in_order(value: Column, order_col: str) -> Column:
    """Collect a group's values into an array sorted by ``order_col``, regardless of input row order."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]
