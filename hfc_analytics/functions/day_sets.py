"""Sets of dates stored as bitmaps: a map from 64-day block index to a bitmask with one bit per day.

Stored records include a day set so that merging the same day twice counts it only once. A year takes six map entries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SET_TYPE = "map<int,bigint>"


def _empty_bitmask() -> Column:
    return F.lit(0).cast("bigint")


def _day_block_index(day: Column) -> Column:
    return F.shiftright(F.unix_date(day), 6)


def _day_bitmask(day: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.unix_date(day), 64)
    )


def day_set(days: Column) -> Column:
    """Build a day set from an array of dates."""

    def build_block_bitmask(block: Column) -> Column:
        days_in_block = F.filter(days, lambda day: _day_block_index(day) == block)
        return F.aggregate(
            days_in_block,
            _empty_bitmask(),
            lambda acc, day: acc.bitwiseOR(_day_bitmask(day)),
        )

    blocks = F.array_distinct(F.transform(days, _day_block_index))
    return F.map_from_arrays(blocks, F.transform(blocks, build_block_bitmask))


def day_set_union(left: Column, right: Column) -> Column:
    """Return the union of two day sets. A null set is treated as empty."""
    merged = F.map_zip_with(
        left, right, lambda _, a, b: F.coalesce(a.bitwiseOR(b), a, b)
    )
    return F.coalesce(merged, left, right)


def day_set_size(days: Column) -> Column:
    """Count the days in a day set."""
    return F.aggregate(
        F.map_values(days),
        _empty_bitmask(),
        lambda acc, bitmask: acc + F.bit_count(bitmask),
    )
