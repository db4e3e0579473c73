"""Join helpers for null keys and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.session import checkpoint, materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_HASHES = 4_000_000
_ROW_OVERHEAD_BYTES = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_key_names = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df``, whose join keys may be heavily skewed. Null keys never match.

    Adaptive query execution broadcasts ``lookup`` if it is small enough, and otherwise splits skewed partitions across
    tasks. Splitting requires both sides to come directly from a shuffle, which is not the case if ``lookup`` was just
    grouped by ``keys``. A null-safe join uses derived join keys, so it forces that shuffle on both sides.
    """
    return join_null_safe(df, lookup.filter(all_not_null(*keys)), keys, how)


def prefilter(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return a superset of the rows matching ``keys``. This is only an optimization; callers must tolerate extra rows.

    If the estimated size of ``keys`` fits in ``max_bytes``, a broadcast semi join drops unmatched rows before any
    shuffle. Otherwise, ``df`` is returned unchanged.
    """
    keys = checkpoint(keys)
    size_bytes = (
        keys.agg(
            F.sum(F.octet_length(F.concat_ws("", *keys.columns)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return (
        join_null_safe(df, F.broadcast(keys), keys.columns, "left_semi")
        if size_bytes <= max_bytes
        else df
    )


def split_by_key_hashes(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_HASHES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a superset of the rows matching ``keys`` and the remaining rows, without a shuffle.

    Only the key hashes are broadcast. If there are more than ``max_keys``, or broadcast joins are disabled for the
    session, all rows are returned in the first DataFrame.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    hashes = materialize(keys.select(key_hash.alias("key_hash")))
    if hashes.count() > max_keys:
        return df, df.limit(0)
    broadcast_hashes = F.broadcast(hashes)
    condition = key_hash == F.col("key_hash")
    return df.join(broadcast_hashes, condition, "left_semi"), df.join(
        broadcast_hashes, condition, "left_anti"
    )
