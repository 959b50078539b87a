"""Key skew detection: separate keys that fit in one window partition from hot keys that must be split across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from carryover.runtime.session import get_max_group_rows, get_shuffle_partitions
from carryover.runtime.threads import run_concurrently

_BUCKETS_PER_PARTITION = 32
# Cap the partition count used for bucketing, which bounds the number of counts collected to the driver.
_MAX_PARTITIONS = 16_384


@dataclass(frozen=True)
class KeySkew:
    """Key skew statistics: an upper bound on rows per key (`largest`) and the skewed hash buckets.

    Keys are counted by hash bucket, so counts are reduced map-side regardless of key cardinality.
    A bucket is skewed if its row count exceeds both the session's `groupRows` and half the average
    shuffle partition size. The number of skewed buckets is at most twice the number of partitions.
    """

    largest: int
    n_buckets: int = 1
    crowded_buckets: tuple[int, ...] = ()

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> KeySkew:
        max_group_rows = get_max_group_rows(df.sparkSession)
        n_partitions = min(get_shuffle_partitions(df.sparkSession), _MAX_PARTITIONS)
        n_buckets = _BUCKETS_PER_PARTITION * n_partitions
        counts = (
            df.selectExpr(f"{_hash_bucket_sql(keys, n_buckets)} AS bucket")
            .rollup("bucket")
            .count()
        )
        bucket_sizes = dict(
            counts.filter(f"count > {max_group_rows}")
            .orderBy(desc("count"))
            .take(2 * n_partitions + 1)
        )
        skew_threshold = bucket_sizes.pop(None, 0) / (2 * n_partitions)
        skewed_buckets = sorted(
            bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
        )
        return cls(
            max(bucket_sizes.values(), default=max_group_rows),
            n_buckets,
            tuple(skewed_buckets),
        )

    @property
    def any(self) -> bool:
        return bool(self.crowded_buckets)

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys` if there is no skew, so that windows on finer-grained keys need no shuffle."""
        return df if self.any else df.repartition(*keys)

    def apart(
        self, keys: Sequence[str], transform: Callable[..., DataFrame], *dfs: DataFrame
    ) -> DataFrame:
        """Run `transform(*dfs, skew)` separately on unskewed and skewed keys, and union the results.

        Unskewed keys then need one shuffle for any number of windows, and only skewed keys incur the
        cost of splitting. The `skew` passed to `transform` is also valid for any finer-grained key.
        """
        if len(self.crowded_buckets) in (0, self.n_buckets):
            return transform(*dfs, self)
        is_skewed = expr(
            f"{_hash_bucket_sql(keys, self.n_buckets)} IN ({', '.join(map(str, self.crowded_buckets))})"
        )
        unskewed_df, skewed_df = run_concurrently(
            dfs[0].sparkSession,
            lambda: transform(
                *(df.filter(~is_skewed) for df in dfs), KeySkew(self.largest)
            ),
            lambda: transform(
                *(df.filter(is_skewed) for df in dfs), KeySkew(self.largest, 1, (0,))
            ),
        )
        return unskewed_df.unionByName(skewed_df)


def _hash_bucket_sql(keys: Sequence[str], n_buckets: int) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {n_buckets})"
