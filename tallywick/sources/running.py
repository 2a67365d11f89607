"""A keyed aggregate table where each load writes only its own changes, regardless of table size.

Each load is stored in its own directory, and rows with the same key are merged on read. Tiered
compaction limits the number of directories: every eighth load is compacted with the previous
seven, every 64th with the previous 63, and so on. A row is therefore rewritten once per
compaction level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from tallywick.execution import broadcast_if_small, materialize
from tallywick.functions.columns import named
from tallywick.sources import tables

_COMPACTION_BASE = 8
_NUM_BUCKETS = 1024


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A merge-on-read table at ``path``. ``merges`` maps non-key columns to aggregate functions.

    Keys must be non-null. Loads are numbered from 1 and must arrive in order from a single writer.
    """

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str]
    merges: Mapping[str, str] = field(default_factory=dict)

    def last_load(self) -> int:
        """Return the ID of the last committed load, or 0 if there is none."""
        commits_df = tables.read_table_or_empty(
            self.spark, f"{self.path}/_state/last_load", "load bigint"
        )
        return max((commit.load for commit in commits_df.collect()), default=0)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._merged(self._rows(_iter_load_dirs(self.last_load())))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return one merged row for each key of ``lookup_df`` that exists in the table.

        Files are sorted by the first key and a hash of all keys, so small lookups skip most data.
        """
        load_dirs = list(_iter_load_dirs(self.last_load()))
        leading_key = self.keys[0]
        if not load_dirs:
            return self._rows(load_dirs)
        keys_df = broadcast_if_small(lookup_df.select(*self.keys))
        min_key, max_key, buckets = keys_df.agg(
            F.min(leading_key), F.max(leading_key), collect_set(self._bucket)
        ).first()
        pruning_filter = col(leading_key).between(min_key, max_key) & col(
            "bucket"
        ).isin(buckets)
        return self._merged(
            self._rows(load_dirs, pruning_filter).join(
                keys_df, list(self.keys), "left_semi"
            )
        )

    def mark_new(self, df: DataFrame) -> DataFrame:
        """Add ``is_new`` to flag keys not currently in the table, evaluating the join only once."""
        existing_keys_df = self.lookup(df).select(
            *self.keys, lit(False).alias("is_new")
        )
        flagged_df = df.join(existing_keys_df, list(self.keys), "left").fillna(
            True, ["is_new"]
        )
        # Before the first load Spark optimizes the join away, so there is no need to materialize.
        return materialize(flagged_df) if existing_keys_df.inputFiles() else flagged_df

    def add(self, changes_df: DataFrame, load_id: int) -> None:
        """Merge ``changes_df`` into the table, unless ``load_id`` is already committed."""
        last_load_id = self.last_load()
        if not 1 <= load_id <= last_load_id + 1:
            raise ValueError(
                f"Load {load_id} is out of order: {self.path} expects load {last_load_id + 1}."
            )
        if load_id <= last_load_id:
            return
        df = changes_df.select(*self.keys, *self.merges)
        if dirs_to_compact := set(_iter_load_dirs(last_load_id)) - set(
            _iter_load_dirs(load_id)
        ):
            df = self._merged(df.unionByName(self._rows(dirs_to_compact)))
        # Only the order within files matters; a global sort would compute the rows twice.
        rebalanced_df = df.hint("rebalance", self.keys[0]).withColumn(
            "bucket", self._bucket
        )
        sorted_df = rebalanced_df.sortWithinPartitions(self.keys[0], "bucket")
        # Readers ignore this directory until the commit marker is written, so the load is atomic.
        sorted_df.write.parquet(
            f"{self.path}/{next(_iter_load_dirs(load_id))}", "overwrite"
        )
        commit_df = self.spark.range(load_id, load_id + 1, numPartitions=1).toDF("load")
        tables.write_run(commit_df, f"{self.path}/_state/last_load", str(load_id % 2))

    @property
    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), _NUM_BUCKETS)

    def _rows(
        self, load_dirs: Iterable[str], condition: Column | str = "true"
    ) -> DataFrame:
        paths = [f"{self.path}/{load_dir}" for load_dir in load_dirs]
        if not paths:
            return tables.empty(self.spark, self.ddl)
        stored_df = self.spark.read.schema(f"{self.ddl}, bucket int").parquet(*paths)
        return stored_df.filter(condition).drop("bucket")

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = named(
            **{
                column: f"{agg_func}({column})"
                for column, agg_func in self.merges.items()
            }
        )
        return df.groupBy(*self.keys).agg(*agg_exprs) if agg_exprs else df.distinct()


def _iter_load_dirs(num_loads: int) -> Iterator[str]:
    """Yield the directories that hold the first ``num_loads`` loads, newest first.

    A name is reused only a full cycle after it is retired, so in-flight readers can finish.
    """
    level = 0
    while num_loads:
        for index in range(num_loads, num_loads - num_loads % _COMPACTION_BASE, -1):
            yield f"loads-{level}-{index % (2 * _COMPACTION_BASE)}"
        num_loads = num_loads // _COMPACTION_BASE
        level = level + 1
