"""Skew-resistant window functions over each learner's rows in time order.

A plain window would send all rows of a hot key to one task. Instead, the full sort order is
range-partitioned into chunks of roughly equal size, which also splits up events that share a
timestamp because of a stuck clock. One window runs within each chunk, a second runs over one
summary row per learner and chunk, and the values carried over from earlier chunks are joined back.
The rows are sampled once and shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from armgauge.operators.ranges import build_range_bucketizer


@dataclass(frozen=True)
class Timeline:
    """A row ordering: partitioned by `keys`, sorted by the timestamp `time` and then by `ties`.

    `with_previous` and `with_running_sums` accept an optional `lookup_df` with one row per key. It
    is inner-joined to the chunk summaries, which adds its columns without a separate row-level join.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    backwards: bool = False

    def reversed(self) -> "Timeline":
        """Return a copy with the sort direction reversed."""
        return replace(self, backwards=not self.backwards)

    def with_previous(
        self,
        df: DataFrame,
        column: Column | str,
        output_col: str,
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add `output_col` with the previous row's `column`, or null for a key's first row.

        `column` must be non-null.
        """
        chunked = self._chunked(df).repartition(*self._chunk_keys)
        last_by = F.min_by if self.backwards else F.max_by
        last_value = last_by(column, F.struct(self.time, *self.ties)).alias("closing")
        carryover_df = (
            chunked.groupBy(self._chunk_keys)
            .agg(last_value)
            .select(
                *self._chunk_keys, F.lag("closing").over(self._across).alias("carried")
            )
        )
        local_df = chunked.withColumn("local", F.lag(column).over(self._within))
        return self._stitched(
            local_df,
            carryover_df,
            lookup_df,
            {output_col: F.coalesce("local", "carried")},
        )

    def with_running_sums(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add `<name>_before` (sum of preceding rows) and `<name>_total` for each of `values`."""

        def sum_preceding(summands: Mapping[str, Column], window: WindowSpec) -> Column:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            sums = {
                name: F.sum(value).over(preceding_window)
                for name, value in summands.items()
            }
            return F.struct(
                *(F.coalesce(sums[name], F.lit(0)).alias(name) for name in sums)
            )

        chunked = self._chunked(df)
        key_window = self._across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carryover_df = (
            chunked.groupBy(self._chunk_keys)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(
                *self._chunk_keys,
                sum_preceding(
                    {name: F.col(name) for name in values}, self._across
                ).alias("carried"),
                *(
                    F.sum(name).over(key_window).alias(f"{name}_total")
                    for name in values
                ),
            )
        )
        local_df = chunked.withColumn("local", sum_preceding(values, self._within))
        running_sums = {
            f"{n}_before": F.col("carried")[n] + F.col("local")[n] for n in values
        }
        return self._stitched(local_df, carryover_df, lookup_df, running_sums)

    def _stitched(
        self,
        local_df: DataFrame,
        carryover_df: DataFrame,
        lookup_df: DataFrame | None,
        output_cols: Mapping[str, Column],
    ) -> DataFrame:
        if lookup_df is not None:
            carryover_df = carryover_df.join(lookup_df, list(self.keys))
        joined = local_df.join(carryover_df, self._chunk_keys)
        return joined.withColumns(output_cols).drop("chunk", "carried", "local")

    @property
    def _chunk_keys(self) -> list[str]:
        return [*self.keys, "chunk"]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(self._chunk_keys).orderBy(
            self._order(self.time, *self.ties)
        )

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self._order("chunk"))

    def _order(self, *col_names: str) -> list[Column]:
        return [F.desc(name) if self.backwards else F.asc(name) for name in col_names]

    def _chunked(self, df: DataFrame) -> DataFrame:
        sort_key = F.struct(*self.keys, self.time, *self.ties)
        return build_range_bucketizer(df, sort_key)(df, "chunk", sort_key)
