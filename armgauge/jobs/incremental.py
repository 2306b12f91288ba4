"""Update the arm report incrementally, without rereading earlier loads."""

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.columns import conform_columns
from armgauge.functions.times import utc_month
from armgauge.jobs.publishing import REPORT_TABLE, publish_metrics
from armgauge.operators.report import (
    REPORT_SCHEMA,
    COUNTS_SCHEMA,
    learner_tallies,
    compute_learner_totals,
    merge_tallies,
    build_report_from_totals,
)
from armgauge.sources.warehouse import Warehouse


class LoadChangedError(ValueError):
    """Raised when a merged load changes, other than by adding newer rows to the latest load."""


class LoadStats(NamedTuple):
    """A load's row count and maximum `received_at`, in epoch microseconds."""

    rows: int
    latest: int


def _load_stats_columns() -> list[Column]:
    max_received_at = F.unix_micros(F.max(F.col("received_at").cast("timestamp")))
    return [F.count("*"), F.coalesce(max_received_at, F.lit(0))]


class IncrementalReport:
    """A cumulative report over all loads, backed by persisted per-learner aggregates.

    A load is committed in three steps, each labeled with the load's ID and stats: merge the
    aggregates, append to the history, and publish the report. Any interrupted commit is completed
    first, so every row is counted exactly once.
    """

    def __init__(self, learners: DataFrame, outcomes: DataFrame, warehouse: Warehouse):
        self._learners = learners
        self._outcomes = outcomes
        self._warehouse = warehouse
        self._tallies = warehouse.table("learner_tallies", COUNTS_SCHEMA)
        self._history = warehouse.table(
            "group_metrics_history", f"load_id string, {REPORT_SCHEMA}"
        )

    def add_load(
        self, load_id: str, logs: DataFrame, stats: LoadStats | None = None
    ) -> None:
        """Merge a load of log rows and publish the report. Replaying a load is a no-op.

        The latest load may be resubmitted with newer rows, in which case only those are merged. Any
        other change to a previously merged load raises `LoadChangedError`.
        """
        self._publish_pending()
        logs = conform_columns(logs, defaults={"received_at": None})
        stats = stats or LoadStats(*logs.agg(*_load_stats_columns()).first())
        stats_by_load = self._extents()
        previous = stats_by_load.get(load_id)
        if previous == stats:
            return
        if previous:
            logs = logs.filter(
                F.col("received_at") > F.timestamp_micros(F.lit(previous.latest))
            )
            is_append_only = (
                stats.latest > previous.latest
                and previous.rows + logs.count() == stats.rows
            )
            if not is_append_only or load_id != next(reversed(stats_by_load)):
                raise LoadChangedError(
                    f"load {load_id} was merged as {previous} and is now {stats}"
                )
        combined = self._tallies.read().unionByName(
            learner_tallies(logs, self._outcomes)
        )
        self._tallies.replace(
            merge_tallies(combined), _format_commit_label(load_id, stats)
        )
        self._publish_pending()

    def history(self) -> DataFrame:
        """Return the most recently published report for each `load_id`."""
        return self._history.read(
            {
                _format_commit_label(*load) for load in self._extents().items()
            }.__contains__
        )

    def _extents(self) -> dict[str, LoadStats]:
        label_parts = (label.rsplit("_", 2) for label in self._history.labels())
        return {
            load_id: LoadStats(int(row_count), int(latest))
            for load_id, row_count, latest in label_parts
        }

    def _publish_pending(self) -> None:
        label = self._tallies.last_label()
        if label is None or self._warehouse.table(REPORT_TABLE).last_label() == label:
            return
        report = build_report_from_totals(
            self._learners, compute_learner_totals(self._tallies.read())
        )
        load_id = F.lit(label.rsplit("_", 2)[0]).alias("load_id")
        history_entry = self._history.append(report.select(load_id, "*"), label)
        publish_metrics(history_entry.drop("load_id"), self._warehouse, label)


def _format_commit_label(load_id: str, stats: LoadStats) -> str:
    return f"{load_id}_{stats.rows}_{stats.latest}"


def iter_monthly_loads(logs: DataFrame) -> Iterator[tuple[date, DataFrame, LoadStats]]:
    """Yield one load per UTC month of `received_at`, oldest first, using filters that push down."""
    monthly_stats = logs.groupBy(utc_month("received_at")).agg(*_load_stats_columns())
    for month, *stats in sorted(monthly_stats.collect()):
        start = datetime.combine(month, time(), timezone.utc)
        end = (start + timedelta(days=31)).replace(day=1)
        in_month = (F.col("received_at") >= start) & (F.col("received_at") < end)
        yield month, logs.filter(in_month), LoadStats(*stats)
