"""Incremental updates to the experiment arm report from the event stream.

Each metric is a sum over members divided by its base (the denominator). A batch updates the totals
of the members it has events for, then applies the deltas to each group's sums and bases. No rows
are shuffled or written for other members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armgauge.jobs.publishing import publish_metrics
from armgauge.operators.joins import broadcast_if_small, filter_by_keys
from armgauge.operators.learners import members
from armgauge.operators.report import (
    COUNT_COLUMNS,
    compute_learner_progress,
    metric_value_columns,
)
from armgauge.sources.scratch import materialize
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.streaming.running import start
from armgauge.terms import GROUP_COLUMN, METRICS

_TOTAL_COLUMNS = (*COUNT_COLUMNS, "mastered")


def _progress_table(warehouse: Warehouse) -> Table:
    """Return the table of members' mastered `outcomes` and totals `before`/`after` their last batch."""
    totals_type = f"struct<{', '.join(f'{name}: bigint' for name in _TOTAL_COLUMNS)}>"
    schema = f"learner_id string, {GROUP_COLUMN} string, outcomes array<string>"
    schema = f"{schema}, before {totals_type}, after {totals_type}"
    return warehouse.table("member_progress", schema, key=["learner_id"])


def maintain_report(
    events: DataFrame,
    learners: DataFrame,
    outcomes: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the stored report after every micro-batch."""
    progress_table = _progress_table(warehouse)
    sums_table = warehouse.table("group_sums")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if sums_table.last_label() != label:
            batch_progress = materialize(compute_learner_progress(batch_df, outcomes))
            updated_progress = progress_table.upsert(
                _compute_updated_progress(progress_table, batch_progress, learners),
                label,
            )
            deltas = _compute_group_deltas(
                updated_progress.select(GROUP_COLUMN, "after.*"), +1
            ).union(
                _compute_group_deltas(
                    updated_progress.select(GROUP_COLUMN, "before.*"), -1
                )
            )
            sums_table.replace(
                _sum_by_group(_get_group_sums(learners, warehouse).union(deltas)), label
            )
        publish_metrics(read_current_report(learners, warehouse), warehouse)

    return start(events.writeStream, process_batch, warehouse, "report", interval)


def read_current_report(learners: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the report for all batches so far, or a zero-event report before the first batch."""
    means = (F.try_divide(name, f"{name}_base").alias(name) for name in METRICS)
    # The CTR denominator counts every member, so it equals the group size.
    group_size = F.col("ctr_base").alias("group_size")
    return (
        _get_group_sums(learners, warehouse)
        .select(GROUP_COLUMN, group_size, *means)
        .na.fill(0)
    )


def _compute_updated_progress(
    progress_table: Table, batch_progress: DataFrame, learners: DataFrame
) -> DataFrame:
    """Return updated progress table rows for the members in `batch_progress`."""
    stored_progress = progress_table.read().select(
        "learner_id", "after", F.col("outcomes").alias("known")
    )
    if progress_table.exists():
        stored_progress = filter_by_keys(
            stored_progress, batch_progress.select("learner_id")
        )
    totals_before = {
        name: F.coalesce(f"after.{name}", F.lit(0)).alias(name)
        for name in _TOTAL_COLUMNS
    }
    mastered_outcomes = F.array_union(F.coalesce("known", F.array()), "outcomes")
    counts_after = [
        (totals_before[name] + F.col(name)).alias(name) for name in COUNT_COLUMNS
    ]
    return (
        members(learners)
        .join(broadcast_if_small(batch_progress), "learner_id")
        .join(stored_progress, "learner_id", "left")
        .select(
            "learner_id",
            GROUP_COLUMN,
            mastered_outcomes.alias("outcomes"),
            F.struct(*totals_before.values()).alias("before"),
            F.struct(*counts_after, F.size(mastered_outcomes).alias("mastered")).alias(
                "after"
            ),
        )
    )


def _compute_group_deltas(member_totals: DataFrame, sign: int) -> DataFrame:
    """Return each member's contribution to their group's sums and bases, multiplied by `sign`."""
    deltas = {}
    for name, metric_value in metric_value_columns().items():
        deltas[name] = sign * F.coalesce(metric_value, F.lit(0))
        deltas[f"{name}_base"] = sign * metric_value.isNotNull().cast("bigint")
    return member_totals.select(
        GROUP_COLUMN, *(delta.alias(name) for name, delta in deltas.items())
    )


def _sum_by_group(df: DataFrame) -> DataFrame:
    return df.groupBy(GROUP_COLUMN).agg(
        *(F.sum(name).alias(name) for name in df.columns[1:])
    )


def _get_group_sums(learners: DataFrame, warehouse: Warehouse) -> DataFrame:
    if warehouse.table("group_sums").exists():
        return warehouse.table("group_sums").read()
    return _sum_by_group(
        _compute_group_deltas(
            members(learners).withColumns(dict.fromkeys(_TOTAL_COLUMNS, F.lit(0))), +1
        )
    )
