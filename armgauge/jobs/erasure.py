"""Erase deleted learners' data from the warehouse."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from armgauge.functions.columns import MissingColumnError
from armgauge.jobs.publishing import publish_report_from_warehouse
from armgauge.operators.joins import broadcast_if_small
from armgauge.operators.report import learner_tallies, compute_learner_totals
from armgauge.session import run_concurrently
from armgauge.sources.scratch import materialize, release
from armgauge.sources.warehouse import Warehouse

# Tables subject to erasure, mapped to their learner ID column.
PERSONAL_DATA_TABLES = {
    "learners": "_id",
    "logs": "learner_id",
    "recommendation_impressions": "learner_id",
}

_log = logging.getLogger(__name__)


def get_deleted_learners(updates: DataFrame) -> DataFrame:
    """Return each `learner_id` whose latest update is a delete, breaking ties by highest `update_id`."""
    is_deleted = F.max_by("deleted", F.struct("changed_at", "update_id")).alias(
        "deleted"
    )
    return (
        updates.groupBy("learner_id")
        .agg(is_deleted)
        .filter("deleted")
        .select("learner_id")
    )


def erase_learners(
    spark: SparkSession, warehouse_location: str, updates: DataFrame
) -> DataFrame:
    """Erase deleted learners, republish the snapshot and report, and return a per-table summary.

    Tables with no matching rows are not rewritten, so a rerun only completes unfinished work.
    Superseded table versions written by this run are removed. Jobs never remove versions from
    earlier runs: erasure is complete only once the owner deletes the folders listed by
    `Warehouse.superseded()`, and each run logs a warning until then. Quarantined files and other
    jobs' tables are not modified.
    """
    warehouse = Warehouse(spark, warehouse_location)
    erased = materialize(get_deleted_learners(updates).toDF("erased_id"))
    existing_tables = [
        name for name in PERSONAL_DATA_TABLES if warehouse.table(name).exists()
    ]
    if not existing_tables:
        raise FileNotFoundError(f"no tables in {warehouse.location}")
    totals = _compute_log_totals(warehouse)
    counts_by_table = {
        name: _count_rows_by_learner(warehouse, name, totals)
        for name in existing_tables
    }
    summary = materialize(_summarize_erasure(counts_by_table, erased))
    run_concurrently(
        spark,
        *(
            partial(_erase_from_table, warehouse, entry, erased)
            for entry in summary.collect()
        ),
    )
    # The totals can be reused: the report only uses those of remaining learners, which are unchanged.
    publish_report_from_warehouse(spark, warehouse_location, totals)
    if totals is not None:
        release(totals)
    for folder in warehouse.superseded():
        _log.warning("delete %s to complete the erasure", folder)
    return summary


def _compute_log_totals(warehouse: Warehouse) -> DataFrame | None:
    """Compute report totals per learner, including the null ID. Return None if inputs are missing."""
    # `learner_tallies` drops null IDs, so replace them with an empty string and flag those rows.
    learner_id = F.col("learner_id").cast("string")
    null_safe_columns = {
        "learner_id": F.coalesce(learner_id, F.lit("")),
        "known": learner_id.isNotNull(),
    }
    try:
        logs = warehouse.table("logs").read()
        outcomes = warehouse.table("outcomes").read()
        aggregates = learner_tallies(
            logs.withColumns(null_safe_columns), outcomes, by=["known"]
        )
    except (FileNotFoundError, MissingColumnError):
        # Missing inputs must not block erasure; publishing the report raises the error again later.
        return None
    with_null_ids = aggregates.withColumn(
        "learner_id", F.when(F.col("known"), learner_id)
    )
    return materialize(compute_learner_totals(with_null_ids))


def _count_rows_by_learner(
    warehouse: Warehouse, table_name: str, log_totals: DataFrame | None
) -> DataFrame:
    """Return (learner ID, partial count) pairs that sum to each learner's row count in the table."""
    if table_name == "logs" and log_totals is not None:
        return log_totals.select("learner_id", "events")
    learner_id = F.col(PERSONAL_DATA_TABLES[table_name]).cast("string")
    return warehouse.table(table_name).read().select(learner_id, F.lit(1))


def _summarize_erasure(
    counts_by_table: Mapping[str, DataFrame], erased: DataFrame
) -> DataFrame:
    """Count erased and retained rows and IDs per table, including empty tables, in a single pass."""
    is_erased = F.col("erased_id").isNotNull()

    def build_table_summary(name: str) -> Column:
        row_count = F.col(name)
        id_in_table = F.col(name).isNotNull() & F.col("id").isNotNull()
        return F.struct(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(F.when(is_erased, row_count)), F.lit(0)).alias(
                "erased_rows"
            ),
            F.count_if(is_erased & id_in_table).alias("erased_ids"),
            F.coalesce(F.sum(F.when(~is_erased, row_count)), F.lit(0)).alias(
                "kept_rows"
            ),
            F.count_if(~is_erased & id_in_table).alias("kept_ids"),
        )

    count_dfs = (df.toDF("id", name) for name, df in counts_by_table.items())
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy("id")
        .agg(*(F.sum(name).alias(name) for name in counts_by_table))
        .join(erased, F.col("id") == F.col("erased_id"), "left")
        .agg(F.array(*map(build_table_summary, counts_by_table)).alias("entries"))
        .select(F.inline("entries"))
    )


def _erase_from_table(warehouse: Warehouse, entry: Row, erased: DataFrame) -> None:
    table = warehouse.table(entry.table_name)
    if entry.erased_rows:
        # Rewrite each load separately to preserve the commit labels that the log manifest relies on.
        join_condition = F.col(PERSONAL_DATA_TABLES[entry.table_name]).cast(
            "string"
        ) == F.col("erased_id")
        table.rewrite(
            lambda df: df.join(broadcast_if_small(erased), join_condition, "anti")
        )
    table.retire_superseded()
