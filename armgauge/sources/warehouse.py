"""Parquet tables with atomic, idempotent writes.

Overwriting a Parquet folder deletes the old rows before the new ones are written, and the job
cannot read the table it is overwriting. Instead, each write is staged in a hidden folder and then
renamed into place as a partition, so any Parquet reader sees the current rows plus a `commit`
partition column:

    logs/commit=7-0-v1-rows-import
    logs/commit=8-8-v1-rows-batch0

A commit supersedes its own earlier versions and all earlier commits numbered `since` (the second
number) or higher. Superseded commits are deleted if the current run wrote them; those from earlier
runs are archived under `_superseded`, which readers ignore. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.functions.columns import create_empty_df
from armgauge.operators.joins import broadcast_if_small, top_n_per_group
from armgauge.sources.scratch import create_scratch_folder
from armgauge.sources.storage import Folder, OwnedFolder

# Recent commits are compacted once a table has this many live commits.
MAX_LIVE_COMMITS = 16

SUPERSEDED = "_superseded"

_COMMIT_NAME_PATTERN = re.compile(
    r"commit=([0-9]+)-([0-9]+)-v([0-9]+)-(rows|changes)-?([\w.-]*)"
)
_REMOVED = "_removed"
_WRITTEN_BY_THIS_RUN: dict[str, OwnedFolder] = {}


class Commit(NamedTuple):
    """A single write to a table. `label` identifies the batch or load that produced it."""

    number: int
    since: int
    version: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The name of the commit's folder."""
        parts = (
            f"commit={self.number}-{self.since}-v{self.version}",
            self.kind,
            self.label,
        )
        return "-".join(filter(None, parts))


class Table:
    """A Parquet table. If `schema` is given, it reads as empty before the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = schema
        self._key = list(key)

    def labels(self) -> list[str]:
        """Return the labels of the live (not superseded) commits, oldest first."""
        return [commit.label for commit in self._live()]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._live())

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return next(reversed(self.labels()), None)

    def locations(self) -> list[str]:
        """Return the paths of the live commits."""
        return [self._folder.child(commit.name) for commit in self._live()]

    def read(self, label_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the current rows. For append-only tables, `label_filter` selects commits by label."""
        live_commits = [
            commit
            for commit in self._live()
            if label_filter is None or label_filter(commit.label)
        ]
        if not live_commits:
            if self._schema is None:
                raise FileNotFoundError(f"no table at {self._folder.location}")
            return create_empty_df(self._spark, self._schema)
        if live_commits[-1].kind == "changes":
            return (
                self._overlaid(live_commits)
                .filter(~F.col(_REMOVED).eqNullSafe(True))
                .drop(_REMOVED)
            )
        return self._load(live_commits, self._schema)

    def replace(
        self, rows: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `rows`, even if empty, and return the stored rows."""
        commit = self._write(rows, "rows", label, 0, partition_by)
        self.retire_superseded()
        return self._load([commit], rows.schema).select(
            *(f"`{name}`" for name in rows.columns)
        )

    def append(
        self, rows: DataFrame, label: str, merge_by: str | None = None
    ) -> DataFrame:
        """Append `rows` unless `label` is already committed, and return that commit's rows.

        With `merge_by`, earlier commits are periodically compacted into files sorted by that
        column, keeping only their latest label. This is safe for a stream, which only replays its
        last batch.
        """

        def load_sorted(commits: Sequence[Commit]) -> DataFrame:
            return self._load(commits, rows.schema).sortWithinPartitions(merge_by)

        commit = self._labelled(label)
        if commit is None:
            if merge_by:
                self._merge_newer(load_sorted)
            commit = self._write(rows, "rows", label)
        if merge_by:
            self.retire_superseded()
        return self._load([commit], rows.schema)

    def upsert(
        self, rows: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in `removed`, upsert `rows`, and return the stored changes for both.

        Only the changes are written, with the key columns marked in the schema metadata. If `label`
        is already committed, the table's contents are unchanged.
        """
        changes = rows.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self._key, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.to(
            create_empty_df(self._spark, f"{self._schema}, {_REMOVED} boolean").schema
        )
        commit = self._labelled(label)
        if commit is None:
            self._merge_newer(self._net_changes)
            commit = self._write(self._with_key_marked(changes), "changes", label)
        self.retire_superseded()
        return self._load([commit], changes.schema).drop(_REMOVED)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite each live commit with `transform`, preserving commit numbers and labels."""
        for commit in self._live():
            staging_folder = self.stage(transform(self._load([commit], None)))
            self._place(staging_folder, commit._replace(version=commit.version + 1))
            self.retire_superseded()

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> OwnedFolder:
        """Write `rows` to a hidden staging folder to validate, then pass to `replace_by` or delete."""
        staging_folder = OwnedFolder(
            self._spark, self._folder.child(f"_staged-{uuid.uuid4().hex}")
        )
        try:
            rows.write.parquet(
                staging_folder.location, "append", list(partition_by) or None
            )
            if partition_by and not any("=" in name for name in staging_folder.names()):
                # An empty partitioned write creates no data files, so add one to keep the schema.
                rows.limit(0).write.parquet(staging_folder.location, "append")
        except BaseException:
            staging_folder.remove()
            raise
        return staging_folder

    def replace_by(self, staging_folder: OwnedFolder, label: str = "") -> None:
        """Overwrite the table with the staged rows."""
        self._commit(staging_folder, "rows", label, 0)
        self.retire_superseded()

    def retire_superseded(self) -> None:
        """Delete or archive superseded commits. Called after every write that can supersede one."""
        commits = self._commits()
        for commit in set(commits) - set(self._live(commits)):
            if owned_folder := _WRITTEN_BY_THIS_RUN.pop(
                self._folder.child(commit.name), None
            ):
                owned_folder.remove()
            else:
                self._folder.move_entry(commit.name, f"{SUPERSEDED}/{commit.name}")

    def _commits(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return sorted(
            Commit(*map(int, m.groups()[:3]), *m.groups()[3:]) for m in matches
        )

    def _live(self, commits: Sequence[Commit] | None = None) -> list[Commit]:
        live_commits = []
        for commit in reversed(commits or self._commits()):
            if not live_commits or commit.number < live_commits[-1].since:
                live_commits.append(commit)
        return live_commits[::-1]

    def _labelled(self, label: str) -> Commit | None:
        return next(
            (commit for commit in self._live() if label and commit.label == label), None
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        since: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> Commit:
        return self._commit(self.stage(rows, partition_by), kind, label, since)

    def _commit(
        self, staging_folder: OwnedFolder, kind: str, label: str, since: int | None
    ) -> Commit:
        number = max((commit.number for commit in self._commits()), default=0) + 1
        since = number if since is None else since
        return self._place(staging_folder, Commit(number, since, 1, kind, label))

    def _place(self, staging_folder: OwnedFolder, commit: Commit) -> Commit:
        if not _COMMIT_NAME_PATTERN.fullmatch(commit.name):
            staging_folder.remove()
            raise ValueError(
                f"a label takes letters, digits, '.', '_' and '-': {commit.label!r}"
            )
        staging_folder.move_to(self._folder.child(commit.name))
        _WRITTEN_BY_THIS_RUN[staging_folder.location] = staging_folder
        return commit

    def _load(self, commits: Sequence[Commit], schema) -> DataFrame:
        locations = [self._folder.child(commit.name) for commit in commits]
        return self._spark.read.load(locations, "parquet", schema)

    def _with_key_marked(self, changes: DataFrame) -> DataFrame:
        return reduce(
            lambda rows, name: rows.withMetadata(name, {"key": True}),
            self._key,
            changes,
        )

    def _overlaid(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row per key. The large base commit is only anti-joined, not ranked."""
        schema, key = f"{self._schema}, {_REMOVED} boolean", self._key
        if not key:
            schema = self._load(commits[-1:], None).schema
            key = [field.name for field in schema if field.metadata.get("key")]
        base_df, *delta_dfs = (self._load([commit], schema) for commit in commits)
        if not delta_dfs:
            return base_df
        deltas_with_age = (
            df.withColumn("_age", F.lit(-i)) for i, df in enumerate(delta_dfs)
        )
        changes = reduce(DataFrame.union, deltas_with_age)
        latest_changes = top_n_per_group(changes, key, ["_age", _REMOVED], 1).select(
            base_df.columns
        )
        return latest_changes.unionByName(
            base_df.join(broadcast_if_small(changes), key, "anti")
        )

    def _net_changes(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge `commits`, keeping tombstones while an earlier commit may contain their keys."""
        merged = self._with_key_marked(self._overlaid(commits))
        if commits[0] == self._live()[0]:
            return merged.filter(~F.col(_REMOVED).eqNullSafe(True))
        return merged

    def _merge_newer(self, merge_fn: Callable[[Sequence[Commit]], DataFrame]) -> None:
        """Compact recent commits once the table has `MAX_LIVE_COMMITS` live commits.

        Compaction starts at the oldest commit that is no larger than all later ones combined, so
        its cost scales with the volume of changes. If none qualifies, the last two are merged.
        """
        live_commits = self._live()
        if len(live_commits) >= MAX_LIVE_COMMITS:
            sizes = [self._folder.size_of(commit.name) for commit in live_commits]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            )
            self._write(
                merge_fn(live_commits[start:]),
                live_commits[-1].kind,
                live_commits[-1].label,
                live_commits[start].since,
            )


class Warehouse:
    """A folder of tables. Uses a new scratch folder if no location is given."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/")
            if location
            else create_scratch_folder(spark).location
        )

    def table(
        self, name: str, schema: str | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return the table called `name`. See `Table` for the other arguments."""
        return Table(self.spark, f"{self.location}/{name}", schema, key)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, kept with its tables so they share a lifetime."""
        return f"{self.location}/_streams/{name}"

    def superseded(self) -> list[str]:
        """List the folders of commits archived from earlier runs. No job reads or deletes them."""
        root = Folder(self.spark, self.location)
        candidates = (f"{name}/{SUPERSEDED}" for name in root.names())
        return [root.child(name) for name in candidates if root.contains(name)]


def scan_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a warehouse table or plain Parquet, inferring the schema unless `schema` is given."""
    table = Table(spark, location, schema)
    return (
        table.read() if table.exists() else spark.read.load(location, "parquet", schema)
    )


def replace_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at `location`, so reruns are idempotent, and return the stored rows."""
    return Table(rows.sparkSession, location).replace(rows)
