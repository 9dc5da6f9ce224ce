"""Versioned Parquet tables that remain readable while being replaced or updated.

Every write goes to a new numbered subfolder and becomes visible only once its commit marker exists. Nothing is
overwritten or deleted, so an interrupted write leaves the table unchanged.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from seqferry.session import qualify_path, task_count
from seqferry.storage import AtomicOutputFolder

# Compact a bucket once it spans this many versions, to keep reads cheap.
COMPACT_AFTER = 32
DELETED_COLUMN = "_deleted"

_COMMIT_MARKER = "_committed"
_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "_bucket"


def _bucket_id(layout: dict) -> Column:
    return (
        pmod(xxhash64(*layout["bucket_by"]), lit(layout["n_buckets"]))
        if layout["bucket_by"]
        else lit(0)
    )


class StoredTable:
    """A versioned table stored in a folder. Supports one writer at a time.

    With a ``key``, the table supports upserts and reads return the latest row per key. With ``bucket_by`` columns,
    whose values must not change for a key, lookups and compaction scan only the affected buckets. The first write
    fixes this layout, and ``n_buckets`` defaults to the cluster's task count. Readers do not need to specify it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        n_buckets: int | None = None,
    ):
        self.spark, self.key = spark, list(key)
        self.uri = qualify_path(spark, location)
        self._folder = AtomicOutputFolder(self.uri)
        self._markers: dict[str, dict] = {}
        n_buckets = (n_buckets or task_count(spark)) if bucket_by else 1
        self._first_layout = {
            "key": self.key,
            "bucket_by": list(bucket_by),
            "n_buckets": n_buckets,
        }

    def exists(self) -> bool:
        return any(map(self._marker, self._versions()))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored rows."""
        return self._commit(df, "full", range(self._layout()["n_buckets"]))

    def append(self, df: DataFrame, load_id: int | str) -> None:
        """Append ``df`` idempotently, skipping the write if ``load_id`` is already committed."""
        label = f"load-{load_id}"
        if not any(
            name.partition("-")[2] == label and self._marker(name)
            for name in self._versions()
        ):
            self._compact()
            self._commit(df, label)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert one row per key and return the stored rows. A true ``DELETED_COLUMN`` value deletes the key."""
        self._compact()
        return self._commit(df, "changes")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only`` on all of its columns."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.uri}")
        layout = self._layout()
        buckets = range(layout["n_buckets"])
        if only is None:
            return self._current(buckets)

        schema = StructType.fromJson(layout["schema"])
        range_column = only.columns[0]
        only = only.to(StructType([schema[name] for name in only.columns]).toNullable())
        agg_exprs = [
            F.min(range_column).cast("string"),
            F.max(range_column).cast("string"),
        ]
        if set(layout["bucket_by"]) <= set(only.columns):
            agg_exprs.append(collect_set(_bucket_id(layout)))
        low, high, *matched_buckets = only.agg(*agg_exprs).first()
        # IDs and hours increase over time, so a range predicate lets Parquet skip most older files in a bucket.
        in_range = col(range_column).between(
            *(lit(bound).cast(schema[range_column].dataType) for bound in (low, high))
        )

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df.filter(in_range)
                .join(only, only.columns, "left_semi")
                .select(*df.columns)
            )

        return self._current(
            matched_buckets[0] if matched_buckets else buckets, filter_matching
        )

    def superseded(self) -> list[str]:
        """Return the subfolders of obsolete versions, which a retention policy can delete."""
        live = self._live()
        return [
            f"{self.uri}/{name}"
            for name in self._versions()
            if live and name < max(live) and name not in live
        ]

    def _listing(self, path: str, pattern: str) -> list[str]:
        entries = self._folder.filesystem.get_file_info(
            FileSelector(self._folder.root + path, allow_not_found=True)
        )
        return [
            entry.base_name for entry in entries if re.match(pattern, entry.base_name)
        ]

    def _versions(self) -> list[str]:
        """List all versions, including uncommitted ones, newest first."""
        return sorted(self._listing("", r"\d{8}-"), reverse=True)

    def _marker(self, name: str) -> dict | None:
        if name not in self._markers and self._folder.holds(f"{name}/{_COMMIT_MARKER}"):
            self._markers[name] = json.loads(
                self._folder.read(f"{name}/{_COMMIT_MARKER}")
            )
        return self._markers.get(name)

    def _layout(self) -> dict:
        return next(
            filter(None, map(self._marker, self._versions())), self._first_layout
        )

    def _live(self) -> dict[str, dict[int, str]]:
        """Map each live version to its bucket folders that no later version has replaced."""
        live = {}
        remaining_buckets = set(range(self._layout()["n_buckets"]))
        for name in self._versions():
            if remaining_buckets and (marker := self._marker(name)):
                folders = {
                    bucket: folder
                    for bucket, folder in marker["folders"]
                    if bucket in remaining_buckets
                }
                if (
                    folders
                    or not live
                    or remaining_buckets.intersection(marker["replaces"])
                ):
                    live[name] = folders
                remaining_buckets.difference_update(marker["replaces"])
        return live

    def _folders(self) -> dict[int, list[str]]:
        by_bucket = defaultdict(list)
        for folders in self._live().values():
            for bucket, folder in folders.items():
                by_bucket[bucket].append(folder)
        return by_bucket

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._layout()["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.uri}/{folder}" for folder in folders)
        )

    def _current(
        self,
        buckets: Sequence[int],
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        folders = self._folders()
        key = self._layout()["key"]
        df = self._scan(chain.from_iterable(folders[bucket] for bucket in buckets))
        df = filter_fn(df) if filter_fn else df
        if not key:
            return df
        if any(len(folders[bucket]) > 1 for bucket in buckets):
            latest = max_by(struct(*df.columns), _VERSION_COLUMN)
            df = df.groupBy(*key).agg(latest.alias("row")).select("row.*")
        return df.filter(~col(DELETED_COLUMN)).drop(_VERSION_COLUMN, DELETED_COLUMN)

    def _compact(self) -> None:
        if buckets_to_compact := [
            bucket
            for bucket, folders in self._folders().items()
            if len(folders) >= COMPACT_AFTER
        ]:
            self._commit(
                self._current(buckets_to_compact), "merged", buckets_to_compact
            )

    def _commit(
        self, df: DataFrame, label: str, replaces: Iterable[int] = ()
    ) -> DataFrame:
        version = 1 + max(
            (int(name.partition("-")[0]) for name in self._versions()), default=0
        )
        name = f"{version:08d}-{label}"
        layout = self._layout()
        if layout["key"]:
            is_deleted = (
                col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
            )
            df = df.withColumns(
                {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: lit(version)}
            )
        if layout["bucket_by"]:
            bucketed = df.withColumn(_BUCKET_COLUMN, _bucket_id(layout)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            bucketed.write.partitionBy(_BUCKET_COLUMN).parquet(f"{self.uri}/{name}")
            folders = [
                (int(part.partition("=")[2]), f"{name}/{part}")
                for part in self._listing(f"/{name}", _BUCKET_COLUMN)
            ]
        else:
            df.write.parquet(f"{self.uri}/{name}")
            folders = [(0, name)]
        commit_metadata = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "replaces": list(replaces),
        }
        with self._folder.create(f"{name}/{_COMMIT_MARKER}") as marker:
            marker.write(json.dumps(layout | commit_metadata).encode())
        return self._scan(folder for _, folder in folders).drop(
            _VERSION_COLUMN, DELETED_COLUMN
        )


class SummaryTable:
    """An incrementally maintained summary of facts whose loads may arrive out of order or more than once.

    Facts are keyed by ``fact_key`` and stored alongside the summary, with both tables bucketed by the grouping
    ``key``. Each load reruns ``summarise`` on the affected groups only. Upserts are idempotent, so a load can be
    replayed, for example after a failure between the two writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        fact_key: Sequence[str],
        summarise: Callable[[DataFrame], DataFrame],
    ):
        self.facts = StoredTable(spark, f"{location}/facts", fact_key, bucket_by=key)
        self.summary = StoredTable(spark, f"{location}/table", key, bucket_by=key)
        self.summarise = summarise

    def upsert(self, facts: DataFrame) -> None:
        """Upsert a load with one row per fact key and recompute the affected groups."""
        is_initial_load = not self.facts.exists()
        upserted_facts = self.facts.upsert(facts)
        affected_facts = (
            upserted_facts
            if is_initial_load
            else self.facts.read(
                only=upserted_facts.select(*self.summary.key).distinct()
            )
        )
        self.summary.upsert(self.summarise(affected_facts))

    def read(self) -> DataFrame:
        return self.summary.read()
