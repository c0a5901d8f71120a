"""A Parquet table that supports upserts by key and applies each batch exactly once.

Rows are bucketed by a hash of the leading key, sorted by that hash and written in small pages. A
batch's keys are pushed down to Parquet, whose page index limits the read to a page or two per key
and layer, regardless of table size. Each batch appends a layer to every bucket it affects. When a
bucket has too many layers, its small layers are compacted. A manifest lists the active layers and
commits each batch atomically. Assumes a single writer.
"""

import json
import math
import re
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    shiftleft,
)
from pyspark.sql.types import LongType, StructField, StructType

from foldwright.functions.expressions import alias_columns
from foldwright.runtime import filesystem
from foldwright.runtime.filesystem import OwnedFolder
from foldwright.runtime.sizing import (
    estimate_partition_count,
    repartition_by_size,
    copartition_for_join,
)
from foldwright.runtime.workspace import ScratchTable
from foldwright.sources.point_reads import (
    KEYS_PER_SCAN,
    PAGE_BYTES,
    build_in_predicate,
    page_options,
)
from foldwright.sources.stored import COMMIT_MARKER, list_committed_snapshots

MAX_LAYERS = 8

# Caps the key hashes collected and inlined in the query plan. Larger batches use a bucket scan.
MAX_PUSHED_KEYS = 2**15

# A DataFrame read from the table stays valid until this many more batches have been committed.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    Records each bucket's layer folders and sizes in bytes, oldest first, and the folders written
    by this version's batch.
    """

    buckets: int
    number: int = 0
    batch: str | None = None
    written: list[str] = field(default_factory=list)
    layers: dict[str, dict[str, int]] = field(default_factory=dict)
    # False if the table's first layers were written without the ``_place`` sort key column.
    placed: bool = False

    @property
    def bytes(self) -> int:
        return sum(size for layers in self.layers.values() for size in layers.values())

    def folders(self, buckets: Iterable[str] | None = None) -> list[str]:
        selected_buckets = self.layers if buckets is None else buckets
        return [
            folder
            for bucket in selected_buckets
            for folder in self.layers.get(bucket, ())
        ]


def _select_layers_to_compact(layers: Mapping[str, int]) -> list[str]:
    """Select the newest layers, stopping at one much larger than all newer layers combined."""
    selected, total_bytes = [], 0
    for folder in reversed(layers):
        if len(selected) >= MAX_LAYERS // 2 and layers[folder] > 2 * total_bytes:
            break
        selected.append(folder)
        total_bytes += layers[folder]
    return selected


def _sort_merge_join(
    rows: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    right_df = right_df.select(*keys)
    if estimate_partition_count(right_df) is None:
        rows, right_df = copartition_for_join(rows, right_df, keys)
        return rows.join(right_df, keys, how)
    # Sorted keys compress so well that millions of them could fall under the broadcast threshold.
    num_partitions = estimate_partition_count(rows, right_df)
    rows, right_df = (df.repartition(num_partitions, *keys) for df in (rows, right_df))
    return rows.join(right_df.hint("merge"), keys, how)


class KeyedTable:
    """A table stored under ``path``, with ``keys`` as its unique, non-null primary key.

    ``buckets`` is fixed by the first batch and defaults to the session's shuffle partition count.
    Layers written by this instance are deleted once superseded. Layers from earlier runs are not
    deleted; use :meth:`superseded` to list them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._own_layers: dict[str, OwnedFolder] = {}
        self._own_versions: deque[tuple[OwnedFolder, _Manifest]] = deque()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        bucket_folders = [list(layers) for layers in self._manifest().layers.values()]
        base_df = self._scan([folders[0] for folders in bucket_folders])
        if update_folders := [
            folder for folders in bucket_folders for folder in folders[1:]
        ]:
            updates_df = self._scan(update_folders)
            base_df = self._latest(updates_df).unionByName(
                _sort_merge_join(base_df, updates_df, self._keys, "left_anti")
            )
        return base_df.drop("_version")

    def last_batch(self) -> str | None:
        """Return the name of the most recently applied batch."""
        return self._manifest().batch

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has already been applied."""
        return batch == self.last_batch() or filesystem.exists(
            self._spark, self._receipt(batch)
        )

    def read_last_batch(self) -> DataFrame:
        """Return the rows written by the most recent batch."""
        return self._scan(self._manifest().written).drop("_version")

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows that match ``rows`` on the full key or the key prefix ``on``.

        Reads only the pages containing those keys, unless that would cover most of the table.
        """
        on, manifest = list(on or self._keys), self._manifest()
        keys_df = rows.select(*on).to(StructType([self._schema[name] for name in on]))
        stored_df = self._pages_of(keys_df, manifest)
        if stored_df is None:
            stored_df = self._buckets_of(keys_df, manifest)
        return self._latest(_sort_merge_join(stored_df, keys_df, on, "left_semi")).drop(
            "_version"
        )

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Insert or replace ``rows`` (one per key). No-op if the batch was already applied."""
        if not re.fullmatch(r"\w+", batch):
            raise ValueError(
                f"a batch name consists of letters, digits and underscores: {batch!r}"
            )
        if self.has_batch(batch):
            return
        before = self._manifest()
        version = before.number + 1
        typed_df = rows.select(*self._schema.names).to(self._schema)
        new_layers = self._write(
            typed_df.withColumn("_version", lit(version).cast("bigint")), before
        )
        layers = self._compacted(before, new_layers)
        for bucket, layer in new_layers.items():
            layers[bucket] = layers.get(bucket, {}) | layer
        folders = [folder for layer in new_layers.values() for folder in layer]
        after = replace(
            before, number=version, batch=batch, written=folders, layers=layers
        )
        self._commit(before, after)

    def merge(
        self, rows: DataFrame, batch: str, aggregations: Mapping[str, Column | str]
    ) -> None:
        """Upsert ``rows``, combining each with the stored row for its key using ``aggregations``.

        The table's first batch is written without aggregation.
        """

        def aggregate_with_existing(batch_df: DataFrame) -> DataFrame:
            combined_df = self.matching(batch_df).unionByName(batch_df)
            return (
                repartition_by_size(combined_df, self._keys)
                .groupBy(*self._keys)
                .agg(*alias_columns(**aggregations))
            )

        self._upsert_from(rows, batch, aggregate_with_existing)

    def insert_new(self, rows: DataFrame, batch: str) -> None:
        """Insert ``rows`` (one per key), skipping keys that already exist in the table."""

        def drop_existing_keys(batch_df: DataFrame) -> DataFrame:
            return _sort_merge_join(
                batch_df, self.matching(batch_df), self._keys, "left_anti"
            )

        self._upsert_from(rows, batch, drop_existing_keys)

    def superseded(self) -> list[str]:
        """List the layer folders that the current version does not reference."""
        active_folders = set(self._manifest().folders())
        layer_paths = filesystem.find(
            self._spark, f"{self._path}/layers", "*/_bucket=*"
        )
        return [
            path
            for path in layer_paths
            if "/".join(path.split("/")[-2:]) not in active_folders
        ]

    def _upsert_from(
        self, rows: DataFrame, batch: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if self.last_batch() is None:
            self.upsert(rows, batch)
        elif not self.has_batch(batch):
            # Stage the batch to get accurate size statistics: a small batch filters the stored
            # rows map-side, and only a large one forces a shuffle of the table.
            staged = ScratchTable(rows)
            self.upsert(transform(staged.frame), batch)
            staged.drop()

    def _manifest(self) -> _Manifest:
        versions = list_committed_snapshots(self._spark, self._path)
        if not versions:
            return _Manifest(self._buckets, placed=True)
        manifest_json = filesystem.read_text(self._spark, f"{versions[-1]}/manifest")
        return _Manifest(**json.loads(manifest_json))

    def _receipt(self, batch: str) -> str:
        return f"{self._path}/applied/{batch}"

    def _bucket(self, manifest: _Manifest) -> Column:
        return pmod(F.hash(self._keys[0]), lit(manifest.buckets)).cast("string")

    def _place(self, manifest: _Manifest) -> Column:
        """Pack bucket and hash into one sort key, so lookups never match another bucket's pages."""
        unsigned_hash = pmod(F.hash(self._keys[0]), lit(2**32))
        return shiftleft(self._bucket(manifest).cast("bigint"), 32) + unsigned_hash

    def _pages_of(self, keys_df: DataFrame, manifest: _Manifest) -> DataFrame | None:
        """Return all row versions with the same ``_place`` as a lookup key; None if too many keys."""
        max_keys = (
            min(MAX_PUSHED_KEYS, manifest.bytes // PAGE_BYTES) if manifest.placed else 0
        )
        key_rows = (
            keys_df.select(self._place(manifest)).distinct().take(max_keys + 1)
            if max_keys
            else []
        )
        if not 0 < len(key_rows) <= max_keys:
            return None
        scans = []
        for sort_keys in batched(
            sorted(sort_key for (sort_key,) in key_rows), KEYS_PER_SCAN
        ):
            folders = manifest.folders({str(sort_key >> 32) for sort_key in sort_keys})
            scans.append(self._scan(folders, build_in_predicate("_place", sort_keys)))
        return reduce(DataFrame.union, scans)

    def _buckets_of(self, keys_df: DataFrame, manifest: _Manifest) -> DataFrame:
        leading_key = self._keys[0]
        min_key, max_key, buckets = keys_df.agg(
            F.min(leading_key), F.max(leading_key), collect_set(self._bucket(manifest))
        ).first()
        return self._scan(manifest.folders(buckets)).filter(
            col(leading_key).between(min_key, max_key)
        )

    def _scan(self, folders: Sequence[str], condition: str = "true") -> DataFrame:
        metadata_fields = [
            StructField(name, LongType()) for name in ("_version", "_place")
        ]
        paths = [
            filesystem.literal_glob(f"{self._path}/layers/{folder}")
            for folder in folders
        ]
        stored_df = self._spark.read.schema(
            StructType([*self._schema, *metadata_fields])
        ).parquet(*paths)
        return stored_df.filter(condition).drop("_place")

    def _latest(self, rows: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self._keys).orderBy(desc("_version"))
        rows = repartition_by_size(rows, self._keys)
        ranked_df = rows.withColumn("_age", row_number().over(version_window))
        return ranked_df.filter("_age = 1").drop("_age")

    def _placed(self, rows: DataFrame, manifest: _Manifest) -> DataFrame:
        """Add ``_bucket`` and ``_place``, and repartition into disjoint ``_place`` ranges.

        A key lookup then hits only one file per layer, even without adaptive query execution.
        """
        num_partitions = estimate_partition_count(rows)
        rows = rows.withColumn("_bucket", self._bucket(manifest))
        rows = rows.withColumn("_place", self._place(manifest))
        if num_partitions is None:
            return rows.repartition("_bucket")
        ranges_per_bucket = math.ceil(num_partitions / manifest.buckets)
        partition_id = expr(f"int(shiftright(_place * {ranges_per_bucket}, 32))")
        return rows.repartitionById(ranges_per_bucket * manifest.buckets, partition_id)

    def _write(self, rows: DataFrame, manifest: _Manifest) -> dict[str, dict[str, int]]:
        """Write one layer per non-empty bucket and return each layer's folder and size by bucket."""
        write_id = uuid4().hex
        owned_folder = OwnedFolder(self._spark, f"{self._path}/layers/{write_id}")
        (
            self._placed(rows, manifest)
            .sortWithinPartitions("_bucket", "_place", *self._keys)
            .write.options(**page_options("_place"))
            .parquet(owned_folder.path, "append", partitionBy="_bucket")
        )
        new_layers = {}
        for partition, size in owned_folder.sizes("_bucket=*").items():
            self._own_layers[f"{write_id}/{partition}"] = owned_folder
            new_layers[partition.removeprefix("_bucket=")] = {
                f"{write_id}/{partition}": size
            }
        if not new_layers:
            owned_folder.remove()
        return new_layers

    def _compacted(
        self, manifest: _Manifest, affected_buckets: Iterable[str]
    ) -> dict[str, dict[str, int]]:
        """Compact the affected buckets that are at the layer limit and return the updated layers."""
        layers = dict(manifest.layers)
        full_buckets = [
            bucket
            for bucket in affected_buckets
            if len(layers.get(bucket, ())) >= MAX_LAYERS
        ]
        if to_compact := {
            folder
            for bucket in full_buckets
            for folder in _select_layers_to_compact(layers[bucket])
        }:
            compacted = self._write(
                self._latest(self._scan(sorted(to_compact))), manifest
            )
            for bucket in full_buckets:
                retained = {
                    folder: size
                    for folder, size in layers[bucket].items()
                    if folder not in to_compact
                }
                layers[bucket] = retained | compacted[bucket]
        return layers

    def _commit(self, before: _Manifest, after: _Manifest) -> None:
        # The manifest records the latest batch; earlier batches are tracked by empty marker files.
        if before.batch and not filesystem.exists(
            self._spark, self._receipt(before.batch)
        ):
            filesystem.write_text(self._spark, self._receipt(before.batch), "")
        version_name = f"{after.number:012d}-{after.batch}-{uuid4().hex}"
        version_folder = OwnedFolder(self._spark, f"{self._path}/{version_name}")
        filesystem.write_text(
            self._spark, f"{version_folder.path}/manifest", json.dumps(asdict(after))
        )
        filesystem.write_text(self._spark, f"{version_folder.path}/{COMMIT_MARKER}", "")

        self._own_versions.append((version_folder, after))
        if len(self._own_versions) > RETAINED_VERSIONS:
            self._own_versions.popleft()[0].remove()
        referenced_layers = {
            folder
            for _, manifest in self._own_versions
            for folder in manifest.folders()
        }
        in_use = {
            owned_folder
            for folder, owned_folder in self._own_layers.items()
            if folder in referenced_layers
        }
        for folder in self._own_layers.keys() - referenced_layers:
            owned_folder = self._own_layers.pop(folder)
            owned_folder.remove(
                filesystem.base_name(folder) if owned_folder in in_use else None
            )
