"""A merge-on-read Parquet table of per-symbol rows that supports reads during updates.

Overwriting a Parquet folder is not atomic and rewrites all of it, however small the change.
Instead, each write adds only its own rows as a new delta layer, followed by a small commit file
listing every partition's layers. Readers use the latest commit, never see partial writes, and
resolve each key to its latest rows. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, lit, pmod, rank

from barflow.sources.files import Location
from barflow.sources.tables import to_ddl

# Superseded layers are retained for this many commits so in-flight reads can finish.
RETAINED_COMMITS = 10

# A partition is compacted into a single layer once it reaches this many layers.
MAX_LAYERS = 16

# Files are sorted by a hash bucket of the symbol, so a read for a few symbols skips most pages.
SYMBOL_BUCKETS = 256

# Metadata columns on every stored row: its symbol bucket and the commit number that added it.
_METADATA_TYPES = {"_bucket": "int", "_commit": "bigint"}


class PartitionScope(NamedTuple):
    """The partitions and symbol buckets to scan in a pruned read."""

    partitions: Collection[str]
    buckets: Collection[int]


class VersionedTable:
    """A persisted table with the schema ``types``, partitioned by the ``partition`` expression.

    Writes are upserts on ``keys``: incoming rows replace all stored rows for the same key, unless
    those have a higher ``version``. Without keys, writes are appends. ``partition`` should be a
    non-null calendar period determined by the keys, since its values are stored in the commit file.
    """

    def __init__(
        self,
        folder: Location,
        types: dict[str, str],
        keys: Sequence[str] = (),
        version: str | None = None,
        partition: Column | None = None,
    ):
        self.folder = folder
        self.types = types
        self.keys = list(keys)
        self.version = version
        self._is_partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._is_partitioned else lit("all")
        )
        self._own_commits: list[tuple[Location, set[str]]] = []
        self._own_layers: set[str] = set()

    @classmethod
    def open(cls, folder: Location) -> "VersionedTable":
        """Open an existing table for reading."""
        commit_id, commit = _read_latest_commit(folder)
        if not commit_id:
            raise FileNotFoundError(f"There is no committed table in {folder}")
        return cls(folder, commit["types"], commit["keys"], commit["version"])

    def reach_of(self, df: DataFrame) -> PartitionScope:
        """Return the partitions and symbol buckets that the rows in ``df`` map to."""
        return PartitionScope(
            *df.agg(collect_set(self._partition), collect_set(_symbol_bucket())).first()
        )

    def read(self, scope: PartitionScope | None = None) -> DataFrame:
        """Read the latest snapshot, pruned by ``scope`` if given; empty before the first commit."""
        return self._read(scope).select(*self.types)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruning by the partitions and symbol buckets that ``df`` maps to."""
        return self.read(
            self.reach_of(df) if _read_latest_commit(self.folder)[0] else None
        )

    def labels(self) -> set[str]:
        """Return all commit labels, which a resumed job uses to skip completed writes."""
        return set(_read_latest_commit(self.folder)[1]["labels"])

    def superseded(self) -> list[str]:
        """List the folders the latest snapshot no longer uses, for a retention job to expire."""
        commit_id, commit = _read_latest_commit(self.folder)
        data = self.folder / "data"
        in_use = set(chain(*commit["layers"].values()))
        unused = (name for name in data.names() if name not in in_use)
        return [
            (data / name).path
            for name in unused
            if int(name.partition("-")[0]) <= commit_id
        ]

    def put(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert ``df`` (append if there are no keys). Expects one version per key."""
        layers = self._commit(self._stamped(df), (), label)
        to_compact = [
            partition for partition, names in layers.items() if len(names) >= MAX_LAYERS
        ]
        if to_compact:
            self._commit(
                self._read(PartitionScope(to_compact, range(SYMBOL_BUCKETS))),
                to_compact,
            )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table with ``df``."""
        self._commit(self._stamped(df), _read_latest_commit(self.folder)[1]["layers"])

    def _read(self, scope: PartitionScope | None) -> DataFrame:
        spark = self.folder.spark
        types = self.types | _METADATA_TYPES
        paths = [
            [
                (self.folder / "data" / layer / f"part={partition}").path
                for layer in layers
            ]
            for partition, layers in _read_latest_commit(self.folder)[1][
                "layers"
            ].items()
            if scope is None or partition in scope.partitions
        ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
            )
            return spark.range(0).selectExpr(*null_exprs).limit(0)
        df = spark.read.schema(to_ddl(types)).parquet(*chain(*paths))
        if scope and len(scope.buckets) <= SYMBOL_BUCKETS // 2:
            df = df.filter(f"_bucket IN ({', '.join(map(str, scope.buckets))})")
        if not self.keys or max(map(len, paths)) == 1:
            return df
        latest_first = map(desc, filter(None, (self.version, "_commit")))
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(*latest_first)
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _stamped(self, df: DataFrame) -> DataFrame:
        commit_id = lit(_read_latest_commit(self.folder)[0] + 1).cast("bigint")
        return df.select(
            *self.types, _symbol_bucket().alias("_bucket"), commit_id.alias("_commit")
        )

    def _commit(
        self, df: DataFrame, replaced: Collection[str], label: str | None = None
    ) -> dict[str, list[str]]:
        """Commit a new layer, overwriting the ``replaced`` partitions and appending to the rest."""
        commit_id, previous = _read_latest_commit(self.folder)
        layer = f"{commit_id + 1:010d}-{uuid.uuid4().hex}"
        layers = {
            part: names
            for part, names in previous["layers"].items()
            if part not in replaced
        }
        for partition in self._write(df, self.folder / "data" / layer):
            layers.setdefault(partition, []).append(layer)
        commit = {
            "types": self.types,
            "keys": self.keys,
            "version": self.version,
            "layers": layers,
            "labels": previous["labels"] + ([label] if label else []),
        }
        commit_file = self.folder / "commits" / f"{commit_id + 1:010d}.json"
        commit_file.create(json.dumps(commit).encode())
        self._own_layers.add(layer)
        self._own_commits.append((commit_file, set(chain(*layers.values()))))
        self._drop_superseded()
        return layers

    def _write(self, df: DataFrame, target: Location) -> list[str]:
        df = df.withColumn("part", self._partition)
        if self._is_partitioned:
            # Without rebalancing, every task would open a file in every partition.
            df = df.hint("rebalance", "part")
        df.sortWithinPartitions("part", "_bucket").write.parquet(
            target.path, partitionBy="part"
        )
        return [name.removeprefix("part=") for name in target.names()]

    def _drop_superseded(self) -> None:
        """Delete this writer's expired commits and unreferenced layers. Keep other runs' files."""
        if len(self._own_commits) <= RETAINED_COMMITS:
            return
        oldest_commit, _ = self._own_commits.pop(0)
        oldest_commit.remove()
        referenced_layers = set().union(*(layers for _, layers in self._own_commits))
        for layer in self._own_layers - referenced_layers:
            (self.folder / "data" / layer).remove()
        self._own_layers &= referenced_layers


def _symbol_bucket() -> Column:
    return pmod(F.hash("symbol"), lit(SYMBOL_BUCKETS))


def _read_latest_commit(folder: Location) -> tuple[int, dict]:
    names = (folder / "commits").names()
    if not names:
        return 0, {"layers": {}, "labels": []}
    commit = json.loads((folder / "commits" / names[-1]).read_bytes())
    if "layers" not in commit:
        raise ValueError(
            f"{folder} has the layout of release 0.1; build it anew in another folder"
        )
    return int(names[-1].removesuffix(".json")), commit
