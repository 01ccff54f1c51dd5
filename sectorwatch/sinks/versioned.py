"""Versioned Parquet tables built from incremental loads of immutable files.

Each load is written to its own directory and becomes visible only once its commit marker exists.
A job can therefore read the table while writing the next load, a retried task can always reread its
input, and an interrupted load is all-or-nothing. Compactions use the same commit protocol.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, input_file_name
from pyspark.sql.types import StructType

from sectorwatch.filesystem import HadoopPath, ManagedDirectory
from sectorwatch.operators.joins import prefilter_by_keys, split_by_keys
from sectorwatch.operators.shaping import create_empty_df

Partition = tuple[str, ...]
# The files one load or compaction wrote for one partition: (directory name, relative partition path).
Piece = tuple[str, str]

TIDY_FROM_PIECES = 32
_LOADS, _COMPACTIONS = "_complete", "_compacted"


class VersionedTable:
    """A table of numbered loads. Supports only one writer at a time.

    Args:
        root: The table's root directory.
        partition_by: Non-null, low-cardinality string columns, such as technology and week.
        replace: Whether a load overwrites the partitions it has rows for (the whole table, if
            unpartitioned) instead of appending to them.
        fold: For a changelog table, the function that merges rows from multiple loads into the current rows.
        arranged: Whether loads and the output of ``fold`` are already clustered by the partition columns,
            so they can be written without a shuffle.
        fold_keys: The grouping keys of ``fold``. Set only if ``fold`` leaves single-row groups unchanged.
    """

    def __init__(
        self,
        root: HadoopPath,
        partition_by: Sequence[str] = (),
        replace: bool = False,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        arranged: bool = False,
        fold_keys: Sequence[str] = (),
    ) -> None:
        self.root = root
        self.partition_by = list(partition_by)
        self.replace = replace
        self.fold = fold
        self.arranged = arranged
        self.fold_keys = fold_keys
        self._marks: dict[tuple[str, int], dict] = {}
        self._own_folders: dict[str, ManagedDirectory] = {}

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return self._numbers(_LOADS)

    def last_load(self) -> int:
        """Return the latest committed load number, or -1 if there is none."""
        return max(self.loads(), default=-1)

    def last_note(self) -> dict | None:
        """Return the ``note`` metadata stored with the latest load, if any."""
        return (
            self._mark(_LOADS, self.last_load()).get("note") if self.loads() else None
        )

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition_path(path) for _, path in self._pieces()}

    def write(
        self, df: DataFrame, load: int | None = None, note: dict | None = None
    ) -> int:
        """Commit ``df`` as the given or next load, with optional ``note`` metadata, and return the load number."""
        number = self.last_load() + 1 if load is None else load
        self._store(df, _LOADS, number, self.arranged, note=note)
        return number

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        loads: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the stored rows without merging, scanning only the given ``partitions`` and ``loads``.

        Raises:
            FileNotFoundError: If the table has no committed load.
        """
        pieces = (
            self._pieces()
            if loads is None
            else [piece for _, piece in self._pieces_of(loads)]
        )
        selected = [
            piece
            for piece in pieces
            if partitions is None or _parse_partition_path(piece[1]) in partitions
        ]
        return self._scan_pieces(selected)

    def current(self) -> DataFrame:
        """Return the current snapshot, applying ``fold`` only to partitions that span multiple pieces.

        With ``fold_keys``, rows in a partition's oldest piece also skip the merge unless a later piece
        may contain the same key.
        """
        fragmented = {_parse_partition_path(path) for path in self._paths_in_pieces(2)}
        if not (self.fold and fragmented):
            return self.read()
        unfragmented_df = self.read(self.partitions() - fragmented)
        if not self.fold_keys:
            return unfragmented_df.unionByName(self.fold(self.read(fragmented)))
        pieces = [
            piece
            for piece in self._pieces()
            if _parse_partition_path(piece[1]) in fragmented
        ]
        base_pieces = set({piece[1]: piece for piece in pieces}.values())
        delta_df = self._scan_pieces(set(pieces) - base_pieces)
        changed_df, unchanged_df = split_by_keys(
            self._scan_pieces(base_pieces), delta_df, self.fold_keys, delta_df.count()
        )
        return unfragmented_df.unionByName(unchanged_df).unionByName(
            self.fold(changed_df.unionByName(delta_df))
        )

    def read_touched_by(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        row_counts: Mapping[Partition, int] | None = None,
    ) -> DataFrame:
        """Read the stored rows of the partitions that ``df`` would be written to.

        With ``keys``, stored rows that cannot match ``df`` on those keys may be filtered out. Pass
        ``row_counts`` if the per-partition row counts of ``df`` are already known.
        """
        if row_counts is None:
            row_counts = {
                tuple(row)[:-1]: row[-1]
                for row in df.groupBy(self.partition_by).count().collect()
            }
        stored_df = self.read(row_counts)
        if not keys:
            return stored_df
        # Most of a load goes to new partitions. Only late rows in existing partitions can match stored rows.
        overlapping = self.partitions() & row_counts.keys()
        late_df = df.filter(
            concat_ws("/", *self.partition_by).isin(
                ["/".join(partition) for partition in overlapping]
            )
        )
        return prefilter_by_keys(
            stored_df,
            late_df,
            keys,
            sum(row_counts[partition] for partition in overlapping),
        )

    def read_all_files(self) -> DataFrame:
        """Read all rows in the table directory, including superseded ones, with their source path in ``file``."""
        return self._scan(self._folders()).withColumn("file", input_file_name())

    def compact(self, min_pieces: int = 1) -> None:
        """Compact each partition with at least ``min_pieces`` pieces into a single piece of current rows."""
        paths = self._paths_in_pieces(min_pieces)
        if paths and not self.replace:
            stored_df = self.read({_parse_partition_path(path) for path in paths})
            number = max(self._numbers(_COMPACTIONS), default=-1) + 1
            current_df = self.fold(stored_df) if self.fold else stored_df
            is_clustered = self.arranged and self.fold is not None
            self._store(
                current_df,
                _COMPACTIONS,
                number,
                is_clustered,
                covers=paths,
                through=self.last_load(),
            )

    def free_superseded(self) -> list[HadoopPath]:
        """Delete the directories written by this instance that the table no longer references.

        Superseded directories from other runs are left to the storage retention policy, and are returned.
        """
        active_folders = {folder for folder, _ in self._pieces()}
        for name in self._own_folders.keys() - active_folders:
            self._own_folders.pop(name).remove()
        return [
            self.root / name for name in self._folders() if name not in active_folders
        ]

    def tidy(self) -> None:
        """Run streaming maintenance: delete data superseded by earlier calls, then compact fragmented partitions."""
        if self._numbers(_COMPACTIONS):
            self.free_superseded()
        self.compact(TIDY_FROM_PIECES)

    def _store(
        self, df: DataFrame, kind: str, number: int, arranged: bool, **metadata: object
    ) -> None:
        folder = self.root.make_own_folder(f"written={number:06d}")
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        balanced_df = (
            df.hint("rebalance", *self.partition_by)
            if self.partition_by and not arranged
            else df
        )
        balanced_df.write.mode("append").parquet(
            folder.path, partitionBy=self.partition_by, compression="zstd"
        )
        commit = {
            "folder": folder.name,
            "partitions": _list_subfolders(folder, len(self.partition_by)),
            "schema": df.schema.jsonValue(),
        }
        self._mark_file(kind, number).write_text(json.dumps(commit | metadata))
        self._own_folders[folder.name] = folder

    def _scan_pieces(self, pieces: Collection[Piece]) -> DataFrame:
        # Use the parent directory when all its partitions are selected: Spark lists one path far faster than many.
        piece_counts = {
            commit["folder"]: len(commit["partitions"])
            for commit in self._marks.values()
        }
        fully_selected = {
            folder
            for folder, count in Counter(folder for folder, _ in pieces).items()
            if count == piece_counts[folder]
        }
        return self._scan(
            sorted(
                {
                    folder if folder in fully_selected else f"{folder}/{path}"
                    for folder, path in pieces
                }
            )
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not self.loads():
            raise FileNotFoundError(f"no complete load in {self.root.path}")
        schema = StructType.fromJson(self._mark(_LOADS, self.last_load())["schema"])
        path_patterns = [(self.root / path).pattern for path in paths]
        if not path_patterns:
            return create_empty_df(self.root.spark, schema)
        reader = self.root.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*path_patterns).select(schema.names)

    def _pieces(self) -> list[Piece]:
        """Return the active pieces, newest first: each partition's latest compaction and all later loads."""
        commits = (
            self._mark(_COMPACTIONS, number) for number in self._numbers(_COMPACTIONS)
        )
        compactions = {path: commit for commit in commits for path in commit["covers"]}
        pieces = []
        for load, (folder, path) in self._pieces_of(self.loads()):
            if path not in compactions or load > compactions[path]["through"]:
                pieces.append((folder, path))
        return pieces + [
            (commit["folder"], path)
            for path, commit in compactions.items()
            if path in commit["partitions"]
        ]

    def _pieces_of(self, loads: Iterable[int]) -> Iterator[tuple[int, Piece]]:
        overwritten = set()
        for load in sorted(loads, reverse=True):
            commit = self._mark(_LOADS, load)
            yield from (
                (load, (commit["folder"], path))
                for path in commit["partitions"]
                if path not in overwritten
            )
            if self.replace:
                overwritten.update(commit["partitions"])

    def _paths_in_pieces(self, min_pieces: int) -> list[str]:
        return [
            path
            for path, count in Counter(path for _, path in self._pieces()).items()
            if count >= min_pieces
        ]

    def _folders(self) -> list[str]:
        return [entry.name for entry in self.root.entries("written=*")]

    def _numbers(self, kind: str) -> list[int]:
        return sorted(
            int(entry.name.removesuffix(".json"))
            for entry in (self.root / kind).entries("*.json")
        )

    def _mark(self, kind: str, number: int) -> dict:
        if (kind, number) not in self._marks:
            commit = json.loads(self._mark_file(kind, number).read_text())
            if any(
                len(_parse_partition_path(path)) != len(self.partition_by)
                for path in commit["partitions"]
            ):
                raise ValueError(
                    f"{self.root.path} is not partitioned by {self.partition_by}; build it anew"
                )
            self._marks[kind, number] = commit
        return self._marks[kind, number]

    def _mark_file(self, kind: str, number: int) -> HadoopPath:
        return self.root / kind / f"{number:06d}.json"


def _list_subfolders(folder: HadoopPath, depth: int) -> list[str]:
    paths = [""]
    for _ in range(depth):
        paths = [
            f"{path}{entry.name}/"
            for path in paths
            for entry in (folder / path).entries("*=*")
        ]
    return paths


def _parse_partition_path(path: str) -> Partition:
    return tuple(unquote(part.partition("=")[2]) for part in path.split("/") if part)
