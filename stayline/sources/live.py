"""Persisted tables that are updated incrementally, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.errors import MissingTableError
from stayline.sources import files

# Compact a layer with the newer ones once its row count is at most this multiple of their total.
COMPACTION_RATIO = 4
MAX_BROADCAST_IDS = 1_000_000

State = dict[str, Any]
_INITIAL_STATE: State = {"version": 0, "applied": [], "layers": [], "schema": None}


class LiveTable:
    """A table stored as Parquet directories (layers), with a state file listing the active ones.

    An update writes a new layer and then commits a new state, so an interrupted update leaves the
    previous state intact. The state also records the applied batch IDs, keeping them consistent
    with the data. A process deletes its own obsolete layers; unreferenced layers from earlier
    processes must be cleaned up by the table's owner. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._spark = spark
        self._folder = files.join(folder, name)

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable through one more update only."""
        state = self._started()
        return self._load(state, state["layers"])

    def latest_batch(self) -> int | None:
        """Return the highest applied batch ID, or None if no batch has been applied."""
        return max((end for _, end in self._state()["applied"]), default=None)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        return any(start <= batch_id <= end for start, end in self._state()["applied"])

    def apply(
        self, batch_id: int, update: Callable[[DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``update(current_df)``, unless the batch was already applied.

        The first update receives None. Returns the resulting table.
        """
        if not self.has_applied(batch_id):
            self._advance(
                batch_id, update(self.read() if self._state()["version"] else None)
            )
        return self.read()

    def _states(self) -> list[State]:
        """Return up to two latest states, oldest first. Versions alternate between two files."""
        states = (
            files.read_json(self._spark, self._state_path(version))
            for version in (0, 1)
        )
        return sorted(filter(None, states), key=lambda state: state["version"]) or [
            _INITIAL_STATE
        ]

    def _state(self) -> State:
        return self._states()[-1]

    def _started(self) -> State:
        if not (state := self._state())["version"]:
            raise MissingTableError(f"Nothing has been stored in {self._folder} yet")
        return state

    def _state_path(self, version: int) -> str:
        return files.join(self._folder, f"_state-{version % 2}.json")

    def _load(self, state: State, layers: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(*(files.join(self._folder, layer) for layer in layers))

    def _advance(
        self, batch_id: int, df: DataFrame, on_top_of: Sequence[str] = ()
    ) -> None:
        *previous, current = self._states()
        path = files.create_owned_directory(self._spark, self._folder)
        df.write.mode("append").parquet(path)
        state = {
            "version": current["version"] + 1,
            "applied": _add_to_ranges(current["applied"], batch_id),
            "layers": [*on_top_of, path.rpartition("/")[2]],
            "schema": df.schema.jsonValue(),
        }
        files.write_json(self._spark, self._state_path(state["version"]), state)
        for layer in {layer for old in previous for layer in old["layers"]} - {
            *current["layers"]
        }:
            files.discard(self._spark, files.join(self._folder, layer))


class LiveTotals(LiveTable):
    """Incremental per-customer totals whose update cost scales with the batch, not the table.

    Each batch's totals are appended as a new layer. Layers are compacted only when the newer ones
    are comparable in size to the older, so the layer count and write amplification both stay
    logarithmic. ``merge`` must aggregate any mix of entries and partial totals into totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder, name)
        self._merge = merge

    def add(self, batch_id: int, entries: DataFrame) -> None:
        """Add a batch's entries to the totals, unless the batch was already applied."""
        if self.has_applied(batch_id):
            return
        self._advance(batch_id, self._merge(entries), on_top_of=self._state()["layers"])
        state = self._state()
        older = state["layers"][:-1]
        newer = state["layers"][-1:]
        while older and self._size(state, older[-1:]) <= COMPACTION_RATIO * self._size(
            state, newer
        ):
            newer.append(older.pop())
        if len(newer) > 1:
            self._advance(
                batch_id, self._merge(self._load(state, newer)), on_top_of=older
            )

    def read(self) -> DataFrame:
        """Return the totals merged across layers.

        If the changed IDs can be broadcast, customers found only in the base layer avoid a shuffle.
        """
        state = self._started()
        base_layer, *delta_layers = state["layers"]
        base = self._load(state, [base_layer])
        if not delta_layers:
            return base
        changes = self._load(state, delta_layers)
        if changes.count() > MAX_BROADCAST_IDS:
            return self._merge(base.union(changes))
        changed_ids = F.broadcast(
            changes.select(F.col("customer_id").alias("changed_id"))
        )
        is_changed = F.col("customer_id").eqNullSafe(F.col("changed_id"))
        merged = self._merge(
            base.join(changed_ids, is_changed, "left_semi").union(changes)
        )
        return base.join(changed_ids, is_changed, "left_anti").unionByName(merged)

    def _size(self, state: State, layers: Sequence[str]) -> int:
        return self._load(state, layers).count()


def _add_to_ranges(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add a batch ID to inclusive ``[start, end]`` ranges, merging adjacent ones to stay compact."""
    merged: list[list[int]] = []
    for start, end in sorted([*ranges, [batch_id, batch_id]]):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
