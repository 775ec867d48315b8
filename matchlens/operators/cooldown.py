"""Streaming cooldowns: an event opens a fixed-length window that covers its key's events until it expires.

Unlike a session window, a cooldown is not extended by later events, so Spark has no built-in window for it.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, timestamp_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchlens.operators.combiners import pack_timestamps
from matchlens.schemas import to_ddl

_OUTPUT_SCHEMA = {
    "key": "string",
    "opened": "bigint",
    "last": "bigint",
    "absorbed": "bigint",
}
_MICROS_PER_SECOND = 1_000_000


def track_cooldowns(
    df: DataFrame,
    key: str,
    time_column: str,
    cooldown_seconds: int,
    lateness_seconds: int,
    num_buckets: int,
) -> DataFrame:
    """Return an update-mode stream of ``key``, ``opened``, ``last`` and ``absorbed`` for each changed cooldown.

    ``time_column`` must have a watermark, and no event may be ``lateness_seconds`` or more behind an event from an
    earlier batch. A cooldown is emitted on its first event. If a late event shifts existing cooldowns, they are
    retracted by an update with ``absorbed`` set to 0.

    Passing a group to Python costs far more than processing a key, so keys share state in ``num_buckets`` hash
    buckets. The bucket count must not change for an existing checkpoint.
    """
    return (
        pack_timestamps(df, key, time_column)
        .withColumnRenamed(key, "key")
        .withColumn("bucket", pmod(xxhash64("key"), num_buckets))
        .groupBy("bucket")
        .applyInPandasWithState(
            _CooldownProcessor(
                cooldown_seconds * _MICROS_PER_SECOND,
                lateness_seconds * _MICROS_PER_SECOND,
            ).revise_bucket,
            outputStructType=to_ddl(_OUTPUT_SCHEMA),
            stateStructType="tallies map<string, binary>, last_times map<string, bigint>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns({name: timestamp_micros(name) for name in ("opened", "last")})
    )


@dataclass(frozen=True)
class _CooldownProcessor:
    """Computes cooldowns from two-row arrays holding a key's sorted distinct timestamps and their counts."""

    length: int
    disorder: int

    def revise_bucket(
        self, _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Recompute cooldowns for keys with new events, retaining only state that future events could change."""
        if state.hasTimedOut:
            state.remove()
            return
        packed_counts, last_times = state.getOption or ({}, {})
        new_counts_by_key = defaultdict(list)
        for batch in batches:
            for key, times, counts in zip(
                batch["key"], batch["micros"], batch["copies"], strict=True
            ):
                new_counts_by_key[key].append(np.stack([times, counts]))

        changes = []
        for key, new_counts in new_counts_by_key.items():
            stored_counts = np.frombuffer(
                packed_counts.get(key, b""), np.int64
            ).reshape(2, -1)
            time_counts = _merge_time_counts([stored_counts, *new_counts])
            previous, current = self._fold(stored_counts), self._fold(time_counts)
            updates = {opened: (opened, 0) for opened in previous} | current
            changes += [
                (key, opened, *update)
                for opened, update in updates.items()
                if previous.get(opened) != update
            ]
            last_times[key] = int(time_counts[0, -1])
            retention_start = min(
                opened
                for opened in current
                if self._could_change(opened, last_times[key])
            )
            packed_counts[key] = time_counts[
                :, time_counts[0] >= retention_start
            ].tobytes()

        max_event_time = max(last_times.values())
        last_times = {
            key: last
            for key, last in last_times.items()
            if self._could_change(last, max_event_time)
        }
        state.update(({key: packed_counts[key] for key in last_times}, last_times))
        state.setTimeoutTimestamp(
            max((max_event_time + self.length) // 1000, state.getCurrentWatermarkMs())
            + 1
        )
        yield pd.DataFrame(changes, columns=list(_OUTPUT_SCHEMA))

    def _fold(self, time_counts: np.ndarray) -> dict[int, tuple[int, int]]:
        """Group timestamps into ``{opened: (last, absorbed)}``, using one iteration per cooldown."""
        times, counts = time_counts
        cooldowns, start = {}, 0
        while start < len(times):
            end = np.searchsorted(times, times[start] + self.length)
            cooldowns[int(times[start])] = (
                int(times[end - 1]),
                int(counts[start:end].sum()),
            )
            start = end
        return cooldowns

    def _could_change(self, opened: int, max_event_time: int) -> bool:
        """Return whether an event within the allowed lateness could extend or shift a cooldown's set of events."""
        return opened + self.length > max_event_time - self.disorder


def _merge_time_counts(time_counts: list[np.ndarray]) -> np.ndarray:
    times, counts = np.concatenate(time_counts, axis=1)
    distinct_times, inverse_indices = np.unique(times, return_inverse=True)
    return np.stack(
        [distinct_times, np.bincount(inverse_indices, counts).astype(np.int64)]
    )
