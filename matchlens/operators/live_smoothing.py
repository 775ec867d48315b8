"""A streaming exponentially weighted moving average (EWMA) per key, kept in the state store.

A key's readings must be processed in order, which would send all rows of a hot key to one task. However, the weights
decay: after a few hundred readings, the initial value's effect is below double precision. Readings are therefore
pre-aggregated into runs by key and arrival time slot, and only the prefix of a long run is passed to the stateful step,
along with a summary of the rest. Runs reach Python in small buckets, so a worker never holds a task's whole input.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, pmod, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchlens.schemas import to_ddl

_STATE_SCHEMA = {
    "readings": "bigint",
    "leaps": "bigint",
    "ewma": "double",
    "last_arrival": "bigint",
}
_OUTPUT_SCHEMA = {"key": "string"} | _STATE_SCHEMA
_RUN_SCHEMA = _OUTPUT_SCHEMA | {"beginning": "array<double>"}
_SLOT_MICROS = 10_000_000
_BUCKETS_PER_CORE = 64

# A stateful worker buffers two pandas DataFrames per key until it has a full Arrow batch of results.
SMOOTHING_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}


def track_ewma(
    df: DataFrame,
    key_col: str,
    arrival_col: str,
    tie_breakers: Sequence[str],
    value_col: str,
    alpha: float,
    spike_threshold: float,
) -> DataFrame:
    """Return an update-mode stream of ``key``, ``readings``, ``leaps``, ``ewma`` and ``last_arrival`` for updated keys.

    Readings are ordered by ``arrival_col``, which must not decrease between batches, then by ``tie_breakers`` with
    nulls last, then by ``value_col``. ``leaps`` counts spikes: readings that exceed the previous average by more than
    ``spike_threshold``. State never expires. Start the query with ``SMOOTHING_SETTINGS`` applied.
    """
    processor = _EwmaProcessor(alpha, spike_threshold)
    micros = unix_micros(arrival_col)
    sort_keys_df = df.select(
        key_col, floor(micros / _SLOT_MICROS), micros, *tie_breakers, value_col
    )
    num_buckets = _BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism

    def summarise_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return processor.condense(batches)

    return (
        sort_keys_df.toDF(
            "key", "slot", "arrival", *(f"tie_{name}" for name in tie_breakers), "value"
        )
        .groupBy(pmod(xxhash64("key", "slot"), num_buckets))
        .applyInArrow(summarise_runs, to_ddl(_RUN_SCHEMA))
        .groupBy("key")
        .applyInPandasWithState(
            processor.advance,
            to_ddl(_OUTPUT_SCHEMA),
            to_ddl(_STATE_SCHEMA),
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("last_arrival", timestamp_micros("last_arrival"))
    )


@dataclass(frozen=True)
class _EwmaProcessor:
    alpha: float
    leap: float

    def fold(self, ewma: float | None, values: Iterable[float]) -> tuple[float, int]:
        """Apply ``values`` to the EWMA and return the new average and the number of spikes."""
        spikes = 0
        for value in values:
            spikes += ewma is not None and value - ewma > self.leap
            ewma = (
                value if ewma is None else self.alpha * value + (1 - self.alpha) * ewma
            )
        return ewma, spikes

    def condense(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per run: its size, its prefix (``beginning``), and the remainder's spike count and final EWMA."""
        if not (buffered := list(batches)):
            return
        rows = pa.concat_batches(buffered).sort_by(
            [(name, "ascending") for name in buffered[0].column_names]
        )
        is_new_run = pc.or_(
            *(pc.not_equal(rows[name][1:], rows[name][:-1]) for name in ("key", "slot"))
        )
        bounds = np.array(
            [0, *(pc.indices_nonzero(is_new_run).to_numpy() + 1), len(rows)], np.int64
        )
        prefix_len = math.ceil(math.log(2**-64) / math.log(1 - self.alpha))

        values = rows["value"].to_numpy()
        sizes = np.diff(bounds)
        positions = np.arange(len(values)) - np.repeat(bounds[:-1], sizes)
        offsets = pa.array(
            np.append(0, np.minimum(sizes, prefix_len).cumsum()), pa.int32()
        )
        prefixes = pa.ListArray.from_arrays(offsets, values[positions < prefix_len])
        averages = np.zeros(len(sizes))
        spikes = np.zeros_like(sizes)
        for run in np.flatnonzero(sizes > prefix_len):
            prefix_ewma, _ = self.fold(None, prefixes[run].as_py())
            averages[run], spikes[run] = self.fold(
                prefix_ewma, values[bounds[run] + prefix_len : bounds[run + 1]].tolist()
            )
        last_rows = rows.take(bounds[1:] - 1)
        columns = [
            last_rows["key"],
            sizes,
            spikes,
            averages,
            last_rows["arrival"],
            prefixes,
        ]
        yield pa.record_batch(columns, list(_RUN_SCHEMA))

    def advance(
        self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a key's state with its runs in arrival order and emit the result."""
        readings, spikes, ewma, last_arrival = state.getOption or (
            0,
            0,
            None,
            -math.inf,
        )
        runs = (run[1:] for batch in batches for run in batch.to_numpy().tolist())
        for size, tail_spikes, final_ewma, arrival, prefix in sorted(
            runs, key=lambda run: run[3]
        ):
            ewma, prefix_spikes = self.fold(ewma, prefix.tolist())
            ewma = final_ewma if size > len(prefix) else ewma
            readings = readings + size
            spikes = spikes + prefix_spikes + tail_spikes
            last_arrival = max(last_arrival, arrival)
        state.update((readings, spikes, ewma, last_arrival))
        yield pd.DataFrame(
            [(*key, readings, spikes, ewma, last_arrival)], columns=list(_OUTPUT_SCHEMA)
        )
