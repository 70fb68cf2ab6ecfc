"""Count tweets per window and route in early, on-time and late panes (discarding mode).

The watermark follows ``received_ts``, so a replay produces the same panes as the live run,
regardless of batch boundaries. A pane opens at the first row not yet assigned to a pane, and fires
after a fixed delay with all new rows received strictly before the firing time:

* ``EARLY`` panes fire before the window ends.
* The ``ON_TIME`` pane fires at the window end. It fires even when empty, if any row came earlier.
* ``LATE`` panes open after the window ends and fire no later than the end of the allowed lateness.
  Rows that arrive after that are dropped.

Each firing time depends on the previous one, but a window's rows are never shuffled to a single
task. They are split into buckets (the ``lane`` column) by their timestamp modulo the delay, so a
row and the firing it would trigger fall into the same bucket. Each bucket can then identify the few
rows that could open a pane, and emits only their timestamps, each with the row count up to the
next. This pruning does not change the resulting panes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import micros, period_index
from feedsift.operators.tweets import has_required_fields, with_tweet_fields
from feedsift.operators.windows import ALLOWED_LATENESS, FIRING_DELAY, TWEET_WINDOW
from feedsift.scratch import materialize_and_measure
from feedsift.session import get_shuffle_partitions
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database
from feedsift.sources.messages import require_receipt_times
from feedsift.streaming.handover import BatchStateStore
from feedsift.streaming.instants import Histogram, merge_instants, pack_instants
from feedsift.streaming.runner import StreamOptions, load_stream

_WINDOW_KEY = ["start", "route"]
_PANE_SCHEMA = (
    "window_start timestamp, route string, pane_index int, timing string, tweets bigint"
)
# Each row is a fired pane or, if timing is null, the pending pane of an open window.
_STEP_SCHEMA = "start bigint, route string, pane_index int, tweets bigint, fire_at bigint, timing string"
_NOT_DUE = 2**63 - 1

# Each bucket covers many narrow slices of the delay, so even a short burst spans all buckets.
_SLICES_PER_BUCKET = 64


class _WindowConfig(NamedTuple):
    """The window size, firing delay and allowed lateness, in microseconds."""

    size: int
    delay: int
    lateness: int


@dataclass
class _WindowState:
    """Trigger state for one window and route. Times are epoch microseconds."""

    start: int
    route: str
    next_index: int = 0
    held: int = 0
    fire_at: int = _NOT_DUE

    def expiry(self, config: _WindowConfig) -> int:
        return self.start + config.size + config.lateness

    def advance(
        self, arrivals: Histogram, watermark: int, config: _WindowConfig
    ) -> Iterator[tuple]:
        """Update the state with new arrival times and yield each pane that is due."""
        end = self.start + config.size
        expiry = self.expiry(config)
        offset = 0
        while True:
            if not self.held and offset < len(arrivals.instants):
                first_ts = int(arrivals.instants[offset])
                if first_ts < min(self.fire_at, expiry):
                    self.fire_at = min(
                        first_ts + config.delay, end if first_ts < end else expiry
                    )
            if self.fire_at == _NOT_DUE:
                return
            end_offset = int(arrivals.instants.searchsorted(self.fire_at))
            self.held += int(arrivals.counts[offset:end_offset].sum())
            offset = end_offset
            if watermark < self.fire_at:
                return
            timing = (
                "EARLY"
                if self.fire_at < end
                else "ON_TIME" if self.fire_at == end else "LATE"
            )
            yield *self.step(), timing
            self.next_index, self.held = self.next_index + 1, 0
            self.fire_at = end if timing == "EARLY" else _NOT_DUE

    def step(self) -> tuple:
        return self.start, self.route, self.next_index, self.held, self.fire_at


def tweet_arrivals(messages: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Select each message's publish time, receipt time and ``route`` (null for non-tweets)."""
    route = F.when(has_required_fields(), rule.route()).alias("route")
    parsed = with_tweet_fields(require_receipt_times(messages))
    return parsed.select("publish_ts", "received_ts", route)


def window_panes(
    arrivals: DataFrame,
    database: Database,
    table: str,
    options: StreamOptions,
    size: timedelta = TWEET_WINDOW,
    delay: timedelta = FIRING_DELAY,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that computes panes from :func:`tweet_arrivals` and appends them to a table.

    Input must arrive in ``received_ts`` order. Messages without a receipt time are ignored.
    """
    if min(size, delay) <= timedelta(0) or lateness < timedelta(0):
        raise ValueError(
            "the size and the delay must be positive, and the lateness not negative"
        )
    config = _WindowConfig(micros(size), micros(delay), micros(lateness))
    target = database.table(table, _PANE_SCHEMA)
    state_store = BatchStateStore(database.spark, options.checkpoint, _STEP_SCHEMA)

    def stage_batch(load: Load, batch: DataFrame, batch_id: int) -> None:
        state, prev_watermark = state_store.receive(batch_id)
        # Keep the watermark monotonic by clamping out-of-order rows to its previous value.
        batch = batch.withColumn(
            "instant", F.greatest("instant", F.lit(prev_watermark))
        )
        batch, watermark = materialize_and_measure(
            batch, F.coalesce(F.max("instant"), F.lit(prev_watermark))
        )
        open_windows = state.where("timing IS NULL").drop("timing")
        state = _fire_panes(
            _candidate_pane_starts(batch, open_windows, config),
            open_windows,
            watermark,
            config,
        )
        fired_panes = state_store.leave(batch_id, state, watermark).where(
            "timing IS NOT NULL"
        )
        load.append(
            target, fired_panes.withColumn("window_start", F.timestamp_micros("start"))
        )

    arrival_times = arrivals.where(F.col("received_ts").isNotNull()).select(
        (period_index("publish_ts", size) * config.size).alias("start"),
        "route",
        F.unix_micros("received_ts").alias("instant"),
    )
    return load_stream(arrival_times, [target], stage_batch, options)


def _bucket_arrivals(
    arrivals: DataFrame, num_buckets: int, config: _WindowConfig
) -> DataFrame:
    before_expiry = F.col("instant") < F.col("start") + config.size + config.lateness
    phase = F.pmod("instant", F.lit(config.delay))
    bucket = (
        F.call_function("div", phase, F.lit(_slice_width(num_buckets, config)))
        % num_buckets
    )
    accepted = arrivals.where(F.col("route").isNotNull() & before_expiry)
    return pack_instants(
        accepted.withColumn("lane", bucket.cast("int")), [*_WINDOW_KEY, "lane"]
    )


def _candidate_pane_starts(
    arrivals: DataFrame, open_windows: DataFrame, config: _WindowConfig
) -> DataFrame:
    """Return the ``instants`` that could open a pane, with ``counts``, per window and bucket."""
    num_buckets = get_shuffle_partitions(arrivals.sparkSession)
    width = _slice_width(num_buckets, config)

    def prune_histograms(partials: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
        pending_firings = {
            (row.start, row.route): row.fire_at for row in windows.itertuples()
        }
        rows = []
        for (start, route), histogram in merge_instants(
            [partials], _WINDOW_KEY
        ).items():
            fire_times = [
                start + config.size,
                pending_firings.get((start, route), _NOT_DUE),
            ]
            rows.append(
                (
                    start,
                    route,
                    *_prune_bucket(histogram, fire_times, config.delay, width),
                )
            )
        return pd.DataFrame(rows, columns=[*_WINDOW_KEY, *Histogram._fields])

    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    return (
        _bucket_arrivals(arrivals, num_buckets, config)
        .groupBy("lane")
        .cogroup(open_windows.withColumn("lane", all_buckets).groupBy("lane"))
        .applyInPandas(
            prune_histograms,
            "start long, route string, instants array<long>, counts array<long>",
        )
    )


def _prune_bucket(
    histogram: Histogram, fire_times: list[int], delay: int, width: int
) -> Histogram:
    """Keep the first timestamp per slice and the first at or after each known or possible firing."""
    instants = histogram.instants
    slice_starts = instants - instants % delay % width
    is_candidate = np.ones(len(instants) + 1, bool)
    is_candidate[1:-1] = slice_starts[1:] != slice_starts[:-1]
    if is_candidate.all():
        return histogram
    next_indices = instants.searchsorted(
        [*fire_times, *instants[is_candidate[:-1]] + delay]
    )
    while len(new_indices := next_indices[~is_candidate[next_indices]]):
        is_candidate[new_indices] = True
        next_indices = instants.searchsorted(instants[new_indices] + delay)
    start_indices = np.flatnonzero(is_candidate[:-1])
    return Histogram(
        instants[start_indices], np.add.reduceat(histogram.counts, start_indices)
    )


def _slice_width(num_buckets: int, config: _WindowConfig) -> int:
    return max(1, config.delay // (num_buckets * _SLICES_PER_BUCKET))


def _fire_panes(
    candidates: DataFrame,
    open_windows: DataFrame,
    watermark: int,
    config: _WindowConfig,
) -> DataFrame:
    """Return the panes due at the watermark and the state of the windows that remain open."""

    def advance_windows(partials: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        histograms = merge_instants([partials], _WINDOW_KEY)
        windows = {key: _WindowState(*key) for key in histograms}
        for *values, _ in state.itertuples(index=False):
            windows[values[0], values[1]] = _WindowState(*values)
        rows = []
        for key, window in windows.items():
            rows += window.advance(histograms.get(key, Histogram()), watermark, config)
            if watermark < window.expiry(config):
                rows.append((*window.step(), None))
        return pd.DataFrame(rows, columns=range(6))

    # Each Python UDF call costs milliseconds, so process a whole partition of windows per call.
    partition_id = F.pmod(
        F.hash(*_WINDOW_KEY), F.lit(get_shuffle_partitions(candidates.sparkSession))
    )
    left, right = (
        df.withColumn("task", partition_id).groupBy("task")
        for df in (candidates, open_windows)
    )
    return left.cogroup(right).applyInPandas(advance_windows, _STEP_SCHEMA)
