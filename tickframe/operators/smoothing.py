"""Exponential moving averages (EMA) and MACD.

Each EMA is seeded with the first value and uses the smoothing factor ``alpha = 2 / (span + 1)``.
On a missing value, the previous EMA is carried forward and its weight decays by one step.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, max_by, spark_partition_id

from tickframe.functions.columns import quote_column_names
from tickframe.operators.per_series import as_matrix, map_series
from tickframe.schema import DOUBLE, build_struct
from tickframe.series import DAILY, SeriesSpec
from tickframe.workspace import materialize

DEFAULT_SPANS = (12, 26)


def _compute_ema(values: np.ndarray, span: int) -> np.ndarray:
    return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()


def add_ema(
    bars: DataFrame,
    column: str = "close",
    spans: Sequence[int] = DEFAULT_SPANS,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add ``ema_<span>`` for each span, computed over the full history of each series."""

    def compute_emas(values: np.ndarray) -> np.ndarray:
        return np.column_stack([_compute_ema(values[:, 0], span) for span in spans])

    return map_series(
        bars, series, [column], compute_emas, [f"ema_{span}" for span in spans]
    )


def compute_macd_lines(
    closes: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9
) -> np.ndarray:
    """Compute the MACD line, signal line and their difference for one series of closes."""
    macd_line = _compute_ema(closes, fast) - _compute_ema(closes, slow)
    signal_line = _compute_ema(macd_line, signal)
    return np.column_stack([macd_line, signal_line, macd_line - signal_line])


def add_macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add ``macd_line``, its EMA ``macd_signal`` and their difference ``macd_diff``."""

    def compute_macd(closes: np.ndarray) -> np.ndarray:
        return compute_macd_lines(closes[:, 0], fast, slow, signal)

    return map_series(
        bars, series, ["close"], compute_macd, ["macd_line", "macd_signal", "macd_diff"]
    )


def add_long_ema(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    spans: Sequence[int] = DEFAULT_SPANS,
    key: str = "ticker",
    chunks: int | None = None,
) -> DataFrame:
    """Add ``ema_<span>`` to series that are too large for one task, such as trade-level data.

    ``order_by`` must define a total order per key, and ``column`` must have no missing values.

    Rows are range-partitioned into evenly sized chunks, so a hot key spans many partitions. Each
    segment (one key's rows within a chunk) is smoothed as an independent series. An EMA is linear
    in its seed, so the seeding error decays by a factor of ``1 - alpha`` per row, and one term per
    segment and span corrects it exactly.
    """
    sort_cols = [key, *order_by]
    partitioned = (
        df.repartitionByRange(chunks, *sort_cols)
        if chunks
        else df.repartitionByRange(*sort_cols)
    )
    partitioned = partitioned.sortWithinPartitions(*sort_cols).withColumn(
        "_chunk", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    segments = materialize(
        _compute_chunk_emas(partitioned, key, column, spans), "stretches"
    )
    # Only segments that continue an earlier chunk need correcting: at most one row per chunk.
    corrections = broadcast(_compute_chunk_corrections(segments, key, spans))
    ema_exprs = [
        f"ema_{span} + coalesce(_error_{span} * pow({_decay(span)}D, _step), 0) AS ema_{span}"
        for span in spans
    ]
    return segments.join(corrections, [key, "_chunk"], "left").selectExpr(
        *quote_column_names(df), *ema_exprs
    )


def _decay(span: int) -> float:
    return 1 - 2 / (span + 1)


def _compute_chunk_emas(
    partitioned: DataFrame, key: str, column: str, spans: Sequence[int]
) -> DataFrame:
    """Add the row number ``_step``, seed value ``_first`` and local EMAs within each segment."""
    output_cols = ["_step", "_first", *(f"ema_{span}" for span in spans)]

    def advance_emas(state: np.ndarray, values: np.ndarray) -> np.ndarray:
        step, seed, *prev_emas = state
        emas = [
            _compute_ema(np.r_[prev_ema, values], span)[1:]
            for prev_ema, span in zip(prev_emas, spans)
        ]
        steps = step + np.arange(1, len(values) + 1)
        return np.column_stack([steps, np.full(len(values), seed), *emas])

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, None
        for batch in batches:
            values = as_matrix([batch[column]])[:, 0]
            results = np.empty((len(values), len(output_cols)))
            runs = pc.run_end_encode(batch[key])
            for run_key, (start, end) in zip(
                runs.values, pairwise([0, *runs.run_ends.to_pylist()])
            ):
                if run_key != current_key:
                    current_key = run_key
                    state = np.r_[0, [values[start]] * (len(spans) + 1)]
                results[start:end] = advance_emas(state, values[start:end])
                state = results[end - 1]
            yield pa.record_batch(
                [*batch.columns, *results.T], [*batch.column_names, *output_cols]
            )

    return partitioned.mapInArrow(
        smooth_partition,
        build_struct(partitioned.schema, **dict.fromkeys(output_cols, DOUBLE)),
    )


def _compute_chunk_corrections(
    segments: DataFrame, key: str, spans: Sequence[int]
) -> DataFrame:
    """Compute each continuing segment's correction: the true preceding EMA minus its seed."""
    ema_cols = [f"ema_{span}" for span in spans]
    error_cols = [f"_error_{span}" for span in spans]
    decays = np.array([_decay(span) for span in spans])

    def propagate_errors(states: np.ndarray) -> np.ndarray:
        errors = np.full((len(states), len(decays)), np.nan)
        true_emas = states[0, 2:]
        for index, (length, seed, *local_emas) in enumerate(states[1:], start=1):
            errors[index] = true_emas - seed
            true_emas = local_emas + errors[index] * decays**length
        return errors

    chunk_series = SeriesSpec(keys=(key,), time="_chunk")
    end_states = segments.groupBy(key, "_chunk").agg(
        F.max("_step").alias("_length"),
        *(max_by(name, "_step").alias(name) for name in ["_first", *ema_cols]),
    )
    multi_chunk = end_states.withColumn(
        "_parts", count("*").over(chunk_series.whole)
    ).where("_parts > 1")
    corrections = map_series(
        multi_chunk,
        chunk_series,
        ["_length", "_first", *ema_cols],
        propagate_errors,
        error_cols,
    )
    return corrections.select(key, "_chunk", *error_cols).dropna(subset=error_cols)
