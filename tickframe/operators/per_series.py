"""Apply NumPy functions per series, for the few operations that window functions cannot express.

Each function receives one series as a time-ordered matrix of doubles, with one column per input
and NaN for null.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.schema import DOUBLE, build_struct
from tickframe.series import SeriesSpec


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.column_stack(arrays).astype(np.float64, copy=False)


def _align_batches_to_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rechunk row-numbered batches so no series is split, yielding each table with its series offsets."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        series_starts = np.flatnonzero(table["_row"].to_numpy() == 1).tolist()
        if len(series_starts) > 1:
            yield table.slice(0, series_starts[-1]).drop_columns("_row"), series_starts
        pending_batches = table.slice(series_starts[-1]).to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table.drop_columns("_row"), [0, table.num_rows]


def map_series(
    df: DataFrame,
    series: SeriesSpec,
    input_cols: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each series and add its per-row results as the double columns ``output_cols``.

    This avoids a grouped map's overhead of one Arrow stream per series: many short series share a
    batch, and input that is already partitioned and sorted is not shuffled or sorted again.
    """
    input_cols, output_cols = list(input_cols), list(output_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _align_batches_to_series(batches):
            values = as_matrix(table.select(input_cols).columns)
            results = np.empty((len(values), len(output_cols)))
            for start, end in pairwise(offsets):
                results[start:end] = func(values[start:end]).reshape(end - start, -1)
            for name, column in zip(output_cols, results.T):
                table = table.append_column(name, pa.array(column, from_pandas=True))
            yield from table.to_batches()

    # A window forces Spark to keep each series in one partition. A plain repartition is optimized
    # away after a join on the same key, and AQE may then split the join's partitions. The explicit
    # sort is still required because the optimizer may reorder adjacent windows.
    numbered_df = df.withColumn("_row", row_number().over(series.ordered))
    sorted_df = numbered_df.sortWithinPartitions(*series.keys, series.time)
    return sorted_df.mapInArrow(
        process_batches, build_struct(df.schema, **dict.fromkeys(output_cols, DOUBLE))
    )


def reduce_series(
    df: DataFrame,
    series: SeriesSpec,
    input_cols: Sequence[str],
    func: Callable[[np.ndarray], Mapping[str, object]],
    result_schema: StructType,
) -> DataFrame:
    """Aggregate each series to one row with its keys and the ``result_schema`` fields from ``func``."""
    key_cols, time_col, input_cols = list(series.keys), series.time, list(input_cols)
    output_schema = build_struct(df.select(*key_cols).schema, result_schema)
    arrow_schema = to_arrow_schema(output_schema)

    def reduce_group(table: pa.Table) -> pa.Table:
        (group_key,) = table.select(key_cols).slice(0, 1).to_pylist()
        values = as_matrix(table.sort_by(time_col).select(input_cols).columns)
        return pa.Table.from_pylist([{**group_key, **func(values)}], arrow_schema)

    return (
        df.select(*key_cols, time_col, *input_cols)
        .groupBy(*key_cols)
        .applyInArrow(reduce_group, output_schema)
    )
