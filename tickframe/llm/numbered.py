"""Filter any number of rows out of a materialized table without shuffling it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    conv,
    getbit,
    monotonically_increasing_id,
    substring,
)

from tickframe.workspace import materialize_bucketed


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` id, bucketed by ``block`` of consecutive ids."""
    with_row_ids = df.withColumn("row", monotonically_increasing_id() + 1)
    with_blocks = with_row_ids.withColumn("block", bitmap_bucket_number("row"))
    return materialize_bucketed(with_blocks, label, "block")


def exclude_rows(df: DataFrame, excluded_rows: DataFrame) -> DataFrame:
    """Filter out the ``row`` ids in ``excluded_rows`` using one deletion bitmap per block."""
    bit_pos = bitmap_bit_position("row")
    bitmaps = excluded_rows.groupBy(bitmap_bucket_number("row").alias("block")).agg(
        bitmap_construct_agg(bit_pos).alias("bitmap")
    )
    byte = conv(
        F.hex(substring("bitmap", (bit_pos / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_excluded = getbit(byte, (bit_pos % 8).cast("int")).eqNullSafe(1)
    with_bitmaps = df.join(bitmaps.hint("shuffle_hash"), "block", "left")
    return with_bitmaps.filter(~is_excluded).drop("bitmap")
