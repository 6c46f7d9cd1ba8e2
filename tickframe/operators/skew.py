"""Salted joins for attaching per-key results to skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 100_000


def join_spreading_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_count: str,
    salt_by: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join ``rows`` to ``lookup``, salting each hot key in proportion to its row count.

    ``lookup`` should be materialized, as it is read more than once. ``row_count`` names its per-key
    row count column, and ``salt_by`` names a column of ``rows`` that varies within a key.
    A hot key must hold more than ``1 / MAX_HOT_KEYS`` of all rows, which bounds the broadcast size.
    """
    keys = list(keys)
    total_rows, max_key_rows = lookup.agg(F.sum(row_count), F.max(row_count)).first()
    threshold = max(rows_per_task, (total_rows or 0) // MAX_HOT_KEYS)
    if (max_key_rows or 0) <= threshold:
        return rows.join(lookup, keys)

    num_salts = f"int(ceil({row_count} / {threshold}))"
    hot_keys = (
        lookup.filter(f"{row_count} > {threshold}")
        .selectExpr(*keys, f"{num_salts} AS _ways")
        .distinct()
    )
    salted_rows = rows.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", expr(f"int(pmod(xxhash64({salt_by}), coalesce(_ways, 1)))")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"]).drop("_ways", "_salt")
