"""DuckDB reference SQL for the anomaly queries that involve no randomness."""

from tickframe.plans.inputs_sql import FEATURE_CTES
from tickframe.schema import DETECTOR_FEATURES

_SCALED_FEATURE_EXPRS = ", ".join(
    f"""if(stddev_pop({name}) OVER series < 1e-12, 0,
           ({name} - avg({name}) OVER series) / stddev_pop({name}) OVER series) AS z_{name}"""
    for name in DETECTOR_FEATURES
)

STANDARDIZED_FEATURES = f"""{FEATURE_CTES}
    SELECT ticker, date, {_SCALED_FEATURE_EXPRS} FROM features WINDOW series AS (PARTITION BY ticker)"""

LARGEST_MOVES = f"""{FEATURE_CTES},
    scores AS (
        SELECT ticker, date, abs(ret_1d) AS score FROM moves WHERE ret_1d IS NOT NULL),
    sorted AS (
        SELECT ticker, list(score ORDER BY score) AS ordered, 95 * (count(*) - 1) AS hundredths
        FROM scores GROUP BY ticker),
    cutoffs AS (
        SELECT ticker, ordered[hundredths // 100 + 1] AS below,
            below + (hundredths % 100) / 100 * coalesce(ordered[hundredths // 100 + 2] - below, 0)
                AS cutoff
        FROM sorted)
    SELECT ticker, date, score, cutoff, score > below AS is_anomaly
    FROM scores JOIN cutoffs USING (ticker)"""

ANOMALY_EXPLANATIONS = f"""{FEATURE_CTES}
    SELECT ticker, date, ret_1d, vol_zscore, rsi,
        CASE WHEN abs(ret_1d) > 0.03 THEN 'price_spike'
             WHEN abs(vol_zscore) > 2.5 THEN 'volume_surge'
             WHEN rsi > 80 OR rsi < 20 THEN 'rsi_extreme'
             ELSE 'multivariate' END AS type_if_flagged
    FROM features"""
