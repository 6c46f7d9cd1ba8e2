"""Pure-Python reference for summaries and chart points computed from processed rows."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from tests.support import collect_series

ANOMALY_TYPES = ("price_spike", "volume_surge", "rsi_extreme", "multivariate")


def round_half_up(value: float, decimals: int) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))


def filter_anomalies(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["is_anomaly"]]


def count_anomaly_types(rows: list[dict]) -> list[tuple[str, int]]:
    counts = Counter(row["anomaly_type"] for row in filter_anomalies(rows))
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def compute_anomaly_totals(rows: list[dict]) -> dict:
    total = len(filter_anomalies(rows))
    return {
        "anomaly_total": total,
        "pct_of_days": round_half_up(100 * total / len(rows), 1),
    }


def build_flat_summaries(processed_rows: list[dict], trends: list[dict]) -> list[dict]:
    def summarize_anomalies(rows: list[dict]) -> dict:
        counts = dict(count_anomaly_types(rows))
        days_by_type = {f"{name}_days": counts.get(name, 0) for name in ANOMALY_TYPES}
        recent_dates = ",".join(str(row["date"]) for row in filter_anomalies(rows)[-5:])
        return (
            compute_anomaly_totals(rows)
            | days_by_type
            | {"recent_anomaly_dates": recent_dates}
        )

    series = collect_series(processed_rows)
    return [trend | summarize_anomalies(series[trend["ticker"]]) for trend in trends]


def build_chart_points(processed_rows: list[dict]) -> list[dict]:
    return [
        {
            "ticker": ticker,
            "date": row["date"],
            "close": round_half_up(row["close"], 2),
            "ret1d": round_half_up(row["ret_1d"], 4),
            "rsi": round_half_up(row["rsi"], 1),
            "vol10d": round_half_up(row["vol_10d"], 4),
            "anomaly": row["is_anomaly"],
            "type": row["anomaly_type"],
            "position": position,
        }
        for ticker, rows in collect_series(processed_rows).items()
        for position, row in enumerate(rows[-60:], start=1)
    ]
