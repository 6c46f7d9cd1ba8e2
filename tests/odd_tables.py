"""Small input tables covering edge cases. All data is synthetic,
including the deliberately corrupted files, labels and symbols."""

import datetime
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    create_arrow_table,
    as_deliveries,
    as_raw_csv,
    make_bar_rows,
    random_walk,
    trading_days,
)
from tickframe.sources.tables import TABLE_SCHEMAS

NOON = datetime.datetime(2025, 11, 3, 12)

EDGE_CASE_TICKERS = (
    "0007",
    "EUR=X",
    "A,B",
    'Q"T',
    " PAD ",
    "",
    "é漢",
    "a/b",
    "abc",
    "ABC",
    "NaN",
)


def _override_closes(closes: list, overrides: dict[int, float | None]) -> list:
    return [overrides.get(index, close) for index, close in enumerate(closes)]


def _make_daily_bars() -> list[dict]:
    bars = [
        *make_bar_rows("LONG", random_walk(620, 1)),
        *make_bar_rows("FLAT", [0.1] * 130, [7] * 130),
        *make_bar_rows("STILL", random_walk(70, 2) + [33.33] * 75),
        *make_bar_rows("^IDX", random_walk(120, 3), [0] * 120),
        *make_bar_rows(
            "ZERO", _override_closes(random_walk(150, 4), {70: 0.0, 149: 0.0})
        ),
        *make_bar_rows(
            "SPIKE", _override_closes(random_walk(160, 5), {60: 9000.0, 110: -5.0})
        ),
        *make_bar_rows(
            "GAPS",
            _override_closes(
                random_walk(200, 6), {0: None, 80: math.nan, 81: math.inf}
            ),
        ),
        *make_bar_rows(
            "THIN",
            random_walk(130, 7),
            _override_closes([2**40] * 130, {60: None, 100: 0}),
        ),
        *make_bar_rows("OLD", random_walk(90, 8), last="2023-02-28"),
        *make_bar_rows("ONE", [5.0]),
        *make_bar_rows("VAST", [5.0, 1e160, 6.0], [2**63 - 1, 5, None]),
    ]
    for length in (49, 50, 68, 69, 98, 99):
        bars += make_bar_rows(f"N{length}", random_walk(length, length))
    for seed, ticker in enumerate(EDGE_CASE_TICKERS, 20):
        bars += make_bar_rows(ticker, random_walk(55 + seed, seed))
    bars += [
        {**bar, "capital_gains": 0.25}
        for bar in make_bar_rows("FUND", random_walk(80, 9))
    ]
    bars[300]["open"] = None
    for revision in range(20):
        bars += make_bar_rows("HOT", random_walk(90, 100 + revision))
    deliveries = as_deliveries(bars)

    invalid_bar_times = [
        None,
        "",
        "2025-02-30",
        "2025-6-01",
        " 2025-06-02",
        "0000-01-01",
        "20250602",
        "Date",
    ]
    late_deliveries = [
        {**deliveries[0], "ticker": "UNDATED", "bar_time": bar_time}
        for bar_time in invalid_bar_times
    ]
    late_deliveries.append({**deliveries[200], "close": None})
    late_deliveries.append(
        {**deliveries[400], "bar_time": f"{bars[400]['date']}T23:59:59+09:00"}
    )
    deliveries += [
        {**row, "bar_id": bar_id, "loaded_at": NOON}
        for bar_id, row in enumerate(late_deliveries, 10**10)
    ]
    deliveries.append(
        {**deliveries[500], "bar_id": -1, "close": 1.0, "loaded_at": NOON}
    )
    return deliveries + deliveries[::37]


def _make_trades() -> list[dict]:
    rng = random.Random(1)
    market_opens = [
        datetime.datetime.combine(day, datetime.time(9, 30)) for day in trading_days(14)
    ]
    trades = [
        {
            "ticker": ticker,
            "traded_at": rng.choice(market_opens)
            + datetime.timedelta(minutes=rng.randrange(390)),
            "price": round(price, 1),
            "shares": rng.choice([None, 0, 2**33, *range(1, 30)]),
        }
        for ticker, count in (("HOT", 1500), ("0007", 700), ("abc", 40), ("", 3))
        for price in random_walk(count, count, 0.002)
    ]
    for price in (None, math.nan, -math.inf, 0.0, 1e4):
        trades.append({**trades[len(trades) % 50], "price": price})
    trades.append({**trades[0], "traded_at": None})
    trades += [{**trades[0], "ticker": "FLAT", "price": 0.1}] * 60
    trades += [{**trades[0], "ticker": "VAST", "shares": 2**62}] * 2
    # This wall-clock time does not exist in the tests' session time zone.
    trades.append(
        {
            **trades[0],
            "ticker": "ONE",
            "traded_at": datetime.datetime(2025, 3, 9, 2, 31),
        }
    )
    trades = [{**trade, "trade_id": trade_id} for trade_id, trade in enumerate(trades)]
    return trades + trades[::11]


def _make_raw_files() -> list[dict]:
    def make_history(seed: int, count: int = 75) -> list[dict]:
        return make_bar_rows("", random_walk(count, seed))

    full_header = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Capital Gains"
    malformed_csv = as_raw_csv(make_history(1)) + "\n".join(
        [
            "",
            "Date,Open,High,Low,Close,Volume",
            "2025-10-30 00:00:00+09:00, 1.5 ,2e0,.5,1.,1200.0",
            "2020-01-02,N/A,nan,inf,1e999,1.5",
            "2020-01-03,1f,0x10,1_0,+-1,9223372036854775808",
            "2020-01-06,1,1,1,1,9223372036854775807",
            "2020-01-07,1,1,1,1,1.2e3",
            "2020-01-08,1,1,1,1",
            "2020-01-09,1,1,1,1,1,1",
            "2020-02-30,1,1,1,1,1",
            " ",
        ]
    )
    contents = {
        "LONG_raw.csv": as_raw_csv(make_history(2), full_header),
        "0007_raw.csv": "\ufeff" + as_raw_csv(make_history(3)).replace("\n", "\r\n"),
        "^IDX_raw.csv": as_raw_csv(
            make_history(4)[::-1], "Volume,Close,Currency,Low,High,Open,Date"
        ),
        "EUR=X_raw.csv": malformed_csv,
        "A B%20+[1]_raw.csv": as_raw_csv(make_history(5)),
        "X_raw.csv_raw.csv": as_raw_csv(make_history(6, 3)),
        "abc_raw.csv": as_raw_csv(make_history(7)),
        ".IX:1_raw.csv": as_raw_csv(make_history(13)),
        "NULL_raw.csv": None,
        "EMPTY_raw.csv": "",
        "BARE_raw.csv": "Date,Open,High,Low,Close,Volume",
        "LATE_raw.csv": "\n" + as_raw_csv(make_history(8)),
        "PAGE_raw.csv": "<html>\n<body>Too many requests, try later</body>\n</html>",
        "CASE_raw.csv": as_raw_csv(make_history(9), "date,open,high,low,close,volume"),
        "_raw.csv": as_raw_csv(make_history(10)),
        "STRAY_RAW.csv": as_raw_csv(make_history(11)),
        "STRAY_raw.csv.tmp": as_raw_csv(make_history(12)),
    }
    return [
        {"file_name": name, "modified_at": NOON, "content": text}
        for name, text in contents.items()
    ]


def _make_provider_replies() -> list[dict]:
    def make_deliveries(seed: int) -> list[dict]:
        return as_deliveries(make_bar_rows("", random_walk(70, seed)))

    malformed_bars = [
        None,
        {"bar_time": "NaT"},
        *make_deliveries(1)[::-1],
        {**make_deliveries(1)[-1], "high": math.inf},
    ]
    replies = [
        ("LONG", None, make_deliveries(2)),
        ("LONG", None, make_deliveries(3)),
        ("HOT", "timed out", make_deliveries(4)),
        ("HOT", None, []),
        ("HOT", None, malformed_bars),
        ("0007", "", make_deliveries(5)),
        ("0007", None, None),
        ("0007", None, [None, {"bar_time": "2025-13-01"}]),
        ("0007", None, make_deliveries(6)),
        ("PAGE", None, make_deliveries(7)),
        ("EMPTY", "busy", None),
        ("EMPTY", None, make_deliveries(8)),
        ("A/B", None, make_deliveries(9)),
        ("abc", None, make_deliveries(10)),
        ("UNWATCHED", None, make_deliveries(11)),
    ]
    return [
        {
            "reply_id": reply_id,
            "ticker": ticker,
            "replied_at": NOON,
            "error": error,
            "bars": bars,
        }
        for reply_id, (ticker, error, bars) in enumerate(replies)
    ]


def _make_watchlist() -> list[dict]:
    symbols = [
        "long",
        "\tHot\r\n",
        "hot",
        "\xa00007\u2003",
        "^idx",
        "eur=x ",
        "page",
        "empty",
    ]
    symbols += ["a/b", "abc", "null", "bare", "x" * 400, "é漢", None, "", " \xa0"]
    return [
        {"entry_id": entry_id, "symbol": symbol}
        for entry_id, symbol in enumerate(symbols)
    ]


def _make_run_requests() -> list[dict]:
    request_overrides = [
        {},
        {
            "event_tickers": [" long", None, "LONG", "", "é漢", "n49"],
            "event_period": "2y",
        },
        {"event_tickers": [], "env_tickers": "hot, ,gaps,\xa0old,", "env_period": "5y"},
        {"event_tickers": [None, " "], "env_tickers": "LONG"},
        {"event_tickers": ["A,B"], "event_period": "", "env_period": "6mo"},
        {"env_tickers": "", "env_period": ""},
        {"event_period": "1Y"},
        {"event_period": "1mo"},
        {"event_tickers": ["UNKNOWN"]},
        {"destination": None, "event_period": "soon"},
        {"destination": ""},
        {
            "destination": "..",
            "event_tickers": ["a/b", 'q"t', "one"],
            "event_period": "6mo",
        },
        {"destination": "..", "event_tickers": ["a/b", "long"], "event_period": "3mo"},
        {
            "destination": "../else/where",
            "event_tickers": ["long"],
            "event_period": "2y",
        },
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "destination": "desk",
            **overrides,
        }
        for request_id, overrides in enumerate(request_overrides)
    ]
    return requests + requests[:3]


def write_edge_case_tables(output_dir: Path) -> None:
    tables = {
        "daily_bars": _make_daily_bars(),
        "trades": _make_trades(),
        "raw_files": _make_raw_files(),
        "provider_replies": _make_provider_replies(),
        "watchlist": _make_watchlist(),
        "run_requests": _make_run_requests(),
        "default_tickers": [{"ticker": ticker} for ticker in ("LONG", "FLAT", "ONE")],
    }
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
