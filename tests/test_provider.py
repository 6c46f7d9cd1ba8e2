import sys
import uuid
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tests.support import index_by_ticker, select_columns, collect_series
from tickframe.operators.bars import get_distinct_tickers
from tickframe.sources import yahoo
from tickframe.sources.provider import (
    LiveProvider,
    fetch_histories,
    build_fetch_report,
    extract_fetched_bars,
)


def make_flaky_download(call_log_dir: Path):
    """Return a fake download function that varies its response by ticker and records every call."""

    def download(ticker: str, period: str, interval: str) -> pd.DataFrame:
        (call_log_dir / f"{ticker}-{uuid.uuid4()}").write_text(f"{period} {interval}")
        attempt = len(list(call_log_dir.glob(f"{ticker}-*")))
        dates = pd.date_range("2025-03-03", periods=2, tz="Asia/Tokyo", name="Date")
        values = {
            "Close": [1.0, float("nan")],
            "Volume": [5.0, None],
            "Stock Splits": 0,
        }
        history = pd.DataFrame(values, dates)
        if ticker == "DOWN" or (ticker, attempt) == ("FLAKY", 1):
            raise ConnectionError("no route")
        if (ticker, attempt) == ("FLAKY", 2):
            return pd.DataFrame()
        if ticker == "STACKED":
            return pd.concat({ticker: history}, axis="columns").swaplevel(
                axis="columns"
            )
        return history.reset_index() if ticker == "FLAKY" else history

    return download


def test_retries_only_failed_tickers_with_backoff(spark, tmp_path):
    delays = []
    provider = LiveProvider(
        make_flaky_download(tmp_path), connections=2, pause=delays.append
    )
    histories = fetch_histories(
        get_distinct_tickers(spark, "good,flaky,down,stacked"), provider, "2y"
    )

    report = index_by_ticker(build_fetch_report(histories))
    assert {
        ticker: (row["status"], row["attempts"]) for ticker, row in report.items()
    } == {
        "GOOD": ("ok", 1),
        "STACKED": ("ok", 1),
        "FLAKY": ("ok", 3),
        "DOWN": ("failed", 3),
    }
    assert index_by_ticker(histories)["DOWN"]["error"] == "ConnectionError: no route"
    assert delays == [1, 2]

    fetched = collect_series(extract_fetched_bars(histories))
    assert fetched.keys() == {"GOOD", "STACKED", "FLAKY"}
    for bars in fetched.values():
        assert str(bars[0]["date"]) == "2025-03-03"
        assert select_columns(bars, "open", "close", "volume", "stock_splits") == [
            {"open": None, "close": 1.0, "volume": 5, "stock_splits": 0.0},
            {"open": None, "close": None, "volume": None, "stock_splits": 0.0},
        ]
    assert [call.read_text() for call in tmp_path.iterdir()] == ["2y 1d"] * 8


@pytest.mark.parametrize("argument", ["period", "interval"])
def test_invalid_argument_is_rejected_before_any_download(spark, tmp_path, argument):
    provider = LiveProvider(make_flaky_download(tmp_path))
    with pytest.raises(ValueError, match=f"Unknown {argument}"):
        fetch_histories(get_distinct_tickers(spark, "a"), provider, **{argument: "5m"})
    assert not list(tmp_path.iterdir())


def test_yahoo_adapter_requests_adjusted_prices(monkeypatch):
    fake_yfinance = SimpleNamespace(Ticker=lambda ticker: SimpleNamespace(history=dict))
    monkeypatch.setitem(sys.modules, "yfinance", fake_yfinance)
    request_kwargs = yahoo.download("A", "1y", "1d")
    assert request_kwargs == {"period": "1y", "interval": "1d", "auto_adjust": True}
    monkeypatch.setitem(sys.modules, "yfinance", None)
    with pytest.raises(RuntimeError, match="Install yfinance"):
        yahoo.download("A", "1y", "1d")
