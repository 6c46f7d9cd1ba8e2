"""A download function for ``LiveProvider`` that uses the optional ``yfinance`` package."""

import pandas as pd


def download(ticker: str, period: str, interval: str) -> pd.DataFrame:
    """Download a ticker's price history, adjusted for dividends and splits."""
    try:
        import yfinance
    except ImportError as error:
        raise RuntimeError(
            "Install yfinance on the executors to use this provider"
        ) from error
    return yfinance.Ticker(ticker).history(
        period=period, interval=interval, auto_adjust=True
    )
