"""Schemas for the datasets that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``schemas``, followed by the keyword ``fields``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


OHLCV = ("open", "high", "low", "close", "volume")

FEATURES = (
    "ret_1d",
    "ret_5d",
    "ret_20d",
    "vol_10d",
    "vol_30d",
    "vol_zscore",
    "rsi",
    "bb_width",
    "macd_diff",
    "price_vs_sma50",
    "momentum",
)

# Input features for the anomaly detector.
DETECTOR_FEATURES = (
    "ret_1d",
    "ret_5d",
    "vol_10d",
    "vol_zscore",
    "rsi",
    "bb_width",
    "macd_diff",
)

BAR_VALUES_SCHEMA = build_struct(
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
    capital_gains=DOUBLE,
)

# Input schemas.
DELIVERY_SCHEMA = build_struct(
    build_struct(bar_id=LONG, ticker=STRING, bar_time=STRING),
    BAR_VALUES_SCHEMA,
    loaded_at=TIMESTAMP_NTZ,
)
TRADE_SCHEMA = build_struct(
    trade_id=LONG, ticker=STRING, traded_at=TIMESTAMP_NTZ, price=DOUBLE, shares=LONG
)
RAW_FILE_SCHEMA = build_struct(
    file_name=STRING, modified_at=TIMESTAMP_NTZ, content=STRING
)
RESPONSE_BAR_SCHEMA = build_struct(build_struct(bar_time=STRING), BAR_VALUES_SCHEMA)
PROVIDER_RESPONSE_SCHEMA = build_struct(
    reply_id=LONG,
    ticker=STRING,
    replied_at=TIMESTAMP_NTZ,
    error=STRING,
    bars=ArrayType(RESPONSE_BAR_SCHEMA),
)
WATCHLIST_ENTRY_SCHEMA = build_struct(entry_id=LONG, symbol=STRING)
RUN_REQUEST_SCHEMA = build_struct(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    event_tickers=ArrayType(STRING),
    event_period=STRING,
    env_tickers=STRING,
    env_period=STRING,
    destination=STRING,
)
TICKER_SCHEMA = build_struct(ticker=STRING)

# Output schemas.
BAR_SCHEMA = build_struct(build_struct(ticker=STRING, date=DATE), BAR_VALUES_SCHEMA)
PROCESSED_SCHEMA = build_struct(
    BAR_SCHEMA,
    **dict.fromkeys(FEATURES, DOUBLE),
    anomaly_score=DOUBLE,
    is_anomaly=BOOLEAN,
    anomaly_type=STRING,
)
TREND_SCHEMA = build_struct(
    annual_slope_pct=DOUBLE,
    r2=DOUBLE,
    regime=STRING,
    support=DOUBLE,
    resistance=DOUBLE,
    current_price=DOUBLE,
    rsi=DOUBLE,
    macd_diff=DOUBLE,
    momentum_score=DOUBLE,
    signal=STRING,
    bullish_factors=LONG,
)
COVERAGE_SCHEMA = build_struct(row_count=LONG, start_date=DATE, end_date=DATE)
SUMMARY_BODY_SCHEMA = build_struct(
    trend=TREND_SCHEMA,
    anomalies=build_struct(
        total=LONG,
        pct_of_days=DOUBLE,
        by_type=MapType(STRING, LONG),
        recent_anomaly_dates=ArrayType(DATE),
    ),
    rows=LONG,
    date_range=build_struct(start=DATE, end=DATE),
)
SUMMARY_SCHEMA = build_struct(TICKER_SCHEMA, SUMMARY_BODY_SCHEMA)
CHART_POINT_SCHEMA = build_struct(
    date=DATE,
    close=DOUBLE,
    ret1d=DOUBLE,
    rsi=DOUBLE,
    vol10d=DOUBLE,
    anomaly=BOOLEAN,
    type=STRING,
)
CHART_SCHEMA = build_struct(TICKER_SCHEMA, points=ArrayType(CHART_POINT_SCHEMA))
DASHBOARD_SCHEMA = build_struct(
    SUMMARY_SCHEMA,
    points=ArrayType(CHART_POINT_SCHEMA),
    recent_events=ArrayType(build_struct(date=DATE, type=STRING)),
)
