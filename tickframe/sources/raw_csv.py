"""Parse, audit and render per-ticker raw CSV files named ``<TICKER>_raw.csv``.

Headers vary between files and Spark's CSV reader cannot align columns by name, so the files are
loaded as rows of ``file_name`` and ``content`` and parsed with built-in string functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    sort_array,
)

from tickframe.functions.dates import trading_date
from tickframe.functions.numbers import parse_decimal, parse_whole
from tickframe.operators.bars import deduplicate_daily_bars
from tickframe.schema import BAR_VALUES_SCHEMA, LONG, OHLCV
from tickframe.sources.files import read_files

RAW_SUFFIX = "_raw.csv"

# Maps each column name to its raw CSV header. The last three are optional.
CSV_HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "capital_gains": "Capital Gains",
}
REQUIRED_COLUMNS = ("date", *OHLCV)


def _ticker_from_file_name() -> Column:
    stem = f"left(file_name, length(file_name) - {len(RAW_SUFFIX)})"
    return expr(f"if(endswith(file_name, '{RAW_SUFFIX}'), nullif({stem}, ''), NULL)")


def extract_file_tickers(files_df: DataFrame) -> DataFrame:
    """Extract the ``ticker`` from each file name that matches ``<TICKER>_raw.csv``."""
    return files_df.select(_ticker_from_file_name().alias("ticker")).dropna()


def _opened(files_df: DataFrame) -> DataFrame:
    """Parse headers into a column count (``width``), column indexes and file error (``fault``)."""
    header_line = r"regexp_extract(content, r'^\x{FEFF}?([^\n]*?)(?:\r?\n|\z)', 1)"
    has_required_columns = " AND ".join(
        f"array_contains(header, '{CSV_HEADERS[name]}')" for name in REQUIRED_COLUMNS
    )
    file_error_sql = f"""
        CASE WHEN ticker IS NULL THEN 'ignored'
             WHEN coalesce(content, '') = '' THEN 'empty'
             WHEN NOT ({has_required_columns}) THEN 'bad_header'
        END"""
    return files_df.selectExpr("*", f"split({header_line}, ',') AS header").selectExpr(
        "file_name",
        "ticker",
        "content",
        f"{file_error_sql} AS fault",
        "size(header) AS width",
        *(
            f"int(array_position(header, '{header}')) - 1 AS {name}"
            for name, header in CSV_HEADERS.items()
        ),
    )


def _parse_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into lines with string fields and a validation status (``verdict``).

    The status is null for non-data lines. An unparseable file yields one row with no line data.
    """
    # Splitting inside the generator keeps Spark from re-evaluating it for every field filter.
    split_lines = r"transform(split(content, r'\r?\n'), line -> split(line, ','))"
    exploded_df = _opened(files_df).selectExpr(
        "*",
        f"posexplode_outer(if(fault IS NULL, {split_lines}, NULL)) AS (index, fields)",
    )
    aligned_df = exploded_df.selectExpr(
        "file_name",
        "ticker",
        "fault",
        "index + 1 AS line_number",
        "fields",
        "width",
        *(f"get(fields, {name}) AS {name}" for name in CSV_HEADERS),
    )
    line_status_sql = """
        CASE WHEN fields IS NULL OR fields = array('') OR line_number = 1 THEN NULL
             WHEN size(fields) <> width THEN 'wrong_field_count'
             WHEN date IS NULL THEN 'no_date'
             ELSE 'accepted'
        END"""
    return aligned_df.withColumn("date", trading_date("date")).withColumn(
        "verdict", expr(line_status_sql)
    )


def parse_raw_files(
    files_df: DataFrame, tickers_df: DataFrame | None = None
) -> DataFrame:
    """Parse raw files into bars and deduplicate by ticker and date, keeping the last line.

    Unrecognized or malformed files and lines are skipped, and unparseable numbers become null.
    If ``tickers_df`` is given, only those tickers' files are parsed.
    """
    ticker_files_df = files_df.withColumn("ticker", _ticker_from_file_name()).filter(
        "ticker IS NOT NULL"
    )
    if tickers_df is not None:
        ticker_files_df = ticker_files_df.join(tickers_df, "ticker", "left_semi")
    # Shuffling whole files parallelizes parsing and leaves the bars partitioned by ticker.
    accepted_df = _parse_lines(ticker_files_df.repartition("ticker")).filter(
        "verdict = 'accepted'"
    )
    numeric_columns = [
        (parse_whole if field.dataType == LONG else parse_decimal)(field.name).alias(
            field.name
        )
        for field in BAR_VALUES_SCHEMA
    ]
    return deduplicate_daily_bars(
        accepted_df.select("ticker", "date", "line_number", *numeric_columns),
        "line_number",
    )


def scan_raw_csv(
    spark: SparkSession, raw_dir: str, tickers_df: DataFrame | None = None
) -> DataFrame:
    """Read bars from a directory of raw CSV files, optionally filtered to the given tickers."""
    file_names_df = (
        None if tickers_df is None else tickers_df.select(_file_name_from_ticker())
    )
    return parse_raw_files(read_files(spark, raw_dir, file_names_df))


def audit_raw_files(files_df: DataFrame) -> DataFrame:
    """Report each file's load status and its counts of loaded, superseded and rejected lines."""
    lines_df = _parse_lines(
        files_df.withColumn("ticker", _ticker_from_file_name()).repartition("file_name")
    )
    accepted_date = "if(verdict = 'accepted', date, NULL)"
    file_stats_df = lines_df.groupBy("file_name", "ticker", "fault").agg(
        count("verdict").alias("data_lines"),
        expr(f"count({accepted_date}) AS accepted"),
        expr(f"count(DISTINCT {accepted_date}) AS row_count"),
        expr(f"min({accepted_date}) AS start_date"),
        expr(f"max({accepted_date}) AS end_date"),
    )
    return file_stats_df.selectExpr(
        "file_name",
        "ticker",
        "coalesce(fault, if(row_count = 0, 'no_rows', 'ok')) AS status",
        "data_lines",
        "data_lines - accepted AS rejected_lines",
        "accepted - row_count AS superseded_lines",
        "row_count",
        "start_date",
        "end_date",
    )


def get_rejected_lines(files_df: DataFrame) -> DataFrame:
    """Return rejected data lines with their file name, 1-based line number and reason."""
    lines_df = _parse_lines(files_df.withColumn("ticker", _ticker_from_file_name()))
    rejected_df = lines_df.filter("verdict <> 'accepted'")
    return rejected_df.selectExpr(
        "file_name",
        "line_number",
        "verdict AS reason",
        "array_join(fields, ',') AS line",
    )


def _file_name_from_ticker() -> Column:
    return concat("ticker", lit(RAW_SUFFIX)).alias("file_name")


def render_raw_files(bars_df: DataFrame) -> DataFrame:
    """Serialize each ticker's bars to CSV in date order, as ``file_name`` and ``content``."""
    fields = [expr(f"coalesce(string({name}), '')") for name in CSV_HEADERS]
    lines = sort_array(collect_list(concat_ws(",", *fields)))
    content = concat_ws("\n", lit(",".join(CSV_HEADERS.values())), lines, lit(""))
    return (
        bars_df.groupBy("ticker")
        .agg(content.alias("content"))
        .select(_file_name_from_ticker(), "content")
    )
