"""Landed tables as the ingest jobs receive them.

Each table is read with its explicit schema (never inferred): request columns
set by the fetcher plus the exchange's record, numbers as text, record times as
epoch milliseconds and landing times as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDED_SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(("id_user", L), ("nickname", S), ("registered_at", TS),
                        ("account_type", S), ("country", S)),
    "signups": _schema(("request_id", L), ("nickname", S), ("submitted_at", TS), ("source", S)),
    "coin_feed": _schema(("fetched_at", TS), ("coin", S), ("payload", S)),
    "symbol_feed": _schema(("fetched_at", TS), ("body", S)),
    "kline_feed": _schema(("symbol", S), ("interval", S), ("fetched_at", TS),
                          ("k", T.ArrayType(S))),
    "order_feed": _schema(("id_user", L), ("symbol", S), ("fetched_at", TS), ("orderId", L),
                          ("clientOrderId", S), ("price", S), ("origQty", S), ("executedQty", S),
                          ("cummulativeQuoteQty", S), ("status", S), ("timeInForce", S),
                          ("type", S), ("side", S), ("stopPrice", S), ("icebergQty", S),
                          ("time", L), ("updateTime", L), ("isWorking", B),
                          ("origQuoteOrderQty", S)),
    "trade_feed": _schema(("id", L), ("id_user", L), ("symbol", S), ("fetched_at", TS),
                          ("orderId", L), ("price", S), ("qty", S), ("quoteQty", S),
                          ("commission", S), ("commissionAsset", S), ("time", L),
                          ("isBuyer", B), ("isMaker", B), ("isBestMatch", B)),
    "dividend_pages": _schema(("id_user", L), ("asset", S), ("fetched_at", TS), ("body", S)),
    "fiat_pages": _schema(("id_user", L), ("kind", S), ("transaction_type", I),
                          ("begin_time", L), ("end_time", L), ("fetched_at", TS), ("body", S)),
    "transfer_pages": _schema(("id_user", L), ("direction", S), ("start_time", L),
                              ("end_time", L), ("fetched_at", TS), ("body", S)),
    "balance_snapshots": _schema(("id_user", L), ("fetched_at", TS), ("body", S)),
    "fetch_log": _schema(("request_id", L), ("id_user", L), ("endpoint", S), ("symbol", S),
                         ("window_start", L), ("fetched_at", TS), ("http_status", I),
                         ("error", S)),
}

# Tables that carry one row per user request and therefore an id_user column.
USER_TABLES = ("accounts", "order_feed", "trade_feed", "dividend_pages", "fiat_pages",
               "transfer_pages", "balance_snapshots", "fetch_log")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its explicit schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern of a landed table for a file stream.

    A file stream watches a folder or a pattern; the pattern matches the table
    whether it landed as one file or as a folder of part files.
    """
    return f"{table_path(base_dir, name)}*"


def read_landed_stream(spark: SparkSession, path: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of landed files (explicit schema, no inference)."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
