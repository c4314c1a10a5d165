"""History pages: dividends, fiat transfers / trades and crypto transfers.

Each landed page holds a JSON body; records are unpacked with ``explode`` over
an explicitly typed array, so an empty, missing or null envelope simply yields
no rows.  Records are typed, validated and reduced to one row per natural key.
Record texts are parsed inside a generator (``inline``), because Spark moves a later
filter below a plain projection and would then parse the text once per tested field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.json import (has_key, is_json_array, is_json_object, parse_array,
                                   parse_array_of_text, parse_object)
from kontor.functions.numbers import all_plain_decimal, all_present, parse_decimal, parse_double
from kontor.functions.text import flag
from kontor.functions.times import ms_to_ts, parse_text_time
from kontor.sources import payloads as P

DIVIDEND_KEY = ["id_user", "id"]
FIAT_TRANSFER_KEY = ["id_user", "orderno", "deposit_withdraw"]
FIAT_TRADE_KEY = ["id_user", "orderno", "buy_sell"]
DEPOSIT_KEY = ["id_user", "txid", "coin"]
WITHDRAWAL_KEY = ["id_user", "id_bin"]


def _fields(raw: str, schema):
    """The fields of one record text as columns, parsed once."""
    return F.inline(F.array(F.from_json(raw, schema)))


# ----------------------------------------------------------------- dividends
def parsed_dividend_pages(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page", parse_object("body", P.DIVIDEND_PAGE))


def dividend_records(pages: DataFrame) -> DataFrame:
    """Every record of every valid page (repeats kept), untyped amounts."""
    raw = parsed_dividend_pages(pages).select(
        "id_user", F.col("asset").alias("requested_asset"), "fetched_at",
        F.explode("page.rows").alias("raw"))
    return raw.select("id_user", "requested_asset", "fetched_at", "raw",
                      _fields("raw", P.DIVIDEND))


def dividend_is_valid():
    return all_present(["id", "tranId", "asset", "divTime"]) & all_plain_decimal(["amount"])


def invalid_dividend_records(pages: DataFrame) -> DataFrame:
    """Records that fail validation, as landed text."""
    return dividend_records(pages).filter(~dividend_is_valid()).select("id_user", "fetched_at", "raw")


def dividends(pages: DataFrame) -> DataFrame:
    """One typed row per (id_user, id) over valid dividend records."""
    return typed_dividends(dividend_records(pages))


def typed_dividends(rec: DataFrame) -> DataFrame:
    return (rec.filter(dividend_is_valid())
            .select("id_user",
                    F.col("id"),
                    F.col("tranId").alias("tran_id"),
                    "asset",
                    parse_double("amount").alias("amount"),
                    ms_to_ts("divTime").alias("div_time"),
                    F.col("enInfo").alias("en_info"),
                    parse_decimal("amount").alias("amount_dec"),
                    "fetched_at")
            .dropDuplicates(DIVIDEND_KEY))


DIVIDEND_COLUMNS = ["id_user", "id", "tran_id", "asset", "amount", "div_time", "en_info"]


# ---------------------------------------------------------------------- fiat
def fiat_records(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Records of valid fiat pages of one kind ('transfer' / 'trade'), repeats kept."""
    if kind is not None:
        pages = pages.filter(F.col("kind") == kind)
    parsed = pages.withColumn("page", parse_object("body", P.FIAT_PAGE))
    return (parsed.select("id_user", "kind", "transaction_type", "fetched_at",
                          F.explode("page.data").alias("raw"))
            .select("id_user", "kind", "transaction_type", "fetched_at", "raw",
                    _fields("raw", P.FIAT_RECORD)))


FIAT_NUMBERS = {"transfer": ["indicatedAmount", "amount", "totalFee"],
                "trade": ["sourceAmount", "obtainAmount", "totalFee", "price"]}


def fiat_is_valid(kind: str):
    return (all_present(["orderNo", "createTime", "updateTime"])
            & all_plain_decimal(FIAT_NUMBERS[kind]))


def invalid_fiat_records(pages: DataFrame, kind: str) -> DataFrame:
    """Records of one kind that fail validation, as landed text."""
    return (fiat_records(pages, kind).filter(~fiat_is_valid(kind))
            .select("id_user", "fetched_at", "raw"))


def fiat_transfers(pages: DataFrame) -> DataFrame:
    return typed_fiat_transfers(fiat_records(pages, "transfer"))


def typed_fiat_transfers(rec: DataFrame) -> DataFrame:
    return (rec.filter(fiat_is_valid("transfer"))
            .select("id_user",
                    F.col("orderNo").alias("orderno"),
                    F.col("fiatCurrency").alias("fiatcurrency"),
                    parse_double("indicatedAmount").alias("indicatedamount"),
                    parse_double("amount").alias("amount"),
                    parse_double("totalFee").alias("totalfee"),
                    "method", "status",
                    ms_to_ts("createTime").alias("createtime"),
                    ms_to_ts("updateTime").alias("updatetime"),
                    flag("transaction_type", "D", "W").alias("deposit_withdraw"))
            .dropDuplicates(FIAT_TRANSFER_KEY))


FIAT_TRANSFER_COLUMNS = ["id_user", "orderno", "fiatcurrency", "indicatedamount", "amount",
                         "totalfee", "method", "status", "createtime", "updatetime",
                         "deposit_withdraw"]


def fiat_trades(pages: DataFrame) -> DataFrame:
    return typed_fiat_trades(fiat_records(pages, "trade"))


def typed_fiat_trades(rec: DataFrame) -> DataFrame:
    return (rec.filter(fiat_is_valid("trade"))
            .select("id_user",
                    F.col("orderNo").alias("orderno"),
                    parse_double("sourceAmount").alias("sourceamount"),
                    F.col("fiatCurrency").alias("fiatcurrency"),
                    parse_double("obtainAmount").alias("obtainamount"),
                    F.col("cryptoCurrency").alias("cryptocurrency"),
                    parse_double("totalFee").alias("totalfee"),
                    parse_double("price").alias("price"),
                    "status",
                    ms_to_ts("createTime").alias("createtime"),
                    ms_to_ts("updateTime").alias("updatetime"),
                    flag("transaction_type", "B", "S").alias("buy_sell"))
            .dropDuplicates(FIAT_TRADE_KEY))


FIAT_TRADE_COLUMNS = ["id_user", "orderno", "sourceamount", "fiatcurrency", "obtainamount",
                      "cryptocurrency", "totalfee", "price", "status", "createtime",
                      "updatetime", "buy_sell"]


# ------------------------------------------------------------ crypto transfers
def deposit_records(pages: DataFrame) -> DataFrame:
    """Deposit records of valid deposit pages, repeats kept."""
    dep = pages.filter(F.col("direction") == "deposit")
    return (dep.select("id_user", "fetched_at",
                       F.explode(parse_array("body", P.DEPOSIT)).alias("r"))
            .select("id_user", "fetched_at", "r.*"))


def deposit_is_valid():
    return all_present(["coin", "txId", "insertTime"]) & all_plain_decimal(["amount"])


def deposits(pages: DataFrame) -> DataFrame:
    return (deposit_records(pages).filter(deposit_is_valid())
            .select("id_user",
                    parse_double("amount").alias("amount"),
                    "coin", "network", "status", "address",
                    F.col("addressTag").alias("addresstag"),
                    F.col("txId").alias("txid"),
                    ms_to_ts("insertTime").alias("inserttime"),
                    F.col("transferType").alias("transfertype"),
                    F.col("confirmTimes").alias("confirmtimes"),
                    F.col("unlockConfirm").alias("unlockconfirm"),
                    F.col("walletType").alias("wallettype"),
                    "fetched_at")
            .dropDuplicates(DEPOSIT_KEY))


DEPOSIT_COLUMNS = ["id_user", "amount", "coin", "network", "status", "address", "addresstag",
                   "txid", "inserttime", "transfertype", "confirmtimes", "unlockconfirm",
                   "wallettype"]


def withdrawal_records(pages: DataFrame) -> DataFrame:
    """Withdrawal records of valid withdrawal pages with the raw record text.

    ``has_confirm_no`` tests the presence of the key, so an explicit null is
    told apart from a missing key.
    """
    wd = pages.filter(F.col("direction") == "withdraw")
    raw = wd.select("id_user", "fetched_at",
                    F.explode(parse_array_of_text("body")).alias("raw"))
    return raw.select("id_user", "fetched_at", "raw",
                      has_key("raw", "confirmNo").alias("has_confirm_no"),
                      _fields("raw", P.WITHDRAWAL))


def withdrawal_is_valid():
    return (all_present(["id", "coin", "applyTime"])
            & all_plain_decimal(["amount", "transactionFee"])
            & parse_text_time("applyTime").isNotNull())


def invalid_withdrawal_records(pages: DataFrame) -> DataFrame:
    """Kept records (carrying confirmNo) that fail validation, as landed text."""
    rec = withdrawal_records(pages)
    return (rec.filter(F.col("has_confirm_no") & ~withdrawal_is_valid())
            .select("id_user", "fetched_at", "raw"))


def withdrawals(pages: DataFrame, require_confirm_key: bool = True) -> DataFrame:
    return typed_withdrawals(withdrawal_records(pages), require_confirm_key)


def typed_withdrawals(rec: DataFrame, require_confirm_key: bool = True) -> DataFrame:
    applied = parse_text_time("applyTime")
    valid = withdrawal_is_valid()
    if require_confirm_key:
        valid = valid & F.col("has_confirm_no")
    return (rec.filter(valid)
            .select("id_user",
                    F.col("id").alias("id_bin"),
                    parse_double("amount").alias("amount"),
                    parse_double("transactionFee").alias("transactionfee"),
                    "coin", "status", "address",
                    F.col("txId").alias("txid"),
                    applied.alias("applytime"),
                    "network",
                    F.col("transferType").alias("transfertype"),
                    "info",
                    F.col("confirmNo").alias("confirmno"),
                    F.col("walletType").alias("wallettype"),
                    "fetched_at")
            .dropDuplicates(WITHDRAWAL_KEY))


WITHDRAWAL_COLUMNS = ["id_user", "id_bin", "amount", "transactionfee", "coin", "status",
                      "address", "txid", "applytime", "network", "transfertype", "info",
                      "confirmno", "wallettype"]


def invalid_pages(pages: DataFrame, name: str) -> DataFrame:
    """Pages whose body is not valid JSON (arrays for transfers, objects otherwise)."""
    if name == "transfer_pages":
        return pages.filter(~is_json_array("body"))
    return pages.filter(~is_json_object("body"))
