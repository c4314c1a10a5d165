"""Explicit schemas of the JSON the exchange returns.

Identifiers that the exchange writes as JSON integers are read as text: Spark
keeps the integer's digits exactly, so ids never pass through a float.  Envelope
fields that no job uses are typed as text too, so an unexpected type there
never turns a valid body into a rejected one.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIVIDEND = _struct(("id", S), ("tranId", S), ("asset", S), ("amount", S), ("divTime", L),
                   ("enInfo", S))
# Pages keep their records as text; each record is then parsed by itself.
DIVIDEND_PAGE = _struct(("rows", T.ArrayType(S)), ("total", S))

FIAT_TRANSFER = _struct(("orderNo", S), ("fiatCurrency", S), ("indicatedAmount", S),
                        ("amount", S), ("totalFee", S), ("method", S), ("status", S),
                        ("createTime", L), ("updateTime", L))
FIAT_TRADE = _struct(("orderNo", S), ("sourceAmount", S), ("fiatCurrency", S),
                     ("obtainAmount", S), ("cryptoCurrency", S), ("totalFee", S),
                     ("price", S), ("status", S), ("createTime", L), ("updateTime", L))
# One record type for both kinds: the union of their fields.
FIAT_RECORD = _struct(*[(f.name, f.dataType) for f in FIAT_TRANSFER.fields],
                      *[(f.name, f.dataType) for f in FIAT_TRADE.fields
                        if f.name not in FIAT_TRANSFER.fieldNames()])
FIAT_PAGE = _struct(("code", S), ("message", S), ("data", T.ArrayType(S)),
                    ("total", S), ("success", S))

DEPOSIT = _struct(("amount", S), ("coin", S), ("network", S), ("status", I), ("address", S),
                  ("addressTag", S), ("txId", S), ("insertTime", L), ("transferType", I),
                  ("confirmTimes", S), ("unlockConfirm", I), ("walletType", I))
WITHDRAWAL = _struct(("id", S), ("amount", S), ("transactionFee", S), ("coin", S),
                     ("status", L), ("address", S), ("txId", S), ("applyTime", S),
                     ("network", S), ("transferType", L), ("info", S), ("confirmNo", L),
                     ("walletType", L))

BALANCE = _struct(("asset", S), ("free", S), ("locked", S))
SNAPSHOT = _struct(("type", S), ("updateTime", L),
                   ("data", _struct(("totalAssetOfBtc", S), ("balances", T.ArrayType(BALANCE)))))
SNAPSHOT_PAGE = _struct(("code", S), ("msg", S), ("snapshotVos", T.ArrayType(SNAPSHOT)))

NETWORK = _struct(("network", S), ("coin", S), ("withdrawIntegerMultiple", S), ("isDefault", B),
                  ("depositEnable", B), ("withdrawEnable", B), ("depositDesc", S),
                  ("withdrawDesc", S), ("name", S), ("resetAddressStatus", B),
                  ("addressRegex", S), ("memoRegex", S), ("withdrawFee", S),
                  ("withdrawMin", S), ("withdrawMax", S), ("minConfirm", I),
                  ("unLockConfirm", I), ("sameAddress", B))
COIN = _struct(("coin", S), ("name", S), ("depositAllEnable", B), ("withdrawAllEnable", B),
               ("trading", B), ("free", S), ("networkList", T.ArrayType(NETWORK)))

SYMBOL = _struct(("symbol", S), ("status", S), ("baseAsset", S), ("baseAssetPrecision", S),
                 ("quoteAsset", S), ("quotePrecision", S), ("orderTypes", T.ArrayType(S)),
                 ("isSpotTradingAllowed", B))
SYMBOLS_PAGE = _struct(("timezone", S), ("serverTime", S), ("symbols", T.ArrayType(SYMBOL)))

# Positions inside a kline array (all text).
KLINE_POSITIONS = {
    "open_time": 0, "open": 1, "high": 2, "low": 3, "close": 4, "volume": 5,
    "close_time": 6, "quote_volume": 7, "num_trade": 8, "taker_buy_base": 9,
    "taker_buy_quote": 10,
}
