"""kontor: a Spark ledger for exchange-account data.

The library turns landed exchange records (orders, fills, dividend and
transfer pages, coin / pair / candle catalogues, account snapshots and the
fetcher's request log) into typed tables, loads them incrementally for all
users in one plan, keeps catalogues in sync by set difference, plans fetches
and backfills, triages failed requests and answers holdings, price and
trading questions.  Every job is a DataFrame plan; nothing loops over users
on the driver.
"""

__version__ = "0.1.0"
