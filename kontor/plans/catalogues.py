"""Coin, network and pair catalogues: parsing the newest fetch, history across
fetches, and syncing the stored catalogue by set difference."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.json import object_is_valid, parse_object
from kontor.operators.catalogues import (NETWORK_COLUMNS, coin_rows, earliest_time, latest_time,
                                         network_rows, parsed_coins, previous_time, rows_at,
                                         symbol_fetches, symbols_of)
from kontor.operators.setdiff import key_actions
from kontor.sources import payloads as P
from kontor.sources import read_landed
from kontor.storage.control import stamp
from kontor.storage.schemas import TARGET_SCHEMAS
from kontor.storage.tables import TableStore

COIN_COLUMNS = ["coin", "name", "withdraw_all_enable", "trading", "withdraw_enable"]


def _store(spark, store, purpose):
    return store or TableStore.for_run(spark, purpose)


def coin_rows_newest(spark: SparkSession, base_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """Typed coin rows of the newest coin fetch; unparsable payloads are quarantined."""
    coins = read_landed(spark, base_dir, "coin_feed")
    parsed = parsed_coins(rows_at(coins, latest_time(coins)))
    store = _store(spark, store, "coin-rows")
    store.publish("quarantine_coin_feed",
                  parsed.filter(~F.col("payload_valid")).select("fetched_at", "coin", "payload"))
    return coin_rows(parsed)


def network_rows_newest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per network of the newest coin fetch, blank texts marked 'NULL'."""
    coins = read_landed(spark, base_dir, "coin_feed")
    return network_rows(parsed_coins(rows_at(coins, latest_time(coins)))).select(
        *NETWORK_COLUMNS)


def symbol_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per symbol of the newest valid pair-catalogue fetch."""
    f = symbol_fetches(read_landed(spark, base_dir, "symbol_feed"))
    return symbols_of(rows_at(f, latest_time(f))).select(
        "symbol", "base_asset", "quote_asset", "status")


def network_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a coin's network kept one deposit and withdrawal status.

    A period ends with the fetch in which the status differs, or in which the coin or its network
    is missing. A coin's unreadable payload changes nothing: its networks keep their last status.
    """
    coins = (read_landed(spark, base_dir, "coin_feed").select("fetched_at", "coin", "payload")
             .dropDuplicates(["fetched_at", "coin"]))
    # One row per fetch: a tiny frame, numbered without partitions on purpose.
    fetches = coins.select("fetched_at").distinct().select(
        "fetched_at", F.row_number().over(Window.orderBy("fetched_at")).alias("no"))
    per_coin = Window.partitionBy("coin").orderBy("no")
    seen = (coins.join(fetches, "fetched_at")
            .select("coin", "no", parse_object("payload", P.COIN).alias("p"))
            # Successive fetches with the coin share a value of ``stay``.
            .withColumn("stay", F.col("no") - F.row_number().over(per_coin))
            .withColumn("readable", F.sum(object_is_valid("p").cast("int")).over(
                Window.partitionBy("coin", "stay").orderBy("no"))))
    # A readable payload holds until the coin's next one.
    held = seen.groupBy("coin", "stay", "readable").agg(
        F.min("no").alias("first"), F.max("no").alias("last"),
        F.min_by("p.networkList", "no").alias("networks"))
    listed = (held.select("coin", "first", "last", F.posexplode("networks").alias("pos", "n"))
              .filter(F.col("n").isNotNull())
              .groupBy("coin", F.col("n.network").alias("network"), "first", "last")
              .agg(F.min_by(F.struct("n.depositEnable", "n.withdrawEnable"), "pos").alias("status")))
    w = Window.partitionBy("coin", "network").orderBy("first")
    same = ((F.lag("last").over(w) + 1 == F.col("first"))
            & F.lag("status").over(w).eqNullSafe(F.col("status")))
    periods = (listed.withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
               .withColumn("period", F.sum("starts").over(w))
               .groupBy("coin", "network", "period")
               .agg(F.first("status").alias("s"), F.min("first").alias("no"),
                    (F.max("last") + 1).alias("after")))
    return (periods.join(fetches.withColumnRenamed("fetched_at", "valid_from"), "no")
            .join(fetches.select(F.col("no").alias("after"), F.col("fetched_at").alias("valid_to")),
                  "after", "left")
            .select("coin", "network", F.col("s.depositEnable").alias("deposit_enable"),
                    F.col("s.withdrawEnable").alias("withdraw_enable"), "valid_from", "valid_to"))


def catalogue_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coins listed or delisted between each pair of consecutive coin fetches."""
    coins = read_landed(spark, base_dir, "coin_feed").select("fetched_at", "coin").distinct()
    # One row per fetch: a tiny frame, ordered without partitions on purpose.
    fetches = coins.select("fetched_at").distinct()
    w = Window.orderBy("fetched_at")
    steps = fetches.select(F.col("fetched_at").alias("later"),
                           F.lag("fetched_at").over(w).alias("earlier")).filter(
        F.col("earlier").isNotNull())
    later = coins.join(steps, coins["fetched_at"] == steps["later"]).select(
        "later", "earlier", "coin")
    earlier = coins.join(steps, coins["fetched_at"] == steps["earlier"]).select(
        "later", "earlier", "coin")
    acts = key_actions(earlier, later, ["later", "earlier", "coin"])
    return (acts.filter(F.col("action") != "keep")
            .select(F.col("later").alias("fetched_at"), "coin",
                    F.when(F.col("action") == "add", "listed").otherwise("delisted")
                    .alias("change")))


def _two_newest(df: DataFrame):
    return rows_at(df, previous_time(df)), rows_at(df, latest_time(df))


def sync_symbols(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Sync the stored pair catalogue (second-newest fetch) to the newest fetch.

    Publishes stored - delete + add (= incoming) as one new version and stamps
    the symbols watermark.
    """
    f = symbol_fetches(read_landed(spark, base_dir, "symbol_feed"))
    old, new = _two_newest(f)
    stored, incoming = symbols_of(old), symbols_of(new)
    acts = key_actions(stored.select("symbol"), incoming.select("symbol"), ["symbol"])
    attrs = (incoming.select("symbol", "base_asset", "quote_asset", F.lit(True).alias("_inc"))
             .unionByName(stored.select("symbol", "base_asset", "quote_asset",
                                        F.lit(False).alias("_inc"))))
    # Incoming attributes win for add / keep; a deleted symbol only has stored ones.
    best = attrs.groupBy("symbol").agg(
        F.max_by(F.struct("base_asset", "quote_asset"), "_inc").alias("a"))
    out = acts.join(best, "symbol").select("symbol", "action", "a.base_asset", "a.quote_asset")
    store = _store(spark, store, "sync-symbols")
    store.publish("symbols", out.filter(F.col("action") != "delete")
                  .select("symbol", "base_asset", "quote_asset"))
    stamp(store, latest_time(f).select(F.lit("symbols").alias("name_table"),
                                       F.col("fetched_at").alias("update_date")))
    return out


def sync_coins(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Sync the stored coin catalogue to the newest fetch by set difference on coin.

    Kept coins keep their stored row; one that never had a usable row takes the newest.
    """
    coins = read_landed(spark, base_dir, "coin_feed")
    old, new = _two_newest(coins)
    acts = key_actions(old.select("coin"), new.select("coin"), ["coin"])
    store = _store(spark, store, "sync-coins")
    stored = store.read_or_empty("crypto", TARGET_SCHEMAS["crypto"])
    sources = [stored, coin_rows(parsed_coins(old), coin_from_column=True),
               coin_rows(parsed_coins(new), coin_from_column=True)]
    rows = reduce(DataFrame.unionByName, [df.select(*COIN_COLUMNS, F.lit(i).alias("from"))
                                          for i, df in enumerate(sources)])
    usable = (F.col("action") == "keep") | ((F.col("action") == "add") & (F.col("from") == 2))
    chosen = rows.join(acts, "coin").filter(usable).groupBy("coin").agg(
        F.min(F.struct("from", *COIN_COLUMNS[1:])).alias("v"))
    store.publish("crypto", chosen.select("coin", *[f"v.{c}" for c in COIN_COLUMNS[1:]]))
    stamp(store, latest_time(coins).select(F.lit("crypto").alias("name_table"),
                                           F.col("fetched_at").alias("update_date")))
    return acts


def sync_networks(spark: SparkSession, base_dir: str,
                  store: TableStore | None = None) -> DataFrame:
    """Sync the stored (coin, network) table to the newest coin fetch."""
    coins = read_landed(spark, base_dir, "coin_feed")
    old, new = _two_newest(coins)
    acts = key_actions(_pairs(old), _pairs(new), ["coin", "network"])
    store = _store(spark, store, "sync-networks")
    # The new version holds exactly the incoming networks (stored - delete + add).
    store.publish("networks", network_rows(parsed_coins(new)).select(*NETWORK_COLUMNS))
    stamp(store, latest_time(coins).select(F.lit("networks").alias("name_table"),
                                           F.col("fetched_at").alias("update_date")))
    return acts


def _pairs(rows: DataFrame) -> DataFrame:
    """(coin column, network) of every network object of valid payloads.

    The raw network name is used here: a blank name is a value to compare,
    not a marker.
    """
    p = parsed_coins(rows).filter(F.col("payload_valid"))
    return p.select(F.col("coin"), F.explode("p.networkList").alias("n")).select(
        "coin", F.col("n.network").alias("network"))


def seed_catalogues(spark: SparkSession, base_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """First load of the coin catalogue: write the earliest fetch only into an empty table.

    Runs the guarded load twice; the second run finds the table filled and
    writes nothing, so the table equals the first run's rows.
    """
    coins = read_landed(spark, base_dir, "coin_feed")
    first = coin_rows(parsed_coins(rows_at(coins, earliest_time(coins))), coin_from_column=True)
    # One row per coin: should a coin land twice with different payloads, the
    # smallest row is kept, so reruns pick the same one.
    first = first.groupBy("coin").agg(F.min(F.struct(*COIN_COLUMNS[1:])).alias("v")).select(
        "coin", "v.*")
    store = _store(spark, store, "seed-catalogues")
    for _ in range(2):
        insert_if_empty(store, "crypto", first)
    return store.read("crypto")


def insert_if_empty(store: TableStore, name: str, rows: DataFrame) -> bool:
    """Append ``rows`` only when the table has no rows; True when written."""
    if store.exists(name) and not store.read(name).isEmpty():
        return False
    store.append(name, rows)
    return True
