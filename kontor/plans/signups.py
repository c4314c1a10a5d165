"""Sign-ups checked against the accounts that exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources import read_landed


def compared_name(name: Column) -> Column:
    """A nickname without spaces at its ends and with A-Z as a-z; null when nothing is left."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.trim(name), upper, upper.lower()), F.lit(""))


def shortened(name: Column) -> Column:
    """The name itself and all that deleting one character leaves of it.

    Two names that are equal but for one inserted, deleted or replaced character share one of these.
    """
    at = F.sequence(F.lit(1), F.char_length(name))
    return F.array_distinct(F.concat(F.array(name), F.transform(at, lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))))


def lookalike_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign-ups whose nickname equals an account's but for one character at most.

    Only names that share a shortened form are compared, each pair of different names once,
    however many requests or accounts have them.
    """
    requests = read_landed(spark, base_dir, "signups").withColumn("name", compared_name(F.col("nickname")))
    accounts = read_landed(spark, base_dir, "accounts").withColumn("other", compared_name(F.col("nickname")))
    forms = lambda df, name: df.select(name).dropna().distinct().withColumn("form", F.explode(shortened(F.col(name))))
    near = forms(requests, "name").join(forms(accounts, "other"), "form").select("name", "other").distinct()
    near = near.withColumn("edits", F.levenshtein("name", "other")).filter("edits <= 1")
    return (requests.join(near, "name").join(accounts.withColumnRenamed("nickname", "existing_nickname"), "other")
            .select("request_id", "id_user", "nickname", "existing_nickname", "edits"))
