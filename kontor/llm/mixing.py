"""Mix sources to target weights, in words, by drawing blocks of permuted documents.

Each source's documents are put in a random but repeatable order and cut into blocks. A source
whose target is r times its size is drawn floor(r) times whole and once more from the front of
its order, up to the target. How many of its blocks each output shard receives is decided by a
splitting tree: the block quotas of all sources are halved between two children again and again,
each time by a multivariate hypergeometric draw, so quotas add up exactly and every shard is a
fair sample of the mix. Shards then take disjoint runs of each source's blocks and shuffle their
documents locally. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.common import load, materialize, word_count
from kontor.llm.expressions import let

WEIGHTS = (5, 2, 1)          # weights of the sources by code point, repeating
BUDGET = 1.5                 # words of the mix over words of all documents
MOST_REPEATS = 2             # a source is drawn at most so many times
BLOCK_WORDS = 1 << 18
SHARD_WORDS = 1 << 23
SEED = 7


def source_targets(sized: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                   most: int = MOST_REPEATS) -> DataFrame:
    """sized: source, size. Returns source, source_no, source_size, target.

    The budget is shared by weight; a source stops at ``most`` times its size and the others
    share the excess. With the sources ordered by the level at which they stop, the final level
    is the largest over all prefixes taken as stopped, so no repetition is needed.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sums.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "w", F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("source_no") - 1) % len(weights) + 1).cast("double"))
    cap = F.col("source_size") * most
    by_stop = Window.orderBy(cap / F.col("w"), "source_no")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("w").over(by_stop.rowsBetween(0, Window.unboundedFollowing)))
    return (table.withColumn("level", level)
            .withColumn("target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("w")))
            .select("source", "source_no", "source_size", "target"))


def _uniform(*parts) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _left_share(quotas: Column, node: Column) -> Column:
    """Per source, how many of its blocks a random half of the node's blocks holds.

    Block after block goes left with probability (places left on that side) / (blocks left),
    which is a draw from the multivariate hypergeometric distribution.
    """
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda acc, q: acc + q["n"])

    def one_source(acc: Column, q: Column) -> Column:
        begin = F.struct(acc["free"].alias("free"), acc["rest"].alias("rest"))
        end = F.aggregate(F.sequence(F.lit(1).cast("long"), q["n"]), begin, lambda s, i: let(
            (_uniform(node, q["source_no"], i, F.lit(SEED)) * s["rest"] < s["free"]).cast("long"),
            lambda left: F.struct((s["free"] - left).alias("free"), (s["rest"] - 1).alias("rest"))))
        return let(end, lambda e: F.struct(
            e["free"].alias("free"), e["rest"].alias("rest"),
            F.concat(acc["out"], F.array(acc["free"] - e["free"])).alias("out")))

    start = F.struct(F.floor(total / 2).alias("free"), total.alias("rest"),
                     F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(quotas, start, one_source, lambda acc: acc["out"])


def shard_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """quotas: source_no, n (blocks). Returns shard, source_no, n for 2 ** levels shards."""
    nodes = quotas.where("n > 0").agg(F.sort_array(F.collect_list(F.struct(
        "source_no", F.col("n").cast("long").alias("n")))).alias("quotas")).select(
            F.lit(0).cast("long").alias("shard"), "quotas")
    for _ in range(levels):
        halves = nodes.withColumn("left", _left_share(F.col("quotas"), F.col("shard")))
        side = lambda pick: F.filter(F.transform("quotas", lambda q, i: F.struct(
            q["source_no"].alias("source_no"), pick(q["n"], F.get("left", i)).alias("n"))),
            lambda q: q["n"] > 0)
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), side(lambda n, x: x).alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), side(lambda n, x: n - x).alias("quotas")),
        )).alias("half")).select("half.*")
        nodes = materialize(nodes, "splitting-tree")
    return nodes.select("shard", F.explode("quotas").alias("q")).select("shard", "q.*")


def mix_plan(documents: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
             most: int = MOST_REPEATS) -> DataFrame:
    """documents: doc_id, source, text.

    Returns one row per input row: doc_id, source_no, key (hash of the whole row), size,
    source_size, target, copies (times the mix takes the document), block (of its source, in
    permuted order), blocks (of the source). Null texts have size 0; a null source is a source of
    its own. A document is taken whole or not at all.
    """
    sized = materialize(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "source", "text").alias("key")), "sizes")
    targets = materialize(source_targets(sized, weights, budget, most), "targets")
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .drop("source").withColumn("blocks", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / BLOCK_WORDS))
            .withColumn("u", _uniform("key", F.lit(SEED)))
            .withColumn("block", F.floor(F.col("u") * F.col("blocks"))))
    sums = rows.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
    offsets = sums.select("source_no", "block", F.coalesce(F.sum("words").over(
        Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "block").orderBy("u", "key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    placed = (rows.withColumn("end", F.sum("size").over(inside))
              .join(offsets, ["source_no", "block"])
              .withColumn("start", F.col("offset") + F.col("end") - F.col("size"))
              .withColumn("whole", whole)
              .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
              .withColumn("again", (F.col("start") + F.col("size") / 2 < F.col("extra")).cast("int")))
    placed = materialize(placed, "placed")
    # The last document seldom ends at the target. Flip the one whose size fits the gap best.
    # Both tables hold a row per source. Written first, their size is known before the join, so a
    # source with a large share of the documents is not gathered in one task.
    gaps = materialize(placed.groupBy("source_no").agg(
        (F.first("extra") - F.sum(F.col("again") * F.col("size"))).alias("gap")), "gaps")
    fits = materialize(placed.where("size > 0").join(gaps, "source_no")
                       .where("(gap > 0 and again = 0 or gap < 0 and again = 1) and size < 2 * abs(gap)")
                       .groupBy("source_no").agg(F.min(F.struct(
                           F.abs(F.col("size") - F.abs("gap")).alias("off"), "start")).alias("best"))
                       .select("source_no", F.col("best.start").alias("flip")), "fits")
    flipped = (F.col("size") > 0) & F.coalesce(F.col("start") == F.col("flip"), F.lit(False))
    return placed.join(fits, "source_no", "left").select(
        "doc_id", "source_no", "key", "size", "source_size", "target", "blocks", "block", "u",
        (F.col("whole") + F.when(flipped, 1 - F.col("again")).otherwise(F.col("again")))
        .cast("int").alias("copies"))


def draw(plan: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per drawn copy: doc_id, source_no, key, size, shard, place (within its shard)."""
    copies = materialize(plan.where("copies > 0").select(
        "doc_id", "source_no", "key", "size", "u",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "block", "blocks")
        .withColumn("block", F.col("copy") * F.col("blocks") + F.col("block")), "copies")
    words = copies.agg(F.sum("size")).first()[0] or 0
    levels = max(0, (words // shard_words)).bit_length()
    quotas = shard_quotas(copies.groupBy("source_no").agg((F.max("block") + 1).alias("n")), levels)
    run = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owners = (quotas.withColumn("end", F.sum("n").over(run))
              .select("source_no", "shard", F.explode(F.sequence(
                  F.col("end") - F.col("n"), F.col("end") - 1)).alias("block")))
    local = Window.partitionBy("shard").orderBy(F.xxhash64("key", "copy", "shard"), "key", "copy")
    return copies.join(owners, ["source_no", "block"]).select(
        "doc_id", "source_no", "key", "copy", "size", "shard",
        (F.row_number().over(local) - 1).alias("place"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The drawn documents themselves with their columns; a document drawn twice appears twice.

    Rows come in the order of their shards. Equal rows are interchangeable, so their draws are
    pooled and dealt to one of them.
    """
    draws = draw(mix_plan(documents, **options)).select("key", "shard", "place")
    # The whole row travels as one column, so no name of its own can clash.
    one = documents.select(F.xxhash64("doc_id", "source", "text").alias("key"),
                           F.struct("*").alias("row")).dropDuplicates(["key"])
    return (one.join(draws, "key").repartitionByRange("shard", "place")
            .sortWithinPartitions("shard", "place").select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document of the documents table, and into which shards."""
    plan = materialize(mix_plan(load(spark, folder, "documents")), "mix-plan")
    # Equal rows share a key, and with it their draws.
    drawn = draw(plan).groupBy("key").agg(
        F.sum("size").alias("words"), F.sort_array(F.collect_list("shard")).alias("shards"))
    alike = plan.groupBy("key").agg(F.count(F.lit(1)).alias("alike"))
    return (plan.join(alike, "key").join(drawn, "key", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(F.col("words") / F.col("alike"), F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards")))
