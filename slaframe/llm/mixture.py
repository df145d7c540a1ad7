"""Mix sources to target weights with an exact word budget per source.

Every document gets a random-looking but fixed key from its id.  The keys are sorted by range within each
source, prefix sums of the word counts are built from one subtotal per range, and each source's budget is
cut at the document where its prefix sum is reached.  A budget above the source's size repeats the source
whole before the cut.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaframe.session import materialize


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    What a capped source can't take goes to the others by their weights, until no share is too large.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        shares = {i: left * weights[i] / total for i in open_}
        full = [i for i in open_ if shares[i] >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = shares[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def mix_sources(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    Sources are sorted by code point, null last, and weigh ``weights`` in turn.  Together they take as many
    words as all documents have; none takes more than ``most`` times its own.  Returns one row per document
    row: ``row`` (a struct of the columns in ``keep``, so no name can clash), ``size`` (its words),
    ``source_size``, ``target`` and ``taken``.  ``taken`` counts repeats: 2.5 times the size means two whole
    copies and half of a third.

    A null or empty text has size 0 and gives nothing; an empty table gives an empty result.  Documents with
    the same id (repeated rows, or null ids) have the same key; if the cut falls on them, they share what is
    left in proportion to their size.
    """
    spark = docs.sparkSession
    size, key = word_count(F.col("text")), F.xxhash64(F.lit(seed), F.col("doc_id"))
    origin = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # never null, so it can be joined on
    keyed = docs.select(origin.alias("origin"), key.alias("key"), size.alias("size")).groupBy("origin", "key").agg(F.sum("size").alias("size"))
    # Written once: the limits of the ranges are sampled, and would differ if the sort ran again.
    ranges = materialize(keyed.repartitionByRange("origin", "key").withColumn("range", F.spark_partition_id()))

    subtotals = ranges.groupBy("origin", "range").agg(F.sum("size").alias("subtotal"))
    found = subtotals.groupBy("origin").agg(F.sum("subtotal").alias("size")).collect()  # a row for each source
    sources = sorted(found, key=lambda row: (row["origin"] == "", row["origin"]))
    targets = target_sizes([row["size"] for row in sources], list(islice(cycle(weights), len(sources))), most)
    plan = []
    for row, target in zip(sources, targets, strict=True):
        whole, rest = divmod(min(round(target), most * row["size"]), max(row["size"], 1))
        plan.append((row["origin"], row["size"], target, whole, rest))
    budgets = spark.createDataFrame(plan, "origin string, source_size long, target double, whole long, rest long")

    # Only the range in which a source's budget ends is looked at row by row: one range for each source.
    earlier = Window.partitionBy("origin").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.withColumn("offset", F.coalesce(F.sum("subtotal").over(earlier), F.lit(0)))
    last = offsets.join(budgets, "origin").where("offset < rest and rest <= offset + subtotal").select("origin", "range", "offset", "rest")
    through = F.col("offset") + F.sum("size").over(Window.partitionBy("origin").orderBy("key"))
    cuts = (
        ranges.join(last, ["origin", "range"])
        .withColumn("through", through)
        .where("through - size < rest and rest <= through")
        .selectExpr("origin", "key as cut", "size as cut_size", "rest - through + size as cut_taken")
    )

    sized = docs.select(F.struct(*keep).alias("row"), origin.alias("origin"), key.alias("key"), size.alias("size"))
    part = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.expr("size * cut_taken div cut_size")).otherwise(0)
    taken = F.col("whole") * F.col("size") + part
    # A row for each source, written so that Spark knows its size; where it is small, no document moves for the join.
    plans = materialize(budgets.join(cuts, "origin", "left"))
    return sized.join(plans, "origin").select("row", "size", "source_size", "target", taken.alias("taken"))
