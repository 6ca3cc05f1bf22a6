"""Mixing sources to target weights by pivotal rounding, in DataFrame functions only.

Every source gets a share of all words by weight, but at most a fixed multiple
of its own size; what it cannot take goes to the others.  Each document is then
due a number of copies that is rarely whole.  Dependent rounding settles the
fractions: one document hands expected words to another until one of the two is
certain, so the words taken from both stay as they were.  This happens in blocks of
bounded size, long documents first; the one left open by each block goes up to the
next level.  Some documents of every source wait for the last level, where they
settle the long ones that are still open.  If a long one remains even then, other
documents of that level make up for its rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.llm.common import WORD, read_columns, stored

BLOCK = 64  # documents, or open ones of the level below, that trade in one group
RESERVE = 256  # documents per source, about, that wait for the last level
ROUNDED = 1e-9  # closer than this to 0 or 1 is certain
SEED = 17


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (0 for a null text)."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                            .cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    Weights go round over the sources in code point order, null last.  Targets
    share the sum of all sizes by weight; none exceeds ``most`` times its source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.select(
        "source", "source_size", (F.col("source_size") * most).alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).alias("weight"))
    # Sources reach their cap in the order of cap per weight.  `level` is the
    # words per weight if exactly the sources before this one are capped.
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    everything = Window.partitionBy()
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = weighed.select("*", F.row_number().over(Window.orderBy(*order)).alias("place"), (
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after)).alias("level"))
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.min(free).over(everything)["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def _uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that is the same in every run."""
    return F.pmod(F.xxhash64(*columns, F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)


def _trade(items: Column) -> Column:
    """Pivotal rounding of an array of (size, rank, doc_id, chance) structs, in this order.

    Returns a struct of ``open``, the item left with a fraction (or null), and
    ``done``, the others with chance 0 or 1.
    """
    open_type = "struct<size: bigint, rank: double, doc_id: bigint, chance: double>"
    start = F.struct(F.lit(None).cast(open_type).alias("open"), F.array().cast(f"array<{open_type}>").alias("done"))

    def settled(item: Column, chance: Column) -> Column:
        return F.struct(item["size"].alias("size"), item["rank"].alias("rank"), item["doc_id"].alias("doc_id"),
                        chance.alias("chance"))

    def step(state: Column, new: Column) -> Column:
        old, p, q = state["open"], state["open"]["chance"], new["chance"]
        a, b = (F.greatest(x["size"], F.lit(1)) for x in (old, new))  # an empty text weighs one word
        # Words that the old one can gain from the new one, or lose to it.  The
        # odds are such that both keep their chances on average.
        gain, loss = F.least((1 - p) * a, q * b), F.least(p * a, (1 - q) * b)
        luck = _uniform(old["doc_id"], new["doc_id"], old["rank"])
        moved = F.when(luck * (gain + loss) < loss, gain).otherwise(-loss)
        pair = F.array(settled(old, p + moved / a), settled(new, q - moved / b))
        traded = F.when(old.isNull(), F.array(new)).otherwise(pair)
        certain = lambda x: (x["chance"] < ROUNDED) | (x["chance"] > 1 - ROUNDED)
        return F.struct(F.get(F.filter(traded, lambda x: ~certain(x)), F.lit(0)).alias("open"),
                        F.concat(state["done"], F.filter(traded, certain)).alias("done"))

    return F.aggregate(items, start, step)


def _balanced(state: Column) -> Column:
    """The settled items of a last trade, some turned round to make up for the item that is still open.

    That one must go up or down by itself, which takes too many or too few words.
    From the longest item on, each is turned from 1 to 0 or back if this brings the
    words nearer to those due.
    """
    left = state["open"]
    excess = F.coalesce((F.round(left["chance"]) - left["chance"]) * left["size"], F.lit(0.0))
    start = F.struct(excess.alias("excess"), F.slice(state["done"], 1, 0).alias("done"))

    def step(so_far: Column, item: Column) -> Column:
        turned = so_far["excess"] + F.when(item["chance"] > 0.5, -item["size"]).otherwise(item["size"])
        better = F.abs(turned) < F.abs(so_far["excess"])
        chance = F.when(better, 1.0 - F.round(item["chance"])).otherwise(item["chance"])
        new = F.struct(item["size"].alias("size"), item["rank"].alias("rank"), item["doc_id"].alias("doc_id"), chance.alias("chance"))
        return F.struct(F.when(better, turned).otherwise(so_far["excess"]).alias("excess"),
                        F.concat(so_far["done"], F.array(new)).alias("done"))

    return F.aggregate(F.sort_array(state["done"], False), start, step)["done"]


def rounded_copies(due: DataFrame) -> DataFrame:
    """Whole copy numbers for ``doc_id``, ``source``, ``size`` and ``due`` (expected copies).

    Returns ``doc_id``, ``source``, ``size`` and ``copies``, one row per input row,
    each the whole number below or above ``due``; the words taken from a source are
    those due, to within half of a short document where it has enough of them.
    """
    near = F.round("due")
    whole = F.when(F.abs(F.col("due") - near) < ROUNDED, near).otherwise(F.floor("due")).cast("long")
    parts = due.select("doc_id", "source", "size", whole.alias("whole"), (F.col("due") - whole).alias("chance"))
    certain = F.abs("chance") < ROUNDED
    open_ones = parts.where(~certain)
    counts = stored(open_ones.groupBy("source").agg(F.count("*").alias("n")), "mixing_counts")
    count = -(-(counts.agg(F.max("n")).first()[0] or 0) // BLOCK)
    items = open_ones.join(counts, open_ones["source"].eqNullSafe(counts["source"])).select(
        open_ones["source"], "whole", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.ceil(F.col("n") / BLOCK)).alias("block"),
        F.struct("size", _uniform("doc_id").alias("rank"), "doc_id", "chance").alias("item"),
        (_uniform("doc_id", F.lit("reserve")) * F.col("n") < RESERVE).alias("waits"))
    level, reserve = items.where("NOT waits").drop("waits"), items.where("waits").drop("waits")
    done = [parts.where(certain).select("doc_id", "source", "size", F.col("whole").alias("copies"))]
    while count:
        if count == 1:
            level = level.unionByName(reserve.withColumn("block", F.lit(0).cast("long")))
        traded = stored(level.groupBy("source", "whole", "block").agg(_trade(F.sort_array(F.collect_list("item"), False))
                                                                      .alias("state")), "mixing_level")
        settled = _balanced(F.col("state")) if count == 1 else F.col("state.done")
        done.append(traded.select("source", "whole", F.explode(settled).alias("item")).select(
            "item.doc_id", "source", "item.size", (F.col("whole") + F.round("item.chance").cast("long")).alias("copies")))
        level = traded.where("state.open IS NOT NULL").select(
            "source", "whole", F.floor(F.col("block") / BLOCK).alias("block"), F.col("state.open").alias("item"))
        count = 0 if count == 1 else -(-count // BLOCK)
    # One document of each source is still open: it goes where the target is nearer.
    drawn = F.round("item.chance").cast("long")
    done.append(level.select("item.doc_id", "source", "item.size", (F.col("whole") + drawn).alias("copies"))
                if len(done) > 1 else done[0].limit(0))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its
    source should give), ``copies`` and ``taken`` (words taken, repeats counted),
    one row per input row.  A null source is a source of its own, sorted last;
    null and empty texts have size 0; repeated rows are documents of their own;
    an empty table gives no rows.  Reruns give the same mix.
    """
    sizes = stored(word_counts(documents), "mixing_sizes")
    targets = stored(source_targets(sizes, weights, most), "mixing_targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    due = sizes.join(targets, same).select("doc_id", sizes["source"], "size", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("due"))
    rounded = rounded_copies(due)
    return rounded.join(targets, rounded["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as it was taken, all columns unchanged.

    Rows that share an id, or have none, are taken equally often.
    """
    copies = stored(mix(documents).groupBy("doc_id").agg(F.max("copies").cast("int").alias("mix_copies"))
                    .where("mix_copies > 0"), "mixing_copies")
    spare = "_".join(["copy", *documents.columns])  # longer than the name of any column
    # Merged at every size, so that a run's disk use grows in step with its input.
    return (documents.join(copies.hint("merge"), documents["doc_id"].eqNullSafe(copies["doc_id"]))
            .select(*(documents[c] for c in documents.columns),
                    F.explode(F.sequence(F.lit(1), copies["mix_copies"])).alias(spare)).drop(spare))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source weights 5, 2 and 1."""
    return mix(read_columns(spark, data_dir, "documents", "doc_id", "text", "source"))
