"""Candidate pairs within crowds of sets that mostly resemble each other a little too little.

Members of a large family of near-copies share nearly all their tokens, so shared
tokens can't tell which of them are alike.  What sets them apart is how they differ
from one common set, the pivot.  If ``x`` and ``y`` differ from it by the token sets
``X`` and ``Y``, they differ from each other by ``|X| + |Y| - 2 |X & Y|`` tokens, so two
members far from the pivot are only alike if they share many of the few tokens
that set them apart.  Prefixes of these differences, rare tokens first, then bring
together the pairs that can be alike, and no pair that is alike is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.scratch import Scratch

# From so many members on, a pivot's members are told apart by their differences from it.
CROWD = 32
# Members are dealt into levels by their distance from the pivot, about so many for a distance of its own size.
LEVELS = 128


def with_pivots(part: DataFrame) -> DataFrame:
    """``part`` (signature, id, busy, ...) with a ``pivot`` per signature, the same one for most signatures of a crowd.

    It is the busiest id beside the busiest holder of the signature.
    """
    hubs = part.groupBy("signature").agg(F.max(F.struct("busy", "id")).alias("hub"))
    tops = part.join(hubs, "signature").groupBy("id").agg(F.max("hub")["id"].alias("pivot"))
    return part.join(hubs.select("signature", F.col("hub.id").alias("hub")).join(tops.withColumnRenamed("id", "hub"), "hub").drop("hub"), "signature")


def _differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(pivot, id, component, variant, size, width, excess, apart) of every member.

    Two members of a pivot are alike if and only if ``2 * (100 + percent)`` times the
    number of differences they share is at least the sum of their ``excess``.
    """
    pivots = (sets.join(members.select(F.col("pivot").alias("id")).distinct(), "id")
              .groupBy("id").agg(F.max("tokens").alias("base")).withColumnRenamed("id", "pivot"))
    both = members.join(sets, "id").join(pivots, "pivot")
    apart = F.concat(F.array_except("tokens", "base"), F.array_except("base", "tokens"))
    return both.select(
        "pivot", "id", "component", F.xxhash64("tokens").alias("variant"), F.size("tokens").alias("size"),
        ((100 + percent) * (1 + F.floor(F.size("base") / LEVELS))).alias("width"), apart.alias("apart")).withColumn(
        "excess", (100 + percent) * F.size("apart").cast("long") - (100 - percent) * F.col("size"))


def close_crowds(members: DataFrame, sets: DataFrame, percent: int, crowd: int) -> DataFrame:
    """(pivot) of those with more than ``crowd`` members that mostly resemble the pivot.

    Some 16 members tell.  Differences from the pivot only save work in such crowds;
    others, such as texts that merely share a passage, are compared directly.
    """
    large = members.groupBy("pivot").count().where(F.col("count") > crowd)
    some = members.join(large, "pivot").where("pmod(xxhash64(id), 1 + count div 16) = 0").drop("count")
    return (_differences(some, sets, percent).groupBy("pivot").agg(F.sum(F.size("apart")).alias("apart"), F.sum("size").alias("size"))
            .where("apart <= size").select("pivot"))


def _ceil_div(a: Column, b: int) -> Column:
    return F.ceil(a / F.lit(b)).cast("int")


def crowd_pairs(members: DataFrame, sets: DataFrame, scratch: Scratch, percent: int) -> tuple[DataFrame, DataFrame]:
    """(links, candidates), both (a, b), among the distinct ``members`` (pivot, id, component) of each pivot.

    Links are alike for certain.  Together with them the candidates join all members
    that are alike and of different components.
    """
    near = scratch.keep(_differences(members, sets, percent), "differences")
    # Two members whose excess sums to zero or less are alike, and so is each of them with the nearest member of all.
    nearest = near.groupBy("pivot").agg(F.min(F.struct("excess", "id")).alias("nearest"))
    links = (near.join(nearest, "pivot").where("excess + nearest.excess <= 0 and id != nearest.id")
             .select(F.col("id").alias("a"), F.col("nearest.id").alias("b")))

    # Differences found in one component only can't be shared with another.
    key = ["pivot", "id", "variant"]
    tokens = near.select(*key, "component", F.explode("apart").alias("token"))
    common = (tokens.groupBy("pivot", "token").agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
              .where("lo < hi").select("pivot", "token", "n"))
    shared = tokens.join(common, ["pivot", "token"]).groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("n", "token")))["token"].alias("shared"))
    unit = 2 * (100 + percent)
    member = scratch.keep(near.drop("apart").join(shared, key).withColumn("level", F.floor(F.col("excess") / F.col("width")))
                          .withColumn("most", unit * F.size("shared") - F.col("excess")), "members")

    # A member looks for partners on every level that it can reach, by as many differences as a partner there may lack, and one more.
    levels = member.groupBy("pivot", F.col("level").alias("other")).agg(F.max("most").alias("other_most"))
    reach = member.join(levels, "pivot").where("other * width <= most and excess <= other_most")
    least = F.greatest(F.lit(1), _ceil_div((F.col("level") + F.col("other")) * F.col("width"), unit))
    reach = reach.withColumn("prefix", F.size("shared") - least + 1).where("prefix > 0")
    found = scratch.keep(reach.select(
        "pivot", F.least("level", "other").alias("low"), F.greatest("level", "other").alias("high"), "level", "id", "component", "size", "excess", "most",
        F.explode(F.slice("shared", F.lit(1), F.col("prefix"))).alias("token")), "reach")
    at = ["pivot", "low", "high", "token"]
    x = found.where("level = low").select(*at, *(F.col(c).alias(f"{c}_a") for c in ("id", "component", "size", "excess", "most")))
    y = found.where("level = high").select(*at, *(F.col(c).alias(f"{c}_b") for c in ("id", "component", "size", "excess", "most")))
    pairs = x.join(y, at).where(f"""component_a != component_b and (low < high or component_a < component_b)
                                    and excess_a <= most_b and excess_b <= most_a
                                    and 100 * size_a >= {percent} * size_b and 100 * size_b >= {percent} * size_a""")
    return links, pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
