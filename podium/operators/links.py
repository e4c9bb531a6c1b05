"""Groups of accounts that are played at the same moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import new_run_dir

# Players with fewer moments than this say too little.
MOMENTS = 5
# Two players share a band if all its values agree. Players who share half of their
# moments agree in one value with a chance of 1/2, so 1.4 % of such pairs share no band.
BANDS, VALUES = 32, 3


def linked_accounts(events: DataFrame) -> DataFrame:
    """Players of groups that are linked by shared moments, with the group and its size.

    A moment is a second in which a player had an event. Two players are linked if at
    least half of the moments of both together are shared. Each player's moments
    shrink to a few least hashes. Players who agree in a band of them are compared
    with two of the band's players, picked anew in each band, so that work grows with
    the players and not with the pairs. Every link is then checked on all moments.
    """
    folder = new_run_dir(events.sparkSession, "linked_accounts")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    second = F.floor(F.unix_micros("created_at") / F.lit(1_000_000)).alias("second")
    moments = kept(events.where("user_id IS NOT NULL AND created_at IS NOT NULL").select("user_id", second).distinct(), "moments")
    least = [F.min(F.xxhash64("second", F.lit(k))).alias(f"h{k}") for k in range(BANDS * VALUES)]
    players = moments.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *least).where(F.col("n") >= MOMENTS)
    bands = F.array(*(F.xxhash64(F.lit(band), *(f"h{band * VALUES + v}" for v in range(VALUES))) for band in range(BANDS)))
    members = kept(players.select("user_id", "n", F.explode(bands).alias("band")), "bands")
    player = F.struct(F.xxhash64("user_id", "band").alias("draw"), "user_id", "n")
    picked = members.groupBy("band").agg(F.min(player).alias("one"), F.max(player).alias("other")).where("one != other")
    picked = picked.select("band", F.explode(F.array("one", "other")).alias("with"))
    pairs = members.join(picked, "band").where(F.col("user_id") != F.col("with.user_id")).select(
        F.least("user_id", "with.user_id").alias("a"), F.greatest("user_id", "with.user_id").alias("b"), (F.col("n") + F.col("with.n")).alias("both")
    )
    pairs = kept(pairs.distinct(), "pairs")
    of_a = pairs.join(moments.withColumnRenamed("user_id", "a"), "a")
    shared = of_a.join(moments.withColumnRenamed("user_id", "b"), ["b", "second"]).groupBy("a", "b", "both").agg(F.count(F.lit(1)).alias("shared"))
    links = kept(shared.where("3 * shared >= both").select("a", "b"), "links")
    return _groups(links, kept)


def _groups(links: DataFrame, kept) -> DataFrame:
    """Every linked player with the smallest id that links lead to.

    Players take the least group among their neighbours, then that group's own group,
    until nothing changes. Each step is stored, so that a lost executor repeats one.
    """
    both = links.union(links.select("b", "a"))
    groups, step = kept(both.groupBy(F.col("a").alias("user_id")).agg(F.least("a", F.min("b")).alias("group_id")), "groups-0"), 0
    while True:
        step += 1
        near = both.join(groups, F.col("b") == F.col("user_id")).groupBy("a").agg(F.min("group_id").alias("near"))
        nearer = groups.join(near, F.col("user_id") == F.col("a")).select("user_id", F.col("group_id").alias("before"), F.least("group_id", "near").alias("near"))
        own = groups.select(F.col("user_id").alias("of"), F.col("group_id").alias("next"))
        after = kept(nearer.join(own, F.col("near") == F.col("of")).select("user_id", "before", F.least("near", "next").alias("group_id")), f"groups-{step}")
        groups = after.select("user_id", "group_id")
        if after.where("before != group_id").isEmpty():
            break
    sizes = groups.groupBy(F.col("group_id").alias("of")).agg(F.count(F.lit(1)).alias("players"))
    return groups.join(sizes, F.col("group_id") == F.col("of")).select("user_id", "group_id", "players")
