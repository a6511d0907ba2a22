"""Shards of even size by a consistent-hash ring with bounded loads.

The ring has 65,536 places. Each shard stands at many of them, its virtual nodes.
A row's key hashes to a place and goes clockwise to the next shard; one that is
full passes it on to the next with room. Shares are as even as whole rows allow:
shard sizes differ by at most one row.

Only the number of rows at each place reaches the driver. It settles which shard
takes which of them, and the rows look that up by their rank at their place.

Defined results: an empty table gives no rows; equal rows are kept and
placed one by one; a row without a key hashes like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1 << 16
VIRTUAL_NODES = 256


def owners(spark, shards: int) -> list[int]:
    """For each place the shard that comes next clockwise."""
    nodes = spark.range(shards * VIRTUAL_NODES).select(
        F.floor(F.col("id") / VIRTUAL_NODES).alias("shard"), F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(PLACES)).alias("place")
    ).groupBy("place").agg(F.min("shard").alias("shard")).collect()
    at = {r.place: r.shard for r in nodes}
    out, shard = [0] * PLACES, at[min(at)]
    for place in range(PLACES - 1, -1, -1):
        shard = at.get(place, shard)
        out[place] = shard
    return out


def allot(counts: dict[int, int], owner: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Shares of places: (place, first rank, next rank, shard, slot of the first)."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, passed_on = [0] * shards, [], []

    def give(place: int, rank: int, shard: int) -> int:
        take = min(counts[place] - rank, room[shard] - used[shard])
        if take:
            out.append((place, rank, rank + take, shard, used[shard]))
            used[shard] += take
        return rank + take

    # Every shard first fills up with keys of its own, so that few keys move when shards are added.
    for place in sorted(counts):
        rank = give(place, 0, owner[place])
        if rank < counts[place]:
            passed_on.append((place, rank))
    for place, rank in passed_on:
        at = place
        while rank < counts[place]:
            at = (at + 1) % PLACES
            rank = give(place, rank, owner[at])
    return out


def assign_shards(rows: DataFrame, key: list[str], shards: int) -> DataFrame:
    """``rows`` with shard (from 0) and slot, the row's number in it (gapless, from 0).

    Rows that share all ``key`` columns come to the same place.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("__hash", F.xxhash64(*key)).withColumn("__place", F.pmod("__hash", F.lit(PLACES)).cast("int"))
    counts = {r["__place"]: r["count"] for r in placed.groupBy("__place").count().collect()}  # at most PLACES rows
    shares = spark.createDataFrame(allot(counts, owners(spark, shards), shards), "__place int, __from long, __to long, shard int, __slot long")
    ranked = placed.withColumn("__rank", F.row_number().over(Window.partitionBy("__place").orderBy("__hash")).cast("long") - 1)
    # At most one share for each place and one more for each shard that fills up.
    inside = (ranked["__place"] == shares["__place"]) & ranked["__rank"].between(shares["__from"], shares["__to"] - 1)
    return ranked.join(F.broadcast(shares), inside).select(*(ranked[c] for c in rows.columns), "shard", (F.col("__slot") + F.col("__rank") - F.col("__from")).alias("slot"))
