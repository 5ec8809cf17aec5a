"""Exact connected components of members with overlapping item sets, computed without materializing all pairs."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.operators.graph import with_component
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.kernels import link_tile
from fleetlens.operators.ranking import with_prefix_sums

# Target block size in items. Each member counts as at least 1/1000 of it, which caps the members per block.
ITEMS_PER_BLOCK = 200_000
_MEMBERS_PER_BLOCK = 1000

BLOCK_PAIR_KEY = ["group", "left_block", "right_block"]


def find_overlap_components(
    memberships: DataFrame,
    items: DataFrame,
    min_shared_items: int,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find connected components, linking members that share a group and at least ``min_shared_items`` items.

    ``memberships`` has columns (``member``, ``group``) and ``items`` has (``member``, ``item``). Returns
    ``member``, its degree as ``partners`` and its ``component`` for every linked member.

    Items unique to one member of a group are dropped, and members with identical item sets are collapsed into one
    representative. The rest are partitioned into blocks of bounded size. Each task compares two blocks and returns
    only partner counts and a spanning forest. Members too large for a block are compared with a join instead.
    """
    holdings = materialize(_get_shared_items(memberships, items, min_shared_items))
    members = materialize(_with_representative(holdings))
    representatives = members.where(F.col("member") == F.col("stand_in")).select(
        "member", "weight", "largest"
    )
    candidates = join_lookup(holdings, representatives, ["member"])
    is_large = F.col("largest") > block_items

    def link_block_pair(block_pair: pd.DataFrame) -> pd.DataFrame:
        return link_tile(block_pair, min_shared_items)

    block_pairs = cut_into_tiles(candidates.where(~is_large), block_items).groupBy(
        BLOCK_PAIR_KEY
    )
    edges = materialize(
        block_pairs.applyInPandas(
            link_block_pair, "member long, other long, partners long"
        ).union(
            _link_by_join(candidates.withColumn("large", is_large), min_shared_items)
        )
    )
    partner_counts = edges.groupBy(F.col("member").alias("stand_in")).agg(
        F.sum("partners").alias("partners")
    )
    linked = (
        join_lookup(members, partner_counts, ["stand_in"], "left")
        .withColumn("partners", F.zeroifnull("partners") + F.col("weight") - 1)
        .where(F.col("partners") > 0)
    )
    return with_component(linked, "stand_in", edges.select("member", "other")).select(
        "member", "partners", "component"
    )


def _get_shared_items(
    memberships: DataFrame, items: DataFrame, min_shared_items: int
) -> DataFrame:
    """Return the (``group``, ``member``, ``item``) rows that can contribute to a link.

    ``size`` is the number of such rows per group and member.
    """
    member_items = materialize(
        join_lookup(items.distinct(), memberships.distinct(), ["member"])
    )
    shared_keys = (
        member_items.groupBy("group", "item").count().where(F.col("count") > 1)
    )
    shared_items = join_lookup(
        member_items, shared_keys, ["group", "item"], "left_semi"
    )
    sizes = shared_items.groupBy("group", "member").agg(F.count("*").alias("size"))
    return join_lookup(
        shared_items,
        sizes.where(F.col("size") >= min_shared_items),
        ["group", "member"],
    )


def _with_representative(holdings: DataFrame) -> DataFrame:
    """Map each ``member`` to its representative: the lowest member id whose holdings have the same 128-bit digest.

    ``weight`` is the number of members with that digest.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "group", "item")).alias(f"half_{seed}")
        for seed in (1, 2)
    )
    members = holdings.groupBy("member").agg(
        F.struct(*hashes).alias("digest"), F.max("size").alias("largest")
    )
    representatives = members.groupBy("digest").agg(
        F.min("member").alias("stand_in"), F.count("*").alias("weight")
    )
    return join_lookup(members, representatives, ["digest"]).drop("digest")


def cut_into_tiles(holdings: DataFrame, block_items: int) -> DataFrame:
    """Replicate each row once per block of its group, so that every pair of blocks shares one ``BLOCK_PAIR_KEY``.

    Two members that share several groups are counted only in the first, so each member's earlier groups are
    added as exclusion rows, flagged with ``bar``.
    """
    members = materialize(
        holdings.select("group", "member", "weight", "size").distinct()
    )
    member_loads = members.withColumn(
        "load", F.greatest("size", F.lit(block_items // _MEMBERS_PER_BLOCK))
    )
    blocks = with_prefix_sums(member_loads, ["group"], ["member"], ["load"]).select(
        "group",
        "member",
        "weight",
        F.floor(F.col("load_before") / block_items).alias("block"),
    )
    blocks = join_lookup(
        blocks,
        blocks.groupBy("group").agg(F.max("block").alias("last_block")),
        ["group"],
    )
    exclusions = (
        join_lookup(
            members,
            members.select("member", F.col("group").alias("earlier")),
            ["member"],
        )
        .where(F.col("earlier") < F.col("group"))
        .select("group", "member", F.xxhash64("earlier"), F.lit(True))
    )
    entries = holdings.select(
        "group", "member", "item", F.lit(False).alias("bar")
    ).union(exclusions)
    return (
        join_lookup(entries, blocks, ["group", "member"])
        .withColumn("facing", F.explode(F.sequence(F.lit(0), "last_block")))
        .withColumns(
            {
                "left_block": F.least("block", "facing"),
                "right_block": F.greatest("block", "facing"),
            }
        )
        .drop("last_block", "facing")
    )


def _link_by_join(holdings: DataFrame, min_shared_items: int) -> DataFrame:
    """Return the edges of ``large`` members in both directions. A group has fewer large members than blocks."""
    large_holdings = holdings.where("large").select("group", "item", "member", "weight")
    edges = (
        join_lookup(
            holdings,
            large_holdings.toDF("group", "item", "other", "other_weight"),
            ["group", "item"],
        )
        .where(~F.col("large") | (F.col("member") < F.col("other")))
        .groupBy("group", "member", "other", "weight", "other_weight")
        .count()
        .where(F.col("count") >= min_shared_items)
        .drop("group", "count")
        .distinct()
    )
    return edges.select(
        F.stack(
            F.lit(2), "member", "other", "other_weight", "other", "member", "weight"
        )
    )
