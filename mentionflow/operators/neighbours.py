"""What handles have in common: shared audiences, and contacts of contacts.

Both count paths of two steps.  Handles with very many contacts would bring so
many paths that they grow with the square of the table, so what they add is
counted from lists of these few handles instead.  The paths of other handles
that stand in the middle of many are dealt out over as many groups as they
fill.  No path is left out of a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.operators.edges import simple_edges
from mentionflow.plans.workspace import Workspace

#: Row pairs that one group of a join makes at most, about.
PAIRS_PER_GROUP = 1 << 20
#: Contacts from which on a handle is too busy to bring all of them together.
BUSY = 1000


def join_in_groups(left: DataFrame, right: DataFrame, keys: list[str], pairs_per_group: int = PAIRS_PER_GROUP) -> DataFrame:
    """Inner join on ``keys`` in which keys with many pairs of rows are split over groups.

    A key's ``left`` rows are dealt to the groups by a hash of the whole row;
    its ``right`` rows go to every group.
    """
    n, m = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")), right.groupBy(*keys).agg(F.count(F.lit(1)).alias("__m"))
    groups = n.join(m, keys).select(*keys, F.least(
        F.col("__n"), F.ceil(F.col("__n") * F.col("__m") / F.lit(float(pairs_per_group)))).cast("int").alias("__groups"))
    dealt = left.join(groups, keys).withColumn("__group", F.pmod(F.xxhash64(*left.columns), "__groups").cast("int")).drop("__groups")
    copied = right.join(groups, keys).withColumn("__group", F.explode(F.sequence(F.lit(0), F.col("__groups") - 1))).drop("__groups")
    return dealt.join(copied, [*keys, "__group"]).drop("__group")


def recommendations(edges: DataFrame, k: int = 10, pairs_per_group: int = PAIRS_PER_GROUP, busy: int = BUSY) -> DataFrame:
    """``node, suggestion, n_common``: for each handle the ``k`` best of its contacts' contacts.

    ``n_common`` counts the handle's contacts that mention the suggestion; ties
    go to the first in binary order.  The handle itself and those it already
    mentions are never suggested.  Handles without any candidate have no row.

    Contacts with ``busy`` or more contacts of their own aren't followed for
    each handle.  They are added to the counts of candidates found otherwise;
    the best of those that only they mention are the same for all handles with
    the same busy contacts.
    """
    ws = Workspace.fresh(edges.sparkSession, "suggestions")
    pairs = simple_edges(edges)
    often = ws.keep("busy", pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= busy).select(F.col("src").alias("hub")))
    through = pairs.join(often, pairs["dst"] == often["hub"], "left").select(F.col("src").alias("node"), F.col("dst").alias("via"), "hub")
    lists = pairs.join(often, pairs["src"] == often["hub"], "left").select(F.col("src").alias("via"), F.col("dst").alias("suggestion"), "hub")
    handles = ws.keep("handles", through.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("hub")).alias("hubs")))
    heard = ws.keep("heard", lists.groupBy("suggestion").agg(F.sort_array(F.collect_list("hub")).alias("by")))

    first = through.where("hub is null").drop("hub").join(handles.drop("n"), "node")
    second = lists.where("hub is null").drop("hub").join(heard, "suggestion")
    counted = join_in_groups(first, second, ["via"], pairs_per_group).where("node <> suggestion").select(
        "node", "suggestion", F.size(F.array_intersect("hubs", "by")).alias("more")).groupBy("node", "suggestion").agg(
            (F.count(F.lit(1)) + F.max("more")).alias("n_common"))
    known = pairs.select(F.col("src").alias("node"), F.col("dst").alias("suggestion"))

    def best(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("node").orderBy(F.desc("n_common"), "suggestion")
        return (rows.join(known, ["node", "suggestion"], "left_anti").withColumn("__place", F.row_number().over(order))
                .where(F.col("__place") <= k).drop("__place"))

    # a candidate of both kinds has its full count in the first
    both = best(counted).union(best(_of_busy_contacts(handles, heard, k)))
    order = Window.partitionBy("node").orderBy(F.desc("n_common"), "suggestion")
    return (both.groupBy("node", "suggestion").agg(F.max("n_common").alias("n_common"))
            .withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= k).drop("__place"))


def _of_busy_contacts(handles: DataFrame, heard: DataFrame, k: int) -> DataFrame:
    """``node, suggestion, n_common``: the first candidates of each handle by its busy contacts alone.

    There are ``k`` more than the handle can have to leave out, which are its
    ``n`` contacts and itself.  Candidates that the same busy handles mention
    have the same count, so they are ranked as one group.
    """
    # rounded up to a power of two, so that few lengths of list are made
    length = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n") + k + 1))).cast("long")
    asking = handles.where(F.size("hubs") > 0).select("node", "hubs", length.alias("length"))
    groups = heard.where(F.size("by") > 0)
    sizes = groups.groupBy("by").agg(F.count(F.lit(1)).alias("size"))
    met = (asking.select("hubs", "length").distinct().withColumn("hub", F.explode("hubs"))
           .join(sizes.withColumn("hub", F.explode("by")), "hub")
           .groupBy("hubs", "length", "by").agg(F.count(F.lit(1)).alias("n_common"), F.first("size").alias("size")))
    better = Window.partitionBy("hubs", "length").orderBy(F.desc("n_common")).rangeBetween(Window.unboundedPreceding, -1)
    needed = met.withColumn("better", F.coalesce(F.sum("size").over(better), F.lit(0))).where("better < length").drop("better", "size")
    members = groups.withColumn("at", F.row_number().over(Window.partitionBy("by").orderBy("suggestion")))
    ranked = Window.partitionBy("hubs", "length").orderBy(F.desc("n_common"), "suggestion")
    lists = (needed.join(members, "by").where("at <= length").withColumn("place", F.row_number().over(ranked))
             .where("place <= length").select("hubs", "length", "suggestion", "n_common"))
    return asking.join(lists, ["hubs", "length"]).where("node <> suggestion").select("node", "suggestion", "n_common")


def audience_overlap(edges: DataFrame, min_shared: int = 3, min_overlap: float = 0.2,
                     pairs_per_group: int = PAIRS_PER_GROUP, busy: int = BUSY) -> DataFrame:
    """``user_a, user_b, n_shared, overlap``: pairs of handles mentioned by the same people.

    ``overlap`` is the share of the joint audience that mentions both.  Every
    pair that meets both bounds is listed, with ``user_a < user_b``.

    Audiences meet through each fan they share, except through fans with
    ``busy`` or more contacts: those are listed with each audience and compared
    only for pairs that can still meet the bounds.  A pair without any other
    shared fan must share so many busy ones that one of them is left after each
    audience has put aside its busiest, one fewer than it must share with
    anybody; such pairs meet through the fans that are left.
    """
    ws = Workspace.fresh(edges.sparkSession, "audiences")
    pairs = simple_edges(edges).select(F.col("src").alias("fan"), F.col("dst").alias("user"))
    often = pairs.groupBy("fan").agg(F.count(F.lit(1)).alias("links")).where(F.col("links") >= busy)
    fans = ws.keep("fans", pairs.join(often, "fan", "left"))
    listed = F.sort_array(F.collect_list(F.when(F.col("links").isNotNull(), F.struct("links", "fan"))), asc=False)["fan"]
    audiences = ws.keep("audiences", fans.groupBy("user").agg(F.count(F.lit(1)).alias("size"), listed.alias("busy"))
                        .where(F.col("size") >= min_shared).withColumn("id", F.monotonically_increasing_id()))
    sizes = audiences.select("user", "id", F.size("busy").alias("n_busy"), (F.col("size") - F.size("busy")).alias("n_others"))
    others = ws.keep("others", fans.where("links is null").join(sizes, "user").drop("user", "links"))
    least_shared = F.greatest(F.lit(min_shared), F.ceil(min_overlap * F.col("size") - 1e-6)).cast("int")
    left = audiences.select(F.explode(F.slice("busy", least_shared, F.size("busy") + 1)).alias("fan"), "user").join(sizes, "user").drop("user")

    def named(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("fan", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "n_busy", "n_others")))

    n_busy, n_others = (F.least(f"low_{c}", f"high_{c}") for c in ("n_busy", "n_others"))
    both = F.col("low_n_busy") + F.col("low_n_others") + F.col("high_n_busy") + F.col("high_n_others")
    # shared fans that a pair needs besides the busy ones
    needed = F.greatest(F.lit(min_shared), F.ceil(min_overlap / (1 + min_overlap) * both - 1e-6)) - n_busy

    def met(rows: DataFrame, n: int) -> DataFrame:
        return rows.where((F.col("low_id") < F.col("high_id")) & (needed <= n_others)).select(
            F.col("low_id").alias("low"), F.col("high_id").alias("high"), needed.alias("needed"), F.lit(n).alias("n"))

    through = met(named(others, "low").join(named(others, "high"), "fan"), 1).union(
        met(join_in_groups(named(left, "low"), named(left, "high"), ["fan"], pairs_per_group), 0))
    close = through.groupBy("low", "high", "needed").agg(F.sum("n").alias("n")).where("n >= needed")
    a, b = (audiences.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("user", "size", "busy")))
            for side in ("low", "high"))
    shared = close.join(a, "low").join(b, "high").withColumn("n_shared", F.col("n") + F.size(F.array_intersect("low_busy", "high_busy")))
    overlap = F.col("n_shared") / (F.col("low_size") + F.col("high_size") - F.col("n_shared"))
    return shared.select(F.least("low_user", "high_user").alias("user_a"), F.greatest("low_user", "high_user").alias("user_b"), "n_shared",
                         overlap.alias("overlap")).where((F.col("n_shared") >= min_shared) & (F.col("overlap") >= min_overlap))
