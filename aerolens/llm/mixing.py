"""Mixing overlapping sources to target weights with a min-cost flow.

Documents are added up by the set of sources they belong to.  A small flow
network then routes each set's words to its sources: a first use of the words
costs nothing, a second one costs 1, a third one 2, so text repeats only where
quotas cannot be met otherwise.  Last, every set's documents are taken in a
seeded random order until its share is used up, and one document evens out the
rest.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.running import running_total
from aerolens.llm.tables import stored

MAX_USES = 3
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: list[int], weights: list[float], cap: int = MAX_USES) -> list[Fraction]:
    """Split the total size by weight, no share above ``cap`` times its own size.

    What a capped source leaves is shared by the others' weights, until no
    share is above its cap.
    """
    left, open_ = Fraction(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    targets = [Fraction(0)] * len(sizes)
    while open_:
        total = sum(Fraction(weights[i]) for i in open_)
        over = [i for i in open_ if left * Fraction(weights[i]) / total > cap * sizes[i]]
        for i in over or open_:
            targets[i] = Fraction(cap * sizes[i]) if over else left * Fraction(weights[i]) / total
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in over]
    return targets


def route(supplies: list[int], members: list[list[int]], quotas: list[int],
          uses: int = MAX_USES) -> list[dict[int, int]]:
    """Words that each set of documents gives to each of its sources, at least cost.

    Set ``p`` has ``supplies[p]`` words and belongs to the sources
    ``members[p]``.  Every round sends flow along the cheapest path that is
    left, also back along earlier flow.
    """
    flow = [dict.fromkeys(m, 0) for m in members]
    used, filled = [0] * len(supplies), [0] * len(quotas)
    while True:
        # The next word of a set costs as much as the uses it has had already.
        cost = {("set", p): used[p] // s for p, s in enumerate(supplies)
                if s and used[p] < uses * s and members[p]}
        before: dict = {}
        queue = sorted(cost, key=cost.get)
        while queue:
            node = queue.pop(0)
            kind, i = node
            near = ([("source", s) for s in members[i]] if kind == "set" else
                    [("set", p) for p in range(len(supplies)) if flow[p].get(i)])
            for other in near:
                if cost[node] < cost.get(other, math.inf):
                    cost[other], before[other] = cost[node], node
                    queue.append(other)
        ends = [(cost["source", s], s) for s, q in enumerate(quotas)
                if filled[s] < q and ("source", s) in cost]
        if not ends:
            return flow
        _, end = min(ends)
        path = [("source", end)]
        while path[-1] in before:
            path.append(before[path[-1]])
        start = path[-1][1]
        amount = min(quotas[end] - filled[end], supplies[start] - used[start] % supplies[start])
        for (_, a), (kind, b) in zip(path[1:], path):
            if kind == "set":
                amount = min(amount, flow[b][a])
        for (_, a), (kind, b) in zip(path[1:], path):
            if kind == "source":
                flow[a][b] += amount
            else:
                flow[b][a] -= amount
        used[start] += amount
        filled[end] += amount


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 5) -> DataFrame:
    """Choose how often each document is used, so that sources meet their targets.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, an array of the names a
    document is listed under (a null name is a source of its own; a null or
    empty array belongs nowhere and is not used).  Sources in code-point order,
    null last, get the given weights in turn.  Returns ``doc_id``, ``sources``,
    ``size`` (words), ``shares`` (per source: name, its ``source_size``, its
    ``target`` and the ``copies`` it takes of the document) and ``taken``
    (words used, repeats counted).  A document is used at most three times; a
    text without words is used 0 times.  The Spark driver holds one row for each distinct
    set of sources, not for documents.
    """
    spark = docs.sparkSession
    sized = stored(docs.where("doc_id is not null").select(
        "doc_id", "sources", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size"), F.coalesce(F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("s")),
                                             {"ignoreNullFields": "false"}), F.lit("")).alias("set")), "sizes")
    sets = [(r["set"], sorted(set(r.sources or []), key=lambda s: (s is None, s)), r["size"]) for r in
            sized.groupBy("set").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"))
            .orderBy("set").collect()]
    names = sorted({s for _, m, _ in sets for s in m}, key=lambda s: (s is None, s))
    sizes = [sum(size for _, m, size in sets if name in m) for name in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))])
    members = [[names.index(s) for s in m] for _, m, _ in sets]
    flow = route([size for *_, size in sets], members, [round(t) for t in targets])

    parts = []
    for (key, _, size), given in zip(sets, flow):
        at, shares = 0, []
        for s, amount in given.items():
            shares.append((names[s], sizes[s], float(targets[s]), at, at + amount))
            at += amount
        parts.append((key, size, at // size if size else 0, shares))
    routed = spark.createDataFrame(parts, "set string, total long, rounds long, parts array<struct<source string, "
                                   "source_size long, target double, low long, high long>>")
    ordered = running_total(sized, "set", F.col("size"), ["doc_id"], seed)
    # A document's uses lie one total apart on a line; each belongs to the share its middle falls in.
    uses_below = lambda bound: F.ceil((bound - F.col("before") - F.col("size") / 2) / F.col("total"))
    shares = F.transform("parts", lambda p: F.struct(
        p["source"].alias("source"), p["source_size"].alias("source_size"), p["target"].alias("target"),
        F.when(F.col("size") > 0, F.greatest(uses_below(p["high"]), F.lit(0))
               - F.greatest(uses_below(p["low"]), F.lit(0))).otherwise(0).cast("long").alias("copies")))
    used = stored(ordered.join(F.broadcast(routed), "set").withColumn("shares", shares), "uses")
    return (_closer(used).withColumn("taken", F.col("size") * _copies())
            .select("doc_id", "sources", "size", "shares", "taken"))


def _copies() -> Column:
    return F.aggregate("shares", F.lit(0).cast("long"), lambda total, s: total + s["copies"])


def _closer(used: DataFrame) -> DataFrame:
    """Use one document of each set once more or once less if that comes closer to the quota.

    Whole documents miss a quota by up to half a document; the one whose size
    is nearest to the miss makes up for most of it.  Only a set's last share
    changes, so no other source is affected.
    """
    last = F.size("shares") - 1
    quota = F.get("parts", last)["high"] - F.get("parts", last)["low"]
    share = F.get("shares", last)["copies"]
    missed = used.groupBy("set").agg((F.first(quota) - F.sum(F.col("size") * share)).alias("miss"))
    change = (F.when((_copies() <= F.col("rounds")) & (F.col("rounds") < MAX_USES), 1)
              .when((_copies() > F.col("rounds")) & (share > 0), -1))
    best = (used.where("size > 0").join(F.broadcast(missed), "set").withColumn("change", change)
            .where("change is not null and abs(miss - change * size) < abs(miss)")
            .groupBy("set").agg(F.min(F.struct(F.abs(F.expr("miss - change * size")).alias("left"),
                                               F.col("doc_id").alias("doc"), "change")).alias("best"))
            .select("set", "best.doc", "best.change"))
    added = F.when(F.col("doc_id") == F.col("doc"), F.col("change")).otherwise(0)
    return used.join(F.broadcast(best), "set", "left").withColumn("shares", F.transform(
        "shares", lambda s, i: s.withField("copies", s["copies"] + F.when(i == last, added).otherwise(0))))
