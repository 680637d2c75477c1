"""Placing documents on shards with a weighted hash tree.

The tree has regions, racks and shards.  At each level a document draws
``-ln(u) / weight`` for every child, with ``u`` from a hash of the document's
id and the child's name, and goes down the child with the least draw.  A
child's draw depends on nothing else, so when a weight changes, documents move
only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.running import running_total
from aerolens.llm.tables import stored, texts_of

#: A subtree: a shard's number and weight, or a name and its children.
Tree = dict[str, "Tree | tuple[int, float]"]


def shard_tree(shards: int, built: int = 8, racks: int = 2, regions: int = 2) -> Tree:
    """The first ``built`` shards spread over regions and racks, and those added since.

    Every added shard has a region of its own, so no other subtree's weight changes
    and documents move only to the new shard.
    """
    tree: Tree = {}
    for shard in range(min(shards, built)):
        region = tree.setdefault(f"region{shard % regions}", {})
        rack = region.setdefault(f"rack{shard // regions % racks}", {})
        rack[f"shard{shard}"] = (shard, 1.0)
    for shard in range(built, shards):
        tree = grown(tree, shard)
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own."""
    return tree | {f"region-of-{shard}": {"rack0": {f"shard{shard}": (shard, weight)}}}


def _weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def place(key: Column, tree: Tree | tuple[int, float], path: str = "") -> Column:
    """The shard that a key descends to, as one built-in expression."""
    if isinstance(tree, tuple):
        return F.lit(tree[0])
    children = sorted((name, node) for name, node in tree.items() if _weight(node) > 0)
    if len(children) == 1:
        return place(key, children[0][1], f"{path}/{children[0][0]}")
    draws = []
    for index, (name, node) in enumerate(children):
        uniform = (F.xxhash64(F.lit(f"{path}/{name}"), key) / F.lit(2.0**64)) + F.lit(0.5 + 2.0**-53)
        draws.append(F.struct((-F.log(uniform) / F.lit(_weight(node))).alias("draw"),
                              F.lit(index).alias("child")))
    child = F.array_min(F.array(*draws))["child"]
    chosen = F.lit(None).cast("int")
    for index, (name, node) in enumerate(children):
        chosen = F.when(child == index, place(key, node, f"{path}/{name}")).otherwise(chosen)
    return chosen


def assign_shards(docs: DataFrame, shards: int, built: int = 8) -> DataFrame:
    """Place every document on one of ``shards`` shards by its id.

    ``built`` is the number of shards that the documents were first placed on, if that
    was less than ``shards``; it stays the same when shards are added.

    ``docs`` has a ``doc_id`` and ``text``.  Returns ``doc_id``, ``size``
    (UTF-8 bytes plus one; a null text has none), ``text_crc32`` (null text:
    of no bytes), ``shard``, ``slot`` (position in the shard, from 0 without
    gaps) and ``grown_shard`` (the place when one more shard is added).  Equal
    ids share a shard.
    """
    tree = shard_tree(shards, built)
    raw = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    placed = texts_of(docs).select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), grown(tree, shards)).alias("grown_shard"))
    return (running_total(stored(placed, "shards"), "shard", F.lit(1), ["doc_id"])
            .select("doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"),
                    "grown_shard"))
