"""Place documents on shards by weighted hash draws down a tree of regions and racks.

At each level every child draws a pseudo-random number from the document's key
and the child's name, scaled by the child's weight, and the smallest draw wins.
A child's draw depends on nothing but the key, its name and its weight, so a
change of weights moves documents only into or out of the subtrees that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A level maps the name of each child to its weight and, unless it is a shard, its children.
Tree = dict[str, "tuple[float, Tree] | int"]

#: Parts into which each shard is dealt by hash to number its rows in parallel.
PARTS = 1024


def even_tree(shards: int, racks: int = 4, per_rack: int = 4) -> Tree:
    """Regions of ``racks`` racks with ``per_rack`` shards of equal weight.

    Shards beyond the last whole region have regions of their own.  A tree in
    use grows by ``with_new_shard``, not by a larger even tree, which would group
    its shards anew.
    """
    tree: Tree = {}
    whole = shards // (racks * per_rack)
    for region in range(whole):
        first = region * racks * per_rack
        tree[f"region{region}"] = (float(racks * per_rack), {
            f"rack{rack}": (float(per_rack), {f"shard{s}": s for s in range(first + rack * per_rack, first + (rack + 1) * per_rack)})
            for rack in range(racks)
        })
    for s in range(whole * racks * per_rack, shards):
        tree[f"single{s}"] = (1.0, {"rack0": (1.0, {f"shard{s}": s})})
    return tree


def _shards(tree: Tree) -> int:
    return sum(1 if isinstance(child, int) else _shards(child[1]) for child in tree.values())


def with_new_shard(tree: Tree) -> Tree:
    """The tree with one more shard, in a region of its own.

    No other subtree changes its weight, so the new shard takes documents only
    into itself, whatever the tree was.
    """
    new = _shards(tree)
    return tree | {f"single{new}": (1.0, {"rack0": (1.0, {f"shard{new}": new})})}


def _draw(key: Column, path: str, weight: float) -> Column:
    """Exponential draw with rate ``weight``: the smallest of several wins by weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(path), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(weight)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """Shard number of a key; a null key is drawn like any other value."""
    children = []
    for name, child in sorted(tree.items()):
        weight, below = (1.0, F.lit(child)) if isinstance(child, int) else (child[0], shard_of(key, child[1], f"{path}/{name}"))
        children.append((_draw(key, f"{path}/{name}", weight), below))
    if len(children) == 1:
        return children[0][1]
    best = F.least(*[draw for draw, _ in children])
    chosen = F.lit(None).cast("int")
    for draw, below in reversed(children):
        chosen = F.when(draw == best, below).otherwise(chosen)
    return chosen


def numbered(rows: DataFrame, shard: str, slot: str, *order: str) -> DataFrame:
    """Add ``slot``: the rows of each shard counted from 0 without gaps.

    A shard's rows are numbered in hashed parts, each starting where the parts
    before it end, so no task sees a whole shard.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(shard, "_part").agg(F.count("*").alias("_n")).select(
        shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order))
    return dealt.join(starts, [shard, "_part"]).withColumn(slot, F.col("_start") + within - 1).drop("_part", "_start")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for ``docs`` (doc_id, text).

    ``shard`` follows from doc_id and ``tree`` alone, ``grown_shard`` from doc_id
    and ``grown``.  ``size`` is the text's UTF-8 bytes plus 1.  A null text counts
    as empty; repeated rows share a shard and have slots of their own; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"), shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return numbered(rows, "shard", "slot", "doc_id", "text_crc32").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
