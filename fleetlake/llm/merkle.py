"""Merkle manifest of a dataset: a hash tree for each group of rows, and one over the groups.

Trees are cut into aligned subtrees of a fixed height, each stored as one row.
Inside a row the nodes lie in van Emde Boas order: a subtree is split at half
its height, its top stored first and then each bottom part, and so on within
the parts.  Where a node lies follows from its depth and place alone.  The
roots of the stored subtrees are the leaves of the next layer.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import small
from .common import ranked, saved

#: Children of a node.
ARITY = 16
#: Steps from the leaves of a stored subtree to its root; it has up to 4,096 leaves.
HEIGHT = 3
LEAVES = ARITY ** HEIGHT
DIGEST_BYTES = 32


def digest(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or as ``-`` where it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def subtree_size(depths: int) -> int:
    """Nodes of a complete subtree with so many depths."""
    return (ARITY ** depths - 1) // (ARITY - 1)


def address(depth: int, place: np.ndarray, depths: int) -> np.ndarray:
    """Where the nodes at ``depth`` (0: root) and ``place`` of a subtree with so many depths are stored."""
    if depths == 1:
        return np.zeros_like(place)
    top = depths // 2
    if depth < top:
        return address(depth, place, top)
    below = ARITY ** (depth - top)
    return subtree_size(top) + place // below * subtree_size(depths - top) + address(depth - top, place % below, depths - top)


def build_subtree(leaves: list[str], height: int) -> bytes:
    """The nodes above (and with) up to ``ARITY ** height`` leaves, stored in van Emde Boas order."""
    nodes = np.zeros((subtree_size(height + 1), DIGEST_BYTES), dtype=np.uint8)
    for depth in range(height, -1, -1):
        stored = np.frombuffer(bytes.fromhex("".join(leaves)), dtype=np.uint8).reshape(-1, DIGEST_BYTES)
        nodes[address(depth, np.arange(len(leaves)), height + 1)] = stored
        leaves = depth and [sha256("".join(leaves[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(leaves), ARITY)]
    return nodes.tobytes()


def siblings(nodes: bytes, leaves: int, height: int) -> list[tuple[int, str]]:
    """For each step up from the leaves of a stored subtree: how many nodes it starts from, and their digests in order."""
    table = np.frombuffer(nodes, dtype=np.uint8).reshape(-1, DIGEST_BYTES)
    steps = []
    for depth in range(height, 0, -1):
        steps.append((leaves, table[address(depth, np.arange(leaves), height + 1)].tobytes().hex()))
        leaves = -(-leaves // ARITY)
    return steps


def proof(steps: list[tuple[int, str]], place: int) -> list[tuple[str, str]]:
    """For each step up from the leaf at ``place``: the digests of its siblings before and after it."""
    found = []
    for count, digests in steps:
        first = place // ARITY * ARITY
        last = min(first + ARITY, count)
        found.append((digests[64 * first:64 * place], digests[64 * (place + 1):64 * last]))
        place //= ARITY
    return found


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings on its way up."""
    for before, after in path:
        leaf = sha256((before + leaf + after).encode()).hexdigest()
    return leaf


PATH = "array<struct<before: string, after: string>>"
SUBTREE = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("total", pa.int64()), ("leaves", pa.int32()),
                     ("height", pa.int32()), ("root", pa.string()), ("nodes", pa.binary())])
PATHS = pa.schema([("tree", pa.int64()), ("place", pa.int64()),
                   ("path", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])


def place_leaves(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (the groups numbered in order, null first), ``place`` in it by ``order``, and ``total`` rows there."""
    placed = saved(ranked(rows, [group, *order], "_rank"))
    groups = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("total"))
    trees = small(saved(ranked(groups, ["_first"], "tree")))
    return (placed.join(trees, F.col(group).eqNullSafe(F.col("_group")))
            .select(*rows.columns, "tree", (F.col("_rank") - F.col("_first")).alias("place"), "total"))


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Stored subtrees of every tree, one table for each layer from the leaves up.

    ``leaves`` has ``tree``, ``place`` (gapless from 0), ``digest`` and
    ``total``, the number of leaves of the tree.  A tree's root is that of the
    only block in its topmost layer, where ``total`` is at most ``LEAVES``.
    """
    def run(key, table):
        (tree, block), total = (k.as_py() for k in key), table["total"][0].as_py()
        digests = table.sort_by("place")["digest"].to_pylist()
        height = HEIGHT
        if total <= LEAVES:
            height = next(h for h in range(HEIGHT + 1) if ARITY ** h >= total)
        nodes = build_subtree(digests, height)
        row = (tree, block, total, len(digests), height, nodes[:DIGEST_BYTES].hex(), nodes)
        return pa.table([[value] for value in row], schema=SUBTREE)

    layers = []
    while True:
        blocks = leaves.withColumn("block", F.floor(F.col("place") / LEAVES).cast("long"))
        layers.append(saved(blocks.groupBy("tree", "block").applyInArrow(
            run, "tree long, block long, total long, leaves int, height int, root string, nodes binary")))
        leaves = layers[-1].where(F.col("total") > LEAVES).select(
            "tree", F.col("block").alias("place"), F.col("root").alias("digest"),
            F.ceil(F.col("total") / LEAVES).cast("long").alias("total"))
        if leaves.isEmpty():
            return layers


def tree_roots(layers: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    tops = [layer.where(F.col("total") <= LEAVES).select("tree", "root") for layer in layers]
    return tops[0] if len(tops) == 1 else tops[0].union(tree_roots(layers[1:]))


def leaf_paths(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, place, path) of every leaf of the stored subtrees ``blocks``, given the ``path`` of each one's root."""
    def run(key, table):
        block = table.to_pylist()[0]
        steps = siblings(block["nodes"], block["leaves"], block["height"])
        rest = [(p["before"], p["after"]) for p in block["path"]]
        found = [[{"before": a, "after": b} for a, b in proof(steps, place) + rest] for place in range(block["leaves"])]
        return pa.table([[block["tree"]] * len(found), [block["block"] * LEAVES + place for place in range(len(found))], found], schema=PATHS)

    return blocks.join(paths, ["tree", "block"]).groupBy("tree", "block").applyInArrow(run, f"tree long, place long, path {PATH}")


def block_paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, block, path): the siblings on the way up from the root of each lowest subtree.

    ``above`` has the ``path`` from each ``tree``'s own root on.
    """
    found = None
    for layer in reversed(layers):
        tops = layer.where(F.col("total") <= LEAVES).select("tree", "block").join(above, "tree").select("tree", "block", "path")
        found = saved(tops if found is None else tops.union(leaf_paths(upper, found)))
        upper = layer
    return found


def check_claims(claims: DataFrame, layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """``claims`` with ``proof_sha256``, the hash of all siblings up to the last root, and ``folded_root``.

    ``claims`` has the ``tree`` and ``place`` of a leaf and the digest that is ``claimed`` to be there.
    """
    def run(key, rows, blocks):
        block = blocks.to_pylist()[0]
        steps = siblings(block["nodes"], block["leaves"], block["height"])
        rest = [(p["before"], p["after"]) for p in block["path"]]
        hashes, roots = [], []
        for place, claimed in zip(rows["place"].to_pylist(), rows["claimed"].to_pylist()):
            path = proof(steps, place % LEAVES) + rest
            hashes.append(sha256("".join(a + b for a, b in path).encode()).hexdigest())
            roots.append(fold(claimed, path))
        return (rows.drop_columns("block").append_column("proof_sha256", pa.array(hashes, pa.string()))
                .append_column("folded_root", pa.array(roots, pa.string())))

    rows = claims.withColumn("block", F.floor(F.col("place") / LEAVES).cast("long"))
    # Blocks without a claim are left out.
    lowest = layers[0].join(paths, ["tree", "block"]).join(rows.select("tree", "block").distinct(), ["tree", "block"], "left_semi")
    schema = claims.withColumns({"proof_sha256": F.lit(""), "folded_root": F.lit("")}).schema
    return rows.groupBy("tree", "block").cogroup(lowest.groupBy("tree", "block")).applyInArrow(run, schema)


def verify_rows(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", claimed: str = "claimed") -> DataFrame:
    """Build the manifest of ``rows`` from the digests in ``leaf``, and check the digests in ``claimed`` against it.

    Returns ``rows`` with ``subroot`` (of the row's group), ``root`` (of all),
    ``proof_sha256``, ``folded_root`` and ``verified``.  Rows of a group are
    leaves in ascending ``order``; a null group comes first.  Repeated rows
    are leaves of their own.  An empty table gives an empty result.
    """
    placed = saved(place_leaves(rows, group, order))
    layers = build_trees(placed.select("tree", "place", "total", F.col(leaf).alias("digest")))
    subroots = saved(tree_roots(layers))
    tops = build_trees(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"),
                                       F.lit(subroots.count()).cast("long").alias("total")))
    root = tree_roots(tops).first()
    whole = subroots.sparkSession.range(1).select(F.lit(0).cast("long").alias("tree"), F.array().cast(PATH).alias("path"))
    # The groups' roots are leaves of the last tree: their ways up continue those of the rows.
    above = leaf_paths(tops[0], block_paths(tops, whole)).select(F.col("place").alias("tree"), "path")
    claims = placed.select(F.struct(*rows.columns).alias("row"), "tree", "place", F.col(claimed).alias("claimed"))
    found = check_claims(claims, layers, block_paths(layers, above)).join(small(subroots.withColumnRenamed("root", "subroot")), "tree")
    last = F.lit(root["root"] if root else None).cast("string")
    return found.select("row.*", "subroot", last.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == last).alias("verified"))
