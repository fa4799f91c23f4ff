"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to it.

Rows of a group (such as a language) are the leaves of a tree, in the order of their keys; the groups' roots are in
turn the leaves of the tree that ends in the dataset's root. The digest of a parent is the SHA-256 of its children's
digests as hexadecimal text, one after the other.

A parent keeps a copy of its hash state from before each child. To see what the root would be if a row were changed,
each parent on the way up resumes the state that belongs to the child's place, and takes only the new digest and the
siblings to its right.

Trees are cut into blocks of ``height`` levels. Spark builds the blocks of a layer side by side, then the layer
above from their roots, so a task never holds more than one block, however large a group is. On the way back down
each block gets the siblings of its path to the root, and folds all its rows.

Defined results: null is a group of its own, before all others. Rows that repeat a key are ordered by their digest. An
empty table gives no rows. Input columns with the output's names are replaced.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.llm.common import stored

ARITY = 2

PATH = "array<struct<left:string,right:string>>"
PATHS = f"tree string, position long, path {PATH}"


def field_text(value: Column) -> Column:
    """A value as ``bytes:value``, so that neighbouring fields cannot be confused; null is ``-``."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*fields: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, fields)), 256)


class Block:
    """A part of a tree: its nodes by level, and each parent's hash states from before each of its children."""

    def __init__(self, leaves: list[str], height: int | None) -> None:
        """``height`` is None for a whole tree, which ends where one node is left."""
        self.levels: list[tuple[list[bytes], list[list]]] = []
        nodes = [leaf.encode() for leaf in leaves]
        while len(nodes) > 1 if height is None else len(self.levels) < height:
            parents, states = [], []
            for start in range(0, len(nodes), ARITY):
                state, before = sha256(), []
                for child in nodes[start:start + ARITY]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
                states.append(before)
            self.levels.append((nodes, states))
            nodes = parents
        self.root = nodes[0].decode()

    def fold(self, slot: int, digest: bytes) -> bytes:
        """The block's root if the leaf at ``slot`` had this digest."""
        for nodes, states in self.levels:
            parent, child = divmod(slot, ARITY)
            state = states[parent][child].copy()
            state.update(b"".join([digest, *nodes[slot + 1:(parent + 1) * ARITY]]))
            digest, slot = state.hexdigest().encode(), parent
        return digest

    def path(self, slot: int) -> list[dict[str, str]]:
        """Siblings to the left and to the right of each node from the leaf at ``slot`` up to the block's root."""
        steps = []
        for nodes, _ in self.levels:
            parent = slot // ARITY
            steps.append({"left": b"".join(nodes[parent * ARITY:slot]).decode(),
                          "right": b"".join(nodes[slot + 1:(parent + 1) * ARITY]).decode()})
            slot = parent
        return steps


def _block_of(nodes: pa.Table, height: int) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("position")
    return nodes, Block(nodes["digest"].to_pylist(), None if nodes["n_nodes"][0].as_py() <= ARITY ** height else height)


def _block_root(nodes: pa.Table, height: int) -> pa.Table:
    """The node that stands for one block in the layer above."""
    nodes, block = _block_of(nodes, height)
    size = ARITY ** height
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // size],
                     "n_nodes": [-(-nodes["n_nodes"][0].as_py() // size)], "digest": [block.root]})


def _node_paths(nodes: pa.Table, height: int) -> pa.Table:
    """Path to the dataset's root of each node of one block."""
    nodes, block = _block_of(nodes, height)
    above = nodes["path"][0].as_py()
    return pa.table({"tree": nodes["tree"], "position": nodes["position"],
                     "path": pa.array([block.path(slot) + above for slot in range(len(nodes))],
                                      pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))})


def _fold_rows(nodes: pa.Table, height: int) -> pa.Table:
    """Siblings of each row of one block, and the dataset's root with the row's replacement in its place."""
    nodes, block = _block_of(nodes, height)
    above = nodes["path"][0].as_py()
    resumed = [(sha256(step["left"].encode()), step["right"].encode()) for step in above]
    siblings, roots = [], []
    for slot, digest in enumerate(nodes["replacement"].to_pylist()):
        digest = block.fold(slot, digest.encode())
        for state, right in resumed:
            state = state.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        roots.append(digest.decode())
        siblings.append("".join([step["left"] + step["right"] for step in block.path(slot) + above]))
    return nodes.drop_columns(["position", "n_nodes", "path", "digest", "replacement"]).append_column(
        "siblings", pa.array(siblings)).append_column("folded_root", pa.array(roots))


def _with_positions(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position`` in the row's tree, from 0, and ``n_nodes``, the size of the tree.

    Rows are dealt out by ranges, so a large tree is spread over tasks; only the counts by task are summed up.
    """
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("_place", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_place", 33).alias("_task")  # the upper bits number the task, the lower ones its rows
    tree = Window.partitionBy("tree")
    parts = (ordered.groupBy("tree", task).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
             .select("tree", "_task", F.sum("_rows").over(tree).alias("n_nodes"),
                     (F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows") - F.col("_first")).alias("_shift")))
    return (ordered.withColumn("_task", task).join(parts, ["tree", "_task"])
            .withColumn("position", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift"))


class _Trees:
    """Trees over nodes (tree, position, n_nodes, digest), in blocks of ``height`` levels."""

    def __init__(self, height: int) -> None:
        self.height = height

    def _each_block(self, nodes: DataFrame, work, schema) -> DataFrame:
        height = self.height
        return (nodes.groupBy("tree", F.floor(F.col("position") / ARITY ** height).alias("block"))
                .applyInArrow(lambda block: work(block, height), schema))

    def layers(self, nodes: DataFrame) -> list[DataFrame]:
        """The nodes, the roots of their blocks, and so on to one root for each tree."""
        found = [nodes.select("tree", "position", "n_nodes", "digest")]
        size = nodes.agg(F.max("n_nodes")).first()[0] or 0
        while size > 1 or len(found) == 1:
            found.append(stored(self._each_block(found[-1], _block_root, "tree string, position long, n_nodes long, digest string"), "tree"))
            size = -(-size // ARITY ** self.height)
        return found

    def _below(self, nodes: DataFrame, paths: DataFrame) -> DataFrame:
        """Nodes with the path of their block."""
        block = F.floor(F.col("position") / ARITY ** self.height)
        return nodes.withColumn("_block", block).join(paths.withColumnRenamed("position", "_block"), ["tree", "_block"]).drop("_block")

    def descend(self, layers: list[DataFrame], paths: DataFrame, work, schema, nodes: DataFrame | None = None) -> DataFrame:
        """``work`` on each block of the lowest layer, or of ``nodes`` in its place, given the paths of the highest."""
        for layer in layers[-2:0:-1]:
            paths = stored(self._each_block(self._below(layer, paths), _node_paths, PATHS), "paths")
        return self._each_block(self._below(nodes or layers[0], paths), work, schema)


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", replacement: str | None = None, height: int = 12) -> DataFrame:
    """Add to each row its group's ``subroot``, the dataset's ``root``, its proof and the root recomputed from it.

    ``leaf`` names the column of row digests. ``siblings`` is the text of the digests beside the row's way to the root,
    from the leaf up and left to right. ``folded_root`` is what the root becomes if the row's digest is the one in the
    column ``replacement`` (where null, and by default, its own).
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "siblings", "folded_root")]
    leaves = _with_positions(stored(rows.select(
        F.struct(*kept).alias("row"), F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit("")).alias("tree"),
        F.col(key).alias("_key"), F.col(leaf).alias("digest"),
        F.coalesce(F.col(replacement or leaf), F.col(leaf)).alias("replacement")), "leaves"), "_key", "digest").drop("_key")
    trees = _Trees(height)
    group_layers = trees.layers(leaves)
    subroots = _with_positions(group_layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    top_layers = trees.layers(subroots)
    summit = top_layers[-1].select("tree", "position", F.array().cast(PATH).alias("path"))
    to_root = trees.descend(top_layers, summit, _node_paths, PATHS)
    groups = stored(subroots.select("group", "position", "digest").join(to_root.drop("tree"), "position")
                    .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
                            F.col("digest").alias("subroot")), "group_roots")
    folded = trees.descend(group_layers, groups.drop("subroot"), _fold_rows,
                           leaves.select("row", "tree").schema.add("siblings", "string").add("folded_root", "string"), leaves)
    root = top_layers[-1].first()
    return (folded.join(groups.select("tree", "subroot"), "tree")
            .select("row.*", "subroot", F.lit(root and root.digest).alias("root"), "siblings", "folded_root"))
