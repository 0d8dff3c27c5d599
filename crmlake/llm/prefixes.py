"""The tree of shared beginnings of conversations.

A node stands for all conversations that begin with the same turns, so its turns have to be
processed once for all of them. ``prefix_tree`` lists the nodes with what sharing them saves.

Totals over subtrees come from rolling up bands of depth. Within a band every node hands its
figures to the few ancestors that lie in the same band. The tops of the bands form a tree that
is as many times flatter as a band is high; it is totalled in the same way, and the finished
totals of the tops go to the band above. So no node is copied more often than a band is high,
and the number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.session import stored

#: Depths in a band.
HEIGHT = 8
WORD = r"[^\x20\x09-\x0D]+"
#: Ids in a row of the lists that are hashed; a list has any number of rows.
LISTED = 4096


def running(rows: DataFrame, total: Callable[[str], Column], add: Callable[[Column, Column], Column], value: str) -> DataFrame:
    """``rows`` with ``value`` replaced by its running total in each conversation, along ``at``.

    Rows are in ascending order over the parts ``part``. A part totals its own rows; only the
    conversation that a part begins in the middle of needs the totals of the parts before it.
    """
    here = Window.partitionBy("conv_id", "part").orderBy("at")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(total(value).alias("__sum")).withColumn("__before", total("__sum").over(earlier))
    parts = F.broadcast(parts.where("__before is not null").drop("__sum"))  # a row for each part at most
    rows = rows.withColumn(value, total(value).over(here)).join(parts, ["conv_id", "part"], "left")
    return rows.withColumn(value, add(F.col(value), F.coalesce("__before", F.lit(0)))).drop("__before")


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``words`` of the last text, for each turn.

    ``node`` identifies the turns up to this one. It combines 128 bits of hash of every turn
    and its place.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    said = said.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id",
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.lit(1).cast("long").alias("depth"),
        F.xxhash64(F.lit(1), "role", "text").alias("x"),
        F.xxhash64(F.lit(2), "role", "text").alias("y"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    said = running(stored(said, "turns"), F.sum, lambda a, b: a + b, "depth")
    said = said.withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("depth", "y"))
    said = said.withColumn("own", F.struct("x", "y"))
    for lane in ("x", "y"):
        said = running(said, F.bit_xor, lambda a, b: a.bitwiseXOR(b), lane)
    before = F.struct(*[F.col(lane).bitwiseXOR(F.col("own")[lane]).alias(lane) for lane in ("x", "y")])
    return said.select("conv_id", "depth", F.struct("x", "y").alias("node"), before.alias("parent"), "words")


def subtree_totals(paths: DataFrame, own: DataFrame, deepest: int, height: int = HEIGHT) -> DataFrame:
    """``own`` summed over all nodes of each subtree, its top included.

    ``paths`` has the ``node`` of each conversation at each ``depth``, from 0 to ``deepest``;
    ``own`` has ``node`` and the columns to sum.
    """
    sums = [F.sum(c).alias(c) for c in own.columns if c != "node"]
    # The top of a band also closes the band above, to find whom it hangs below.
    bands = F.array_distinct(F.array(F.expr(f"depth div {height}"), F.expr(f"greatest(depth - 1, 0) div {height}")))
    rows = paths.select("conv_id", "depth", "node", F.explode(bands).alias("band"))
    line = F.collect_list("node").over(Window.partitionBy("conv_id", "band").orderBy("depth"))
    rows = rows.select("node", (F.col("band") == F.expr(f"depth div {height}")).alias("inside"), line.alias("line"))
    lines = stored(rows.groupBy("node", "inside").agg(F.first("line").alias("line")), "lines")

    def handed(figures: DataFrame, inside: bool) -> DataFrame:
        found = figures.join(lines.where(F.col("inside") == inside), "node")
        above = F.col("line") if inside else F.slice("line", 1, F.size("line") - 1)
        return found.select(F.explode(above).alias("node"), *own.columns[1:]).groupBy("node").agg(*sums)

    inside = stored(handed(own, True), "band-totals")
    if deepest < height:
        return inside
    tops = paths.where(f"depth % {height} = 0").withColumn("depth", F.expr(f"depth div {height}"))
    finished = subtree_totals(tops, inside, deepest // height, height)
    return inside.union(handed(finished, False)).groupBy("node").agg(*sums)


def ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of each ``node``, as comma-joined decimals.

    Ids are gathered in short rows, and one row after the other goes through the hash, so a
    node with very many ids needs no memory for them.
    """
    rows = ends.groupBy("node", F.floor(F.col("conv_id") / LISTED).alias("row"))
    rows = rows.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            nodes, found = batch.column("node"), []
            for at, (name, ids) in enumerate(zip(nodes.to_pylist(), batch.column("ids").to_pylist())):
                if name != node:
                    if node is not None:
                        found.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(found, nodes.type)
            kind = nodes.type
        if node is not None:
            yield _digests([(node, state.hexdigest())], kind)

    rows = rows.repartition("node").sortWithinPartitions("node", "row")
    return rows.select("node", "ids").mapInArrow(digest, "node struct<x: long, y: long>, ends_sha256 string")


def _digests(found: list[tuple[dict, str]], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one (the root) included.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may list the ``conv_id`` of all, and so those without turns, which belong to the root
    alone. Turns are ordered by number, a missing number first, equal numbers by role and text;
    repeated rows are repeated turns. A null role or text is empty; rows without a ``conv_id``
    and other columns are ignored. An empty table has no nodes.

    A node is named by its ``depth`` and the smallest ``conv_id`` that begins with it;
    ``parent_conv_id`` names its parent in the same way. ``n_convs`` begin with it,
    ``n_children`` nodes continue it by a turn, and ``n_leaves`` childless nodes lie in its
    subtree. ``saved_tokens`` are the words that need not be processed again in the subtree:
    all but one time of each node's last text. ``ends_sha256`` hashes the ids of the
    conversations that end with it.
    """
    steps = stored(prefixes(turns), "prefixes")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    root = F.expr("named_struct('x', 0L, 'y', 0L)")
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("words"))
    paths = stored(roots.union(steps), "paths")

    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("words").alias("words"))
    nodes = stored(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0]
    totals = subtree_totals(paths, own, deepest or 0)
    ends = ends_hashes(paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
