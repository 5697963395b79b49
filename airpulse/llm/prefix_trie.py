"""A trie of conversations: which ones begin alike, for how long, and what sharing that saves.

Every turn gets an id of fixed length, so a conversation is a string of ids. Conversations are
dealt to containers by their first turn. A container with too many turns bursts: it is dealt
anew by the next turn after the beginning that all its conversations share. The containers
left are small; each is sorted and swept once, which puts every node's conversations side by
side. The few nodes above the containers are added up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpulse.llm.frames import WORD
from airpulse.session import checkpoint_root, new_work_dir

# A turn's id: the MD5 of its role and text, then the number of words in the text as four bytes.
TURN = 20
# Turns in a container at most, unless one conversation alone has more.
CONTAINER_TURNS = 100_000

NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ending string, path binary")
NO_ENDINGS = hashlib.sha256().hexdigest()


def _turns() -> Column:
    """How many turns a path has."""
    return (F.octet_length("path") / TURN).cast("int")


def _beginning(turns: Column) -> Column:
    return F.substring("path", F.lit(1), turns * TURN)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: each conversation as the ids of its turns, in the order of ``turn``.

    ``path`` is binary, ``TURN`` bytes a turn, and has to fit into a task's memory.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0")
    turn_id = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)), words)
    # Null comes first, as does its missing place.
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"])
    paths = (turns.where("conv_id is not null")
             .select(F.col("conv_id").cast("long"), F.struct("turn", turn_id.alias("id")).alias("turn"))
             .groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path")))
    if conversations is None:
        return paths
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _shared_turns(low: pd.Series, high: pd.Series) -> pd.Series:
    def shared(a: bytes, b: bytes) -> int:
        n = min(len(a), len(b))
        differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
        return int(differ[0] if len(differ) else n) // TURN
    return pd.Series([shared(a, b) for a, b in zip(low, high)], dtype="int32")


def fill_containers(paths: DataFrame, most_turns: int) -> DataFrame:
    """Different paths ``(path, n, first)`` dealt to containers, as ``box``, ``head``, ``above`` and ``parent``.

    All paths of a container begin with the same ``head`` turns, and no other path does. Paths
    that end where a container burst are ``above`` all containers. ``parent`` is the smallest
    conversation of the node that the container hangs from.
    """
    checkpoint_root(paths.sparkSession)
    shared_turns = F.pandas_udf(_shared_turns, "int")
    root = paths.agg(F.min("first")).first()[0]
    dealt = paths.select(
        "*", F.least(F.lit(1), _turns()).alias("head"), (_turns() == 0).alias("above"),
        F.lit(root).cast("long").alias("parent"), F.lit(True).alias("new")).withColumn("box", F.md5(_beginning(F.col("head"))))
    while True:
        dealt = dealt.checkpoint()
        # Paths in sorted order share what the first and the last one share.
        full = (dealt.where("new and not above").groupBy("box")
                .agg(F.sum(_turns() - F.col("head") + 1).alias("turns"), F.count("*").alias("paths"),
                     F.min("path").alias("low"), F.max("path").alias("high"), F.min("first").alias("smallest"))
                .where((F.col("turns") > most_turns) & (F.col("paths") > 1))
                .select("box", "smallest", shared_turns("low", "high").alias("shared")).checkpoint())
        if full.isEmpty():
            return dealt.drop("new")
        # At most one container bursts per ``most_turns`` turns, so their table is small.
        burst = F.col("shared").isNotNull()
        dealt = (dealt.join(F.broadcast(full), "box", "left")
                 .withColumn("above", F.col("above") | (burst & (_turns() == F.col("shared"))))
                 .withColumn("head", F.when(burst, F.least(F.col("shared") + 1, _turns())).otherwise(F.col("head")))
                 .select("path", "n", "first", "head", "above", F.coalesce("smallest", "parent").alias("parent"),
                         burst.alias("new"), F.when(burst, F.md5(_beginning(F.col("head")))).otherwise(F.col("box")).alias("box")))


class Container:
    """The nodes of one container, each after its parent, grown from its paths in sorted order."""

    def __init__(self, head: int, parent: int):
        self.head, self.parent_conv = head, parent
        self.path, self.open = b"", []  # the last path, and its nodes from the top down
        self.depth, self.parent, self.n, self.first, self.words, self.ending = [], [], [], [], [], []

    def add(self, path: bytes, n: int, first: int) -> None:
        turns, same = len(path) // TURN, self.head - 1
        while same < self.head - 1 + len(self.open) and path[same * TURN:(same + 1) * TURN] == self.path[same * TURN:(same + 1) * TURN]:
            same += 1
        del self.open[same - self.head + 1:]
        for depth in range(same + 1, turns + 1):
            self.parent.append(self.open[-1] if self.open else -1)
            self.open.append(len(self.depth))
            self.depth.append(depth)
            self.words.append(int.from_bytes(path[depth * TURN - 4:depth * TURN]))
            self.n.append(0)
            self.first.append(first)
            self.ending.append(None)
        end = self.open[-1]
        self.n[end], self.first[end], self.ending[end] = n, min(first, self.first[end]), hashlib.md5(path).hexdigest()
        self.path = path

    def nodes(self) -> pa.RecordBatch:
        size = len(self.depth)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for i in range(size - 1, -1, -1):
            leaves[i] = leaves[i] or 1
            saved[i] += (self.n[i] - 1) * self.words[i]
            up = self.parent[i]
            if up >= 0:
                self.n[up] += self.n[i]
                self.first[up] = min(self.first[up], self.first[i])
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
        parents = [self.first[up] if up >= 0 else self.parent_conv for up in self.parent]
        paths = [self.path[:self.head * TURN], *[None] * (size - 1)]
        columns = [self.first, self.depth, parents, self.n, children, leaves, saved, self.ending, paths]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [f.split()[0] for f in NODES.split(", ")])


def sweep_containers(dealt: DataFrame) -> DataFrame:
    """The nodes inside the containers; the topmost ones carry their ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box = container = None
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[0] != box:
                    if container:
                        yield container.nodes()
                    box, container = row[0], Container(*row[1:3])
                container.add(*row[3:])
        if container:
            yield container.nodes()

    return (dealt.where("not above").select("box", "head", "parent", "path", "n", "first")
            .repartition("box").sortWithinPartitions("box", "path").mapInArrow(run, NODES))


def nodes_above(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The root and all nodes between it and the containers, added up from what is below them."""
    parts = tops.select("path", "n_convs", "conv_id", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ending"),
                        (_turns() - 1).alias("deepest")).unionByName(ended.select(
                            "path", F.col("n").alias("n_convs"), F.col("first").alias("conv_id"), F.lit(0).alias("n_leaves"),
                            F.lit(0).alias("saved_tokens"), F.md5("path").alias("ending"), _turns().alias("deepest")))
    up_to = lambda deepest: F.explode(F.sequence(F.lit(0), deepest)).alias("depth")
    nodes = (parts.select("*", up_to(F.col("deepest")))
             .groupBy(_beginning(F.col("depth")).alias("path"), "depth")
             .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"),
                  F.sum("saved_tokens").alias("below"), F.max(F.when(F.octet_length("path") == F.col("depth") * TURN, F.col("ending"))).alias("ending"),
                  F.count(F.when(F.col("ending").isNull() & (F.col("depth") == F.col("deepest")), 1)).alias("tops"))
             .checkpoint())
    words = F.conv(F.hex(F.substring("path", F.lit(TURN) * F.col("depth") - 3, F.lit(4))), 16, 10).cast("long")
    own = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * words).otherwise(0)
    sums = (nodes.select("path", own.alias("own"), F.col("depth").alias("deepest"), up_to(F.col("depth")))
            .groupBy(_beginning(F.col("depth")).alias("path"))
            .agg(F.sum("own").alias("own"), F.count(F.when(F.col("depth") == F.col("deepest") - 1, 1)).alias("inner")))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, _beginning(F.col("depth") - 1))
    return nodes.join(sums, "path").join(parents, F.col("parent") == parent, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("tops") + F.col("inner")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("below") + F.col("own")).alias("saved_tokens"), "ending")


def ending_digests(paths: DataFrame) -> DataFrame:
    """``(ending, ends_sha256)``: per path, the SHA-256 of its conversation ids, ascending, joined by commas.

    Ids are sorted over all tasks and joined batch by batch, so even a path that very many
    conversations share reaches its last task as a few long strings, which are hashed in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            found = frame.groupby("ending", sort=False)["conv_id"]
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "first": found.first(), "ids": found.agg(lambda ids: ",".join(map(str, ids)))}).reset_index(), preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, so_far = None, None
        for batch in batches:
            done = []
            for ending, ids in zip(batch["ending"].to_pylist(), batch["ids"].to_pylist()):
                if ending == path:
                    so_far.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, so_far.hexdigest()))
                path, so_far = ending, hashlib.sha256(ids.encode())
            yield batch_of(done)
        if path is not None:
            yield batch_of([(path, so_far.hexdigest())])

    def batch_of(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                          ["ending", "ends_sha256"])

    ids = (paths.select(F.md5("path").alias("ending"), "conv_id")
           .repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
           .mapInArrow(join, "ending string, first long, ids string"))
    return (ids.repartition("ending").sortWithinPartitions("ending", "first")
            .mapInArrow(digest, "ending string, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node: a sequence of turns with which some conversation begins.

    ``turns`` holds conv_id, turn, role and text; a turn is its role and text, null ones count as
    empty. Turns are ordered by ``turn``, null first, equal ones by a digest of their content;
    repeated rows are turns of their own. ``conversations`` may name more ids: those without
    turns belong to the root only. Rows without a conv_id are left out. No conversations, no nodes.

    * ``conv_id``, the smallest conversation that begins so, and ``depth``, the turns in
      the sequence, name the node. ``parent_conv_id`` names its parent, one turn shorter.
    * ``n_convs`` conversations begin so. ``n_children`` nodes follow directly, and ``n_leaves``
      in the subtree, the node included, have none.
    * ``saved_tokens``: words in the subtree's turns that need not be stored or computed again.
    * ``ends_sha256``: digest of the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "conversation-trie")
    turn_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    dealt = fill_containers(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")), container_turns)
    sweep_containers(dealt).write.parquet(f"{folder}/nodes")
    inside = spark.read.schema(NODES).parquet(f"{folder}/nodes")
    nodes = inside.drop("path").unionByName(nodes_above(inside.where("path is not null"), dealt.where("above")))
    plain = nodes.where("ending is null").drop("ending").withColumn("ends_sha256", F.lit(NO_ENDINGS))
    return nodes.where("ending is not null").join(ending_digests(paths), "ending").drop("ending").unionByName(plain)
