"""Prefix trie of conversations: which beginnings are shared, and what sharing them saves.

The turns of a conversation lie in positional columns, ``COLUMNS`` to a block,
so one ROLLUP over them aggregates every prefix at once.  A longer conversation
goes on in further blocks; each is keyed by the node that the block before
ended in, so all blocks are rolled up together, whatever the longest length.

A node's key is the exclusive or of digests of its turns, each taken together
with its place, 120 bits in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsift.llm.frames import store
from panelsift.llm.places import deal_ranges, place_rows, running_before
from panelsift.llm.words import WORD_PATTERN

#: Turns per block of columns.
COLUMNS = 8
#: Nodes whose children are found by broadcast: at most this many, each with over one in so many of all nodes.
HEAVY = 10_000
#: Conversation ids that are joined into one text before it is hashed.
IDS_PER_TEXT = 4_096

_TURNS = [f"t{k}" for k in range(1, COLUMNS + 1)]
_KEY = ["depth", "key_a", "key_b"]


def _half(digest: Column, first: int) -> Column:
    """Sixty bits of a digest in hexadecimal."""
    return F.conv(F.substring(digest, first, 15), 16, 10).cast("long")


def _place_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every turn with its place, digests and words, and an end row per conversation after its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.select(
        "conv_id", F.lit(0).alias("end"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    ends = conversations.select("conv_id", F.lit(1).alias("end"), F.lit(0).cast("long").alias("words"))
    order = ["end", "turn", "role", "start", "digest"]
    stored = store(rows.unionByName(ends, allowMissingColumns=True), "turns")
    placed = place_rows(deal_ranges(stored, ["conv_id"], order), ["conv_id"], order)
    mixed = F.sha2(F.concat("place", F.lit(":"), "digest").cast("binary"), 256)
    halves = {name: F.coalesce(_half(mixed, first), F.lit(0)) for name, first in (("a", 1), ("b", 16))}
    placed = placed.withColumns(halves).withColumns({"key_a": F.col("a"), "key_b": F.col("b"), "before": F.col("words")})
    columns = ("part", "conv_id", "end", "place", "a", "b", "words", "key_a", "key_b", "before")
    return running_before(
        store(placed.select(*columns, (F.col("total") - 1).alias("length")), "places"), ["conv_id"], "place", ["before"], ["key_a", "key_b"]
    )


def _blocks(placed: DataFrame) -> DataFrame:
    """A row per conversation and ``COLUMNS`` turns, with the key of the node before them; turnless ones have one too."""
    at = F.col("place") % COLUMNS
    turn = F.when(F.col("end") == 0, F.struct("a", "b", "words"))
    first = [F.max(F.when(at == 0, F.col(name))).alias(name) for name in ("key_a", "key_b", "before")]
    columns = [F.max(F.when(at == k, turn)).alias(name) for k, name in enumerate(_TURNS)]
    inside = placed.where("end = 0 OR length = 0")
    return inside.groupBy("conv_id", "length", F.expr(f"place div {COLUMNS}").alias("block")).agg(*first, *columns)


def _roll_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """Aggregates of the conversations below every node, with its key, its parent's and the words before its last turn."""
    turns = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, key_a AS prior_a, key_b AS prior_b, before AS prior_words, {turns},
                   {COLUMNS} - bit_count(grouping_id()) AS level, {aggregates}
            FROM {{blocks}} GROUP BY block, key_a, key_b, before, ROLLUP({turns})""",
        blocks=blocks,
    )
    last = F.coalesce(*reversed(_TURNS))
    # Columns behind a block's last turn are null and give groups that are no nodes.
    deepest = F.get(F.array(*_TURNS), F.col("level") - 1)
    nodes = rolled.withColumn("last", last).where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(deepest.isNotNull()))

    def key(half: str) -> Column:
        value = F.col(f"prior_{half}")
        for name in _TURNS:
            value = value.bitwiseXOR(F.coalesce(f"{name}.{half}", F.lit(0)))
        return value

    words = sum((F.coalesce(f"{name}.words", F.lit(0)) for name in _TURNS), F.col("prior_words"))
    made = [name for name in rolled.columns if name not in {"block", "level", "prior_a", "prior_b", "prior_words", *_TURNS}]
    return nodes.select(
        (F.col("block") * COLUMNS + F.col("level")).alias("depth"), key("a").alias("key_a"), key("b").alias("key_b"),
        F.coalesce("last.a", F.lit(0)).alias("last_a"), F.coalesce("last.b", F.lit(0)).alias("last_b"),
        (words - F.coalesce("last.words", F.lit(0))).alias("base"), *made,
    )


def _ends(placed: DataFrame) -> DataFrame:
    """Digest of the ids, ascending and joined by commas, of the conversations that end in a node."""
    ends = placed.where("end = 1").select(F.col("length").alias("depth"), "key_a", "key_b", "conv_id")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = ends.groupBy(*_KEY, F.expr(f"conv_id div {IDS_PER_TEXT}").alias("share")).agg(joined.alias("ids"))
    fields = [("depth", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(rows, itemgetter(*_KEY)):
            state = sha256(next(group)["ids"].encode())
            for row in group:
                state.update(f",{row['ids']}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(_KEY, key), ends_sha256=state.hexdigest())], pa.schema(fields))

    texts = texts.repartition(*_KEY).sortWithinPartitions(*_KEY, "share")
    return texts.mapInArrow(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``; parents with very many children are broadcast, so no task gets all of them."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = F.col("n_children") > nodes.count() // HEAVY
    key = ["depth", "parent_a", "parent_b"]
    children = nodes.withColumns({"parent_a": F.col("key_a").bitwiseXOR(F.col("last_a")), "parent_b": F.col("key_b").bitwiseXOR(F.col("last_b"))})
    near = children.join(F.broadcast(parents.where(heavy).drop("n_children")), key, "left")
    far = near.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parents.where(~heavy).drop("n_children"), key, "left")
    return near.where("parent_conv_id IS NOT NULL").unionByName(far)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; a null
    role or text counts as empty.  Turns follow ``turn``, nulls first; of turns
    with one number the role, the first 64 characters and a digest decide.
    ``conversations`` lists all ``conv_id`` if some have no turns.  Rows without
    ``conv_id`` are left out.  No conversation gives no row.

    A node is named by ``conv_id``, its smallest member, and ``depth``; members
    are the conversations that begin with it.  ``parent_conv_id`` names its
    parent, null for the root.  Further columns: ``n_convs`` members;
    ``n_children``; ``n_leaves``, childless nodes in its subtree (itself
    included); ``saved_tokens``, the words that members in this subtree need not
    repeat if every node is stored once; ``ends_sha256``, the digest of the
    comma-joined ids of the members that end here.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    listed = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    placed = store(_place_turns(turns, listed.where("conv_id IS NOT NULL").distinct()), "prefixes")
    blocks = store(_blocks(placed), "turn-blocks")

    # A conversation is the smallest member of all nodes from some depth on.  The
    # words before that depth are those that it shares with smaller conversations.
    owned = _roll_up(blocks, "min(conv_id) AS conv_id, max(length) AS longest")
    shares = owned.groupBy("conv_id").agg(
        F.min(F.struct("depth", "base")).alias("top"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf")
    )
    shared = (
        placed.where("end = 1")
        .join(shares, "conv_id", "left")
        .select("conv_id", F.coalesce("top.base", "before").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    )
    sums = "count(*) AS n_convs, min(struct(conv_id, shared)) AS smallest, sum(shared) AS shared, sum(leaf) AS n_leaves"
    nodes = _roll_up(blocks.join(shared, "conv_id"), sums)
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("key_a").bitwiseXOR(F.col("last_a")).alias("key_a"), F.col("key_b").bitwiseXOR(F.col("last_b")).alias("key_b")
    )
    nodes = store(
        nodes.join(children.agg(F.count("*").alias("n_children")), _KEY, "left").select(
            *_KEY, "last_a", "last_b", "smallest.conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            (F.col("shared") - F.col("smallest.shared") - (F.col("n_convs") - 1) * F.col("base")).alias("saved_tokens"),
        ),
        "trie-nodes",
    )
    return (
        _with_parents(nodes)
        .join(_ends(placed), _KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
