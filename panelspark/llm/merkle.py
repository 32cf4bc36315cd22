"""Fingerprint a dataset by trees of digests, and prove for every row that it belongs to it.

Each row is a leaf; the leaves of one group, say a source, form a tree of ``FANOUT`` children a
node, and the roots of these trees form a tree of their own. A row's proof is all that is needed
to compute the root again from the row alone: the siblings of every node on its way up.

Proofs of neighbouring rows mostly hold the same nodes. So rows are dealt into blocks of
consecutive leaves, and each block works out the coordinates of the nodes that its own leaves
cannot give it: few, at its two ends and above it. These are fetched once for the whole block,
which derives all other nodes itself and then writes the single proofs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.window import Window

from panelspark.llm.tables import documents, stored

FANOUT = 16
BLOCK_LEAVES = 4096
# The tree whose leaves are the roots of all others.
TOP = -1
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def field(value: Column) -> Column:
    """A value as text that cannot be confused with its neighbours: its UTF-8 length, a colon and itself; null: a dash."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), "")


def in_order(rows: DataFrame, tree: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``__place`` in the order of ``tree`` and ``order``, and the stretches they form.

    A stretch is what one stored partition has of a tree: ``first`` is the place it begins at,
    ``before`` the number of the tree's rows in earlier ones, ``width`` that of all its rows.
    """
    rows = stored(rows.orderBy(tree, *order).withColumn("__place", F.monotonically_increasing_id()), "ordered")
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy(F.col(tree).alias("tree"), part("__place").alias("part")).agg(F.min("__place").alias("first"), F.count("*").alias("n"))
    return rows, stretches.withColumnRenamed("tree", tree).select(
        tree, "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("width")
    )


def part(place: str) -> Column:
    """The partition that a place was given in."""
    return F.shiftright(place, 33)


def numbered_leaves(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Rows with ``__tree``, ``__trees``, ``__position``, ``__width`` and ``__block``.

    These are the number of the row's tree and of all trees, the row's place in its tree, the
    number of rows there, and the block of at most ``BLOCK_LEAVES`` neighbours that it lies in.
    """
    rows, stretches = in_order(rows, tree, order)
    stretches = stored(stretches.withColumnRenamed(tree, "name"), "stretches")
    names, ranks = in_order(stretches.select("name", F.lit(0).alias("all")).distinct(), "all", ["name"])
    names = names.withColumn("part", part("__place")).join(ranks.select("part", "first", "before", "width"), "part")
    names = names.select(F.col("name").alias("named"), (F.col("before") + F.col("__place") - F.col("first")).alias("__tree"), F.col("width").alias("__trees"))
    stretches = stretches.join(names, F.col("name").eqNullSafe(F.col("named")))
    joined = rows.join(stretches, F.col(tree).eqNullSafe(F.col("name")) & (part("__place") == F.col("part")))
    return joined.select(
        *rows.drop("__place").columns, "__tree", "__trees",
        (F.col("before") + F.col("__place") - F.col("first")).alias("__position"), F.col("width").alias("__width"),
        F.expr(f"__place div {BLOCK_LEAVES}").alias("__block"),
    )


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees of ``tree``, ``position``, ``width`` and ``digest``, with their ``level`` from 0.

    ``width`` is the number of nodes of the same level, 1 for a root.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "position", "width", "digest")
    levels, widest = level, leaves.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        runs = level.where("width > 1").groupBy("tree", "level", "width", F.expr(f"position div {FANOUT}").alias("run"))
        level = runs.agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("children")).select(
            "tree", (F.col("level") + 1).alias("level"), F.col("run").alias("position"),
            F.expr(f"(width + {FANOUT - 1}) div {FANOUT}").alias("width"), F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
        )
        level = stored(level, "nodes")
        levels, widest = levels.union(level), -(-widest // FANOUT)
    return levels


def missing_nodes(positions: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """By level, the nodes that proofs of the given leaves need and that do not follow from these leaves."""
    level, known = 0, np.unique(positions)
    while width > 1:
        runs = np.unique(known // FANOUT)
        wanted = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(wanted[wanted < width], known, assume_unique=True)
        level, known, width = level + 1, runs, -(-width // FANOUT)


def paths(leaves: Mapping[int, str], fetched: Mapping[int, Mapping[int, str]], width: int) -> tuple[str, dict[int, list[tuple[str, str]]]]:
    """The root, and the digests before and after each node on the way from each leaf to it.

    ``fetched`` holds, by level and position, the nodes that ``missing_nodes`` names.
    """
    levels, known = [], leaves
    while width > 1:
        found = {**known, **fetched.get(len(levels), {})}
        above, around = {}, {}
        for run in {p // FANOUT for p in known}:
            places = range(run * FANOUT, min((run + 1) * FANOUT, width))
            digests = "".join(found[p] for p in places)
            above[run] = sha256(digests.encode()).hexdigest()
            around |= {p: (digests[: 64 * i], digests[64 * (i + 1) :]) for i, p in enumerate(places) if p in known}
        levels.append(around)
        known, width = above, -(-width // FANOUT)
    ways = {0: []}
    for around in reversed(levels):
        ways = {p: [pair, *ways[p // FANOUT]] for p, pair in around.items()}
    return known[0], ways


def by_tree(rows: pa.Table, *columns: str) -> dict[int, list[tuple]]:
    """The values of the columns of each row, by its ``__tree``."""
    out = defaultdict(list)
    for tree, *values in zip(*(rows[c].to_pylist() for c in ("__tree", *columns)), strict=True):
        out[tree].append(values)
    return out


def block_needs(rows: pa.Table) -> pa.Table:
    """Coordinates of all nodes that a block must fetch."""
    trees = by_tree(rows, "__position", "__width")
    wanted = [(TOP, level, p) for level, p in missing_nodes(np.array(list(trees)), rows["__trees"][0].as_py())]
    for tree, found in trees.items():
        positions, widths = zip(*found, strict=True)
        wanted += [(tree, level, p) for level, p in missing_nodes(np.array(positions), widths[0])]
    wanted.append((TOP, 0, np.zeros(0, np.int64)))
    each = [len(p) for _, _, p in wanted]
    return pa.table({
        "__block": pa.array(np.full(sum(each), rows["__block"][0].as_py())),
        "__tree": pa.array(np.repeat([t for t, _, _ in wanted], each)),
        "level": pa.array(np.repeat([x for _, x, _ in wanted], each).astype(np.int32)),
        "position": pa.array(np.concatenate([p for _, _, p in wanted])),
    })


def prove(rows: DataFrame, tree: str, order: Sequence[str], leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row, given the digest ``leaf`` of each.

    Rows with the same ``tree`` are leaves of one tree, nulls too, in ascending ``order``, nulls
    first; rows alike in that are ordered by their digests, so repeated rows are leaves like any
    other. A tree of one leaf has that leaf as its root. An empty table stays empty. All columns
    stay, but for earlier ones of the added names.
    """
    rows = rows.drop("subroot", "root", "proof")
    kept = rows.columns
    leaves = stored(numbered_leaves(stored(rows, "leaves"), tree, [*order, leaf]), "numbered")
    trees = tree_nodes(leaves.select(F.col("__tree").alias("tree"), F.col("__position").alias("position"), F.col("__width").alias("width"), F.col(leaf).alias("digest")))
    count = leaves.agg(F.max("__trees")).first()[0] or 0
    roots = trees.where("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("width"), "digest"
    )
    nodes = trees.union(tree_nodes(stored(roots, "roots"))).select(F.col("tree").alias("__tree"), "level", "position", "digest")
    needs = leaves.select("__block", "__tree", "__trees", "__position", "__width").groupBy("__block").applyInArrow(
        block_needs, "__block long, __tree long, level int, position long"
    )
    fetched = needs.join(nodes, ["__tree", "level", "position"])

    def proven(block: pa.Table, fetched: pa.Table) -> pa.Table:
        given: dict[int, dict[int, dict[int, str]]] = defaultdict(lambda: defaultdict(dict))
        for t, found in by_tree(fetched, "level", "position", "digest").items():
            for level, position, digest in found:
                given[t][level][position] = digest
        trees = {t: paths({p: d for p, _, d in found}, given[t], found[0][1]) for t, found in by_tree(block, "__position", "__width", leaf).items()}
        root, above = paths({t: subroot for t, (subroot, _) in trees.items()}, given[TOP], block["__trees"][0].as_py())
        ways = [trees[t][1][p] + above[t] for t, p in zip(block["__tree"].to_pylist(), block["__position"].to_pylist(), strict=True)]
        pairs = [pair for way in ways for pair in way]
        proof = pa.StructArray.from_arrays([pa.array([x[i] for x in pairs], pa.string()) for i in (0, 1)], ["before", "after"])
        ends = pa.array(np.cumsum([0, *map(len, ways)]).astype(np.int32))
        added = [pa.array([trees[t][0] for t in block["__tree"].to_pylist()]), pa.array([root] * len(ways)), pa.ListArray.from_arrays(ends, proof)]
        return pa.table([*(block[c] for c in kept), *added], names=[*kept, "subroot", "root", "proof"])

    added = [StructField("subroot", StringType()), StructField("root", StringType()), StructField("proof", PROOF)]
    return leaves.groupBy("__block").cogroup(fetched.groupBy("__block")).applyInArrow(proven, StructType([*rows.schema.fields, *added]))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked against texts of which a fifth have been tampered with."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*kept, F.col("text"))
    rows = documents(spark, source_dir).select("doc_id", "source", leaf.alias("leaf"), F.when(tampered, row_digest(*kept, lowered)).otherwise(leaf).alias("seen"))
    proven = prove(rows, "source", ["doc_id"], "leaf").withColumn("folded_root", folded(F.col("seen"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
