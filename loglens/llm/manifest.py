"""A Merkle manifest of a dataset: which documents it holds, provable one by one.

Every document is a leaf, each source is a tree of runs of 16 nodes, and the
trees' roots form one more tree above them.  A node carries the interval of leaf
ranks that it covers.  Intervals alone place it: the ancestors of a node are the
nodes that contain its interval, found level by level in buckets of ranks, and
its siblings are the children in its parent's interval before and after its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that are hashed into one of the next level.
FANOUT = 16
#: A place is the number of its partition and, in so many bits, that of the row there.
PLACE_BITS = 33
#: Siblings before and after a node, each as one text of digests; one entry per level.
PATH = "array<struct<left string, right string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: per value its length in bytes and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf digest leads to by the siblings on its path."""
    return F.aggregate(path, digest, lambda low, level: F.sha2(F.concat(level["left"], low, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def ranked(rows: DataFrame, order: str) -> DataFrame:
    """Add ``rank``, from 0 in each ``tree`` by ``order``, and ``n``, the tree's number of leaves.

    Ranges of rows are sorted by themselves and numbered by how many rows stand
    in earlier ranges, so one tree that holds most rows spreads over all tasks.
    """
    keys = ["tree", order, "digest"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("stretch", F.shiftright("place", PLACE_BITS))
    counts = placed.groupBy("tree", "stretch").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("tree", "stretch", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(shifts, ["tree", "stretch"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "stretch", "shift")


def grow(leaves: DataFrame, keep: Sequence[str]) -> list[DataFrame]:
    """Runs of nodes of every level, lowest first: the interval ``lo`` to ``hi``, the ``children`` and their ``digest``.

    A tree takes part until one node is left; a lone leaf is its tree's root
    without being hashed again.  Each level has a sixteenth of the rows below.
    """
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.withColumns({"lo": F.col("rank"), "hi": F.col("rank") + 1})
    levels: list[DataFrame] = []
    width = 1
    while not levels or width < most:
        child = F.struct("lo", "hi", "digest", *([] if levels else keep))
        runs = nodes.where(F.col("n") > width) if levels else nodes
        width *= FANOUT
        runs = runs.groupBy("tree", "n", F.floor(F.col("lo") / width).alias("bucket")).agg(F.sort_array(F.collect_list(child)).alias("children"))
        joined = F.sha2(F.array_join(F.col("children.digest"), ""), 256)
        nodes = runs.select("tree", "n", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), "children",
                            F.when(F.col("n") == 1, F.col("children")[0]["digest"]).otherwise(joined).alias("digest")).checkpoint()
        levels.append(nodes)
    return levels


def covers_tree() -> Column:
    """Whether a node's interval holds its whole tree."""
    return (F.col("lo") == 0) & (F.col("hi") == F.col("n"))


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: ``tree`` and ``digest``."""
    roots = [runs.where(covers_tree()).select("tree", "digest") for runs in levels]
    for more in roots[1:]:
        roots[0] = roots[0].union(more)
    return roots[0]


def siblings(children: Column, lo: Column, hi: Column) -> Column:
    """What a parent's interval holds before and after that of one child."""
    left = F.filter(children, lambda node: node["hi"] <= lo)
    right = F.filter(children, lambda node: node["lo"] >= hi)
    return F.array(F.struct(*[F.array_join(F.transform(part, lambda node: node["digest"]), "").alias(name) for part, name in ((left, "left"), (right, "right"))]))


def descend(levels: list[DataFrame], above: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Leaves with the ``path`` to the top; ``above`` has each tree's own ``path`` and further columns to hand down.

    Parents hand their path to the at most 16 nodes in their interval, so no
    node is looked up by all leaves below it.
    """
    handed = [c for c in above.columns if c not in ("tree", "path")]
    parents = None
    for depth in reversed(range(len(levels))):
        runs = levels[depth]
        placed = runs.where(covers_tree()).join(above, "tree").select(*runs.columns, "path", *handed)
        if parents is not None:
            bucket = F.floor(F.col("lo") / FANOUT ** (depth + 2)).alias("bucket")
            upper = parents.select("tree", bucket, F.struct("lo", "hi", "children", "path", *handed).alias("parent"))
            inside = (F.col("lo") >= F.col("parent.lo")) & (F.col("hi") <= F.col("parent.hi"))
            lower = runs.where(~covers_tree()).withColumn("bucket", bucket).join(upper, ["tree", "bucket"]).where(inside)
            path = F.concat(siblings(F.col("parent.children"), F.col("lo"), F.col("hi")), F.col("parent.path"))
            placed = placed.union(lower.select(*runs.columns, path.alias("path"), *[F.col(f"parent.{c}") for c in handed]))
        parents = placed
    leaves = parents.select("n", "children", "path", *handed, F.explode("children").alias("leaf"))
    own = siblings(F.col("children"), F.col("leaf.lo"), F.col("leaf.hi"))
    path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(own, F.col("path")))
    return leaves.select(F.col("leaf.digest").alias("digest"), *[F.col(f"leaf.{c}") for c in keep], path.alias("path"), *handed)


def prove(leaves: DataFrame) -> DataFrame:
    """Prove that each leaf belongs to the dataset.

    ``leaves`` has the columns ``id``, ``source``, ``digest`` and ``received``;
    the result has them but for ``source``, and ``subroot`` (the root of the
    source's tree), ``root`` and ``path``, the siblings from the leaf up.
    """
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    narrow = leaves.select(key.alias("tree"), "id", "digest", "received").checkpoint()
    levels = grow(ranked(narrow, "id"), ["id", "received"])
    sources = tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    upper = grow(ranked(sources, "source"), ["source"])
    top = tree_roots(upper).select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = descend(upper, top, ["source"]).select(F.col("source").alias("tree"), "path", F.col("digest").alias("subroot"), "root").checkpoint()
    return descend(levels, above, ["id", "received"])


def verify(docs: DataFrame, fields: Sequence[str] = FIELDS, id_column: str = "doc_id", source_column: str = "source",
           received: Mapping[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every document against it.

    ``fields`` are the columns that a leaf covers.  ``received`` names, for some
    of them, the column that holds the value as it came back from a copy of the
    dataset; without it documents are checked against themselves.  Per document:
    its id, ``leaf``, ``subroot`` and ``root`` of the dataset, ``proof_sha256``
    over the siblings on its path, ``folded_root``, to which the received values
    lead, and ``verified``, whether that is the root.

    Nulls are values of their own in every field; a null source is a source,
    sorted before all others.  Rows that repeat an id or a whole row are leaves
    of their own, ordered by digest.  An empty table gives an empty result.
    Columns that aren't named are left out.
    """
    swap = dict(received or {})
    leaves = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), leaf_digest([F.col(c) for c in fields]).alias("digest"),
                         leaf_digest([F.col(swap.get(c, c)) for c in fields]).alias("received"))
    folded = fold(F.col("received"), F.col("path"))
    checked = prove(leaves).select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root",
                                   path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
