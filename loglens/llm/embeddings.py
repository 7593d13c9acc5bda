"""Near-duplicate vectors by exact cosine, compared tile by tile.

Vectors are turned onto their principal axes, so that the first few dimensions
hold most of every product.  Within a label, vectors are sorted along the first
axis and cut into tiles.  Two unit vectors with a high cosine lie close along
every axis, so tiles that are far apart are never paired.  Inside a pair of
tiles, products grow by blocks of dimensions; a pair of vectors is given up as
soon as the lengths of what remains can't lift its cosine to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.graph import connected_components

#: Vectors in a tile: one pair of tiles compares about a million pairs in about 10 MB.
TILE = 1024
#: Dimensions added before the bounds are looked at again.
BLOCK = 16
#: Room for rounding in products of vectors held in single precision; closer cosines are computed anew from the given vectors.
SLACK = 1e-6


def usable(vectors: pd.Series) -> np.ndarray:
    """Which vectors have a direction: all components are finite and one isn't zero."""

    def directed(v: np.ndarray) -> bool:
        if v.dtype == object and any(x is None for x in v):
            return False
        v = v.astype(np.float64)
        return bool(np.isfinite(v).all() and v.any())

    return np.fromiter((directed(v) for v in vectors), bool, len(vectors))


def given_rows(data: Iterable[bytes], width: int, kind: str) -> np.ndarray:
    """Vectors stored as bytes, one a row, in the precision they were given in."""
    return np.frombuffer(b"".join(data), kind).reshape(-1, width)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, summed in extended precision and rounded to double."""
    a, b = a.astype(np.longdouble), b.astype(np.longdouble)
    return ((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))).astype(np.float64)


def principal_axes(vectors: DataFrame, widths: list[int], kind: str) -> dict[int, np.ndarray]:
    """Axes as columns, widest spread first, for each of the lengths.  Tasks send sums whose size depends on the dimensions alone."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for width, data in batch.groupby("width")["data"]:
                rows = unit_rows(given_rows(data, width, kind))
                totals[width] = totals.get(width, 0) + rows.T @ rows
        for width, total in totals.items():
            yield pd.DataFrame({"width": width, "cell": np.arange(width * width), "value": total.ravel()})

    sums = vectors.where(F.col("width").isin(widths)).mapInPandas(moments, "width int, cell int, value double")
    axes = {}
    for width, cells in sums.groupBy("width", "cell").agg(F.sum("value").alias("value")).toPandas().groupby("width"):
        total = np.zeros(width * width)
        total[cells["cell"]] = cells["value"]
        axes[width] = np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]
    return axes


def rest_lengths(rows: np.ndarray) -> np.ndarray:
    """Length of what follows each column of a row."""
    squares = np.cumsum((rows * rows)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares[:, 1:], np.zeros((len(rows), 1))]))


def matches(a: np.ndarray, b: np.ndarray, given_a: np.ndarray, given_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs whose cosine reaches the threshold.

    ``a`` and ``b`` are unit vectors with columns in order of spread.  Pairs too
    close to the threshold to tell are decided by the vectors as given.
    """
    width = a.shape[1]
    rest_a, rest_b = rest_lengths(a), rest_lengths(b)
    product = a[:, :BLOCK] @ b[:, :BLOCK].T
    at = min(BLOCK, width)
    left, right = np.nonzero(product + np.outer(rest_a[:, at - 1], rest_b[:, at - 1]) >= threshold - SLACK)
    product = product[left, right]
    while at < width and len(left):
        end = min(at + BLOCK, width)
        product += np.einsum("ij,ij->i", a[left, at:end], b[right, at:end])
        keep = product + rest_a[left, end - 1] * rest_b[right, end - 1] >= threshold - SLACK
        left, right, product, at = left[keep], right[keep], product[keep], end
    close = product >= threshold + SLACK
    unsure = np.flatnonzero(~close)
    for some in np.array_split(unsure, len(unsure) // TILE + 1):
        close[some] = cosines(given_a[left[some]], given_b[right[some]]) >= threshold
    return left[close], right[close]


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given ones, one for each node at most."""
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(place, 2)
    lowest = np.arange(len(nodes))
    while True:
        low = np.minimum(lowest[a], lowest[b])
        new = lowest.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == lowest).all():
            break
        lowest = new
    other = lowest != np.arange(len(nodes))
    return nodes[lowest[other]], nodes[other]


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels and lengths are equal and their cosine in
    double precision reaches the threshold.  ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the row that bears it.  Vectors that
    are null, zero or hold a null or non-finite component link with nothing, nor
    do rows with a null label.
    Repeated ids count as one vector each time they stand there.  An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    present = rows.where("label is not null and vector is not null and id is not null")
    kind = "<f4" if present.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"

    def directed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[usable(batch["vector"])]
            data = [v.astype(kind).tobytes() for v in batch["vector"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "width": [len(v) for v in batch["vector"]], "data": data})

    label_type = present.schema["label"].dataType.simpleString()
    columns = f"id long, label {label_type}, width int, data binary"
    unit = present.mapInPandas(directed, columns).checkpoint()
    nothing = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if unit.isEmpty():
        return nothing.withColumnRenamed("id", id_column)
    # Fewer vectors than dimensions are compared along the axes they have: the sums would be larger than the vectors.
    many = [r.width for r in unit.groupBy("width").count().where("count >= width").collect()]
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(unit, many, kind))

    def turn(width: int, data: pd.Series) -> np.ndarray:
        rows = unit_rows(given_rows(data, width, kind))
        return rows @ axes.value[width] if width in axes.value else rows

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, some in batch.groupby("width"):
                yield some.assign(along=turn(width, some["data"])[:, 0])

    # Slabs as wide as the largest possible distance of a linked pair: only neighbouring slabs hold links.
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    placed = unit.mapInPandas(project, f"{columns}, along double")
    placed = placed.withColumn("slab", F.floor(F.col("along") / reach).cast("int"))
    # A slab may be crowded, so it is dealt out into tiles by a hash of the id; their number follows its size.
    crowd = placed.groupBy("label", "width", "slab").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).checkpoint()
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int").alias("tile")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, some in batch.groupby("width"):
                yield some.assign(axes=[row.tobytes() for row in turn(width, some["data"]).astype("<f4")])

    turned = placed.join(crowd, ["label", "width", "slab"]).select("label", "width", "slab", tile, "id", "data")
    turned = turned.mapInPandas(pack, f"label {label_type}, width int, slab int, tile int, id long, data binary, axes binary")
    members = F.collect_list(F.struct("id", "axes", "data")).alias("members")
    tiles = turned.groupBy("label", "width", "slab", "tile").agg(members).checkpoint()

    # Pairs of tiles, from the small table of slab sizes: within a slab, and with the next one.
    own = crowd.select("label", "width", "slab", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "tiles")
    inside = own.select("label", "width", "slab", "tile", F.col("slab").alias("slab2"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("tile2"))
    following = crowd.select("label", "width", (F.col("slab") - 1).alias("slab"), F.col("tiles").alias("tiles2"))
    across = own.join(following, ["label", "width", "slab"]).select(
        "label", "width", "slab", "tile", (F.col("slab") + 1).alias("slab2"), F.explode(F.sequence(F.lit(0), F.col("tiles2") - 1)).alias("tile2")
    )
    second = tiles.select("label", "width", F.col("slab").alias("slab2"), F.col("tile").alias("tile2"), F.col("members").alias("members2"))
    pairs = inside.union(across).join(tiles, ["label", "width", "slab", "tile"]).join(second, ["label", "width", "slab2", "tile2"])
    same = (F.col("slab") == F.col("slab2")) & (F.col("tile") == F.col("tile2"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = ("width", "ids", "axes", "data", "ids2", "axes2", "data2", "same")
            for width, ids, axes1, data, ids2, axes2, data2, one_tile in zip(*(batch[c] for c in columns)):
                a, b = (given_rows(x, width, "<f4").astype(np.float64) for x in (axes1, axes2))
                left, right = matches(a, b, given_rows(data, width, kind), given_rows(data2, width, kind), threshold)
                if one_tile:
                    left, right = left[left < right], right[left < right]
                if not len(left):
                    continue
                ids, ids2 = np.asarray(ids), np.asarray(ids2)
                node, n = np.unique(np.concatenate([ids[left], ids2[right]]), return_counts=True)
                yield pd.DataFrame({"a": node, "b": node, "n": n})
                low, high = forest(ids[left], ids2[right])
                yield pd.DataFrame({"a": low, "b": high, "n": 0})

    first, second = ([F.col(f"members{n}.{x}").alias(f"{y}{n}") for x, y in (("id", "ids"), ("axes", "axes"), ("data", "data"))] for n in ("", "2"))
    small = pairs.select("width", *first, *second, same.alias("same"))
    found = small.mapInPandas(compare, "a long, b long, n long").checkpoint()
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    component = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    component_id = F.coalesce("component", "id")
    out = rows.select("id").join(counts, "id", "left").join(component, "id", "left")
    return out.select(
        F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"), (component_id == F.col("id")).alias("kept"),
    )
