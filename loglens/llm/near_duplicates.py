"""Near-duplicate texts by an inverted index of MinHash signatures, confirmed on full shingle sets.

Each text's signature holds the smallest hash of its shingles under several
hash functions.  Texts are posted under their (coordinate, value) pairs, and
similar texts meet there.  Two texts above the threshold agree in at least
``MATCHES`` coordinates (but for one pair in 300,000 right at a similarity of
0.8), so each text may skip its ``MATCHES - 1`` most common pairs and still meet
all partners; what many texts share thus draws few of them together.

Within a posting list texts are compared with one of them, not all with all.
Only texts that are still in different components afterwards are compared
further, until no open pair is left: pair by pair in short lists and tile by
tile in long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm import ragged
from loglens.llm.embeddings import forest
from loglens.llm.graph import connected_components
from loglens.llm.joins import join_narrow

COORDINATES = 16
MATCHES = 5
#: Rounds against single texts go on while more open pairs than this are left for each posting.
OPEN_PAIRS = 4
STAR_ROUNDS = 6
#: What is open in longer lists is compared in tiles of so many texts, by matrices of so many shingles at a time.
LONG_LIST = 64
TILE = 512
MATRIX_COLUMNS = 4096


@lru_cache(maxsize=1)
def _coordinate_keys() -> tuple[np.ndarray, np.ndarray]:
    seeds = ragged.scramble(np.arange(1, 2 * COORDINATES + 1).astype(np.uint64))
    return seeds[:COORDINATES], seeds[COORDINATES:] | np.uint64(1)


@lru_cache(maxsize=1)
def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, ragged.OTHER, np.uint8)
    kinds[[32, *range(9, 14)]] = ragged.SPACE
    return kinds


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles.

    A-Z count as lower case, and words are what stands between ASCII white
    space.  A text with fewer words than a shingle has its whole word sequence
    as the only one; a text without words has none.
    """
    flat, begins = ragged.utf8(texts)
    flat = np.where((flat >= 65) & (flat <= 90), flat + 32, flat).astype(np.uint8)
    starts, ends = ragged.runs(_byte_kinds()[flat])
    hashes = ragged.span_hashes(flat, starts, ends)
    windows = ragged.window_hashes(hashes, words)
    edges = np.searchsorted(starts, begins)
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        full = b - a >= words
        sets.append(np.unique(windows[a : b - words + 1] if full else ragged.window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of posting keys per non-empty set: equal in a coordinate if the sets' smallest hashes agree there."""
    sizes = np.array([len(s) for s in sets])
    flat, begins = np.concatenate(sets), np.cumsum(sizes) - sizes
    masks, factors = _coordinate_keys()
    lowest = [np.minimum.reduceat((flat ^ mask) * factor, begins) for mask, factor in zip(masks, factors)]
    return ragged.scramble(np.stack(lowest, axis=1) + masks).astype(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Columns ``id``, ``n_shingles``, ``content`` (equal for equal sets) and ``keys`` (the signature)."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ragged.as_text(batch["text"])
            for part in ragged.slices(texts, ragged.FEW_CHARACTERS):
                sets = shingle_sets(texts[part], words)
                content, keys = np.full((2, len(sets)), None, object)
                full = [i for i, s in enumerate(sets) if len(s)]
                for i, key in zip(full, signatures([sets[i] for i in full]) if full else ()):
                    content[i] = (int(sets[i].sum()) << 64 | int(ragged.scramble(sets[i]).sum())).to_bytes(16, "big")
                    keys[i] = key
                sizes = [len(s) for s in sets]
                yield pd.DataFrame({"id": batch["id"].iloc[part].to_numpy(), "n_shingles": sizes, "content": content, "keys": keys})

    return docs.mapInPandas(sketches, "id long, n_shingles long, content binary, keys array<long>")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full sets are similar enough, with their columns ``low`` and ``high``."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    good.append(False)
                    continue
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[at] == y).sum())
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[np.array(good, bool), ["a", "b", "low", "high"]]

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"), F.col("keys").alias("left_keys"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"), F.col("keys").alias("right_keys"))
    agree = F.size(F.array_intersect("left_keys", "right_keys")) >= MATCHES
    return pairs.join(right, "b").join(left, "a").where(agree).select("a", "b", "low", "high", "left", "right").mapInPandas(similar, "a long, b long, low long, high long")


def tile_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar texts within long posting lists, without listing their pairs.

    ``rows`` has ``key``, ``id`` and ``n``, the length of the list.  Each list is
    dealt into tiles, and a task compares two tiles by one product of
    text-by-shingle matrices; of the links it finds it returns a forest.
    """
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    dealt = rows.select("key", "id", tiles.alias("tiles"), F.pmod(F.xxhash64("id"), tiles).cast("int").alias("tile"))
    # A tile meets each tile of its list once: as (smaller, larger) number.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    copies = dealt.select("key", "id", "tile", other)
    copies = copies.select("key", "id", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
    held = copies.join(sets.select("id", "shingles"), "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        own = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in own])
        values, column, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(own)), sizes)
        shared = count[column] > 1
        place = np.cumsum(count > 1) - 1
        common = np.zeros((len(own), len(own)), np.float32)
        for begin in range(0, int((count > 1).sum()), MATRIX_COLUMNS):
            inside = shared & (place[column] >= begin) & (place[column] < begin + MATRIX_COLUMNS)
            block = np.zeros((len(own), MATRIX_COLUMNS), np.float32)
            block[row[inside], place[column[inside]] - begin] = 1
            common += block @ block.T
        common = common.astype(np.int64)
        left, right = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), 1))
        a, b = forest(ids[left], ids[right])
        return pd.DataFrame({"a": a, "b": b})

    return held.groupBy("key", "one", "two").applyInPandas(compare, "a long, b long")


def find_links(docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar texts among rows with different shingle sets.

    ``docs`` has the columns of ``sketch``; ``texts`` has ``id`` and ``text``.
    """
    keys = docs.select("id", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "key"))
    posted = keys.join(common, "key").withColumn("place", place).where(F.col("place") >= MATCHES).select("key", "id").checkpoint()
    ids = posted.select("id").distinct().checkpoint()

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in ragged.slices(held := ragged.as_text(batch["text"]), ragged.FEW_CHARACTERS):
                yield pd.DataFrame({"id": batch["id"].iloc[part], "shingles": [s.tobytes() for s in shingle_sets(held[part], words)]})

    sets = join_narrow(texts, ids, "id", "left_semi").mapInPandas(full_sets, "id long, shingles binary")
    sets = sets.join(docs.select("id", "keys"), "id").checkpoint()

    # ``component`` is a text known to be connected with the row's own; texts with the same one need no comparison.
    links, placed, left = None, posted.withColumn("component", F.col("id")), None
    between = [F.least("component", "other_component").alias("low"), F.greatest("component", "other_component").alias("high")]
    for turn in range(STAR_ROUNDS + 1):
        # Pairs within a list that are not connected yet: all pairs less those inside a component.
        parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
        lists = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inside")).where("n * n > inside").checkpoint()
        size = lists.agg(F.sum((F.col("n") * F.col("n") - F.col("inside")) / 2), F.sum("n")).first()
        if not size[0]:
            break
        open_rows = join_narrow(placed, lists.select("key", F.col("n").alias("length")), "key", "inner")
        last = size[0] <= OPEN_PAIRS * size[1] or turn == STAR_ROUNDS or (left is not None and size[0] > 0.7 * left)
        left = size[0]
        if last:
            short = open_rows.where(F.col("length") <= LONG_LIST)
            one = short.select("key", F.col("id").alias("a"), "component")
            two = short.select("key", F.col("id").alias("b"), F.col("component").alias("other_component"))
            pairs = one.join(two, "key").where("a < b and component <> other_component").select("a", "b", *between)
        else:
            # Another text of each list stands in the middle each time.
            order = F.struct((F.xxhash64(F.lit(turn), "id") if turn else F.col("id")).alias("order"), "id", "component")
            middle = open_rows.groupBy("key").agg(F.min(order).alias("m")).select("key", F.col("m.id").alias("m"), F.col("m.component").alias("other_component"))
            pairs = open_rows.join(middle, "key").where("component <> other_component").select(F.least("id", "m").alias("a"), F.greatest("id", "m").alias("b"), *between)
        found = verified(pairs.distinct(), sets, percent).checkpoint()
        links = found.select("a", "b") if links is None else links.union(found.select("a", "b"))
        if last:
            links = links.union(tile_links(open_rows.where(F.col("length") > LONG_LIST).select("key", "id", F.col("length").alias("n")), sets, percent))
            break
        # A link between two components joins all their texts.
        joined = found.groupBy(F.col("high").alias("component")).agg(F.min("low").alias("low")).checkpoint()
        placed = join_narrow(placed, joined, "component", "left").select("key", "id", F.coalesce("low", "component").alias("component")).checkpoint()
    return links if links is not None else posted.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if the Jaccard similarity of their sets of ``words``-word
    shingles reaches ``similarity``, which must be 0.8 or more.
    ``component_id`` is the smallest id reachable by links and ``kept`` marks
    the row that bears it.  Null and empty texts have no shingle and link with
    nothing.  Rows that repeat an id count as copies of one another and share
    their component.  Other columns are left out, and an empty table gives an
    empty result.
    """
    if similarity < 0.8:
        raise ValueError("signatures are made for similarities of 0.8 and more")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = sketch(texts, words).checkpoint()
    # Equal sets need no comparison: the smallest id stands for all of them.
    first = rows.where("content is not null").groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("n")).checkpoint()
    repeated = first.where("n > 1").select("content", "first")
    single = rows.join(first.select(F.col("first").alias("id")), "id", "left_semi").where("content is not null").dropDuplicates(["id"])
    component = connected_components(find_links(single, texts, words, round(100 * similarity)))
    stands_for = rows.select("id", "n_shingles", "content").join(repeated, "content", "left").withColumn("first", F.coalesce("first", "id"))
    out = stands_for.join(component.withColumnRenamed("node", "first"), "first", "left")
    component_id = F.coalesce("component", "first")
    return out.select(F.col("id").alias(id_column), "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("id")).alias("kept"))
