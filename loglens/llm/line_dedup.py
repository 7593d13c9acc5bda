"""Removing lines that repeat or nearly repeat across documents, in DataFrame operations alone.

Distinct lines are compared by a segment-partition join.  If two lines differ
by at most d edits and one is cut into d + 1 segments, one segment stands
unchanged in the other, near its own place.  Each line is therefore indexed by
its own segments and looks up its substrings at the few places where a segment
of a line of nearly equal length can stand.  Pairs that meet are verified by
an edit distance computed in a band around the diagonal.

Segments that many lines share say little.  Lines that meet in one of those
must also have a rare three-character piece in common and nearly the same
pairs of neighbouring characters, as any two lines within d edits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.joins import join_narrow
from loglens.session import work_path

LINE_BREAK = "\n"
#: Segments of so many lines and more are crowds.
CROWD = 16
#: Parts into which the look-ups of a crowd are dealt.
SALTS = 64
GRAM_BUCKETS = 1 << 16
#: 64-bit numbers that describe the pairs of characters in a line.
PAIR_WORDS = 4
#: Scripts that put no space between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: Two words with a space between them, or five characters of a script that puts none.
WORDS = r"[\p{L}\p{N}][^\p{L}\p{N}]*[\s\p{Z}][^\p{L}\p{N}]*[\p{L}\p{N}]|[" + UNSPACED + "]{5}"


def own_places(edits: int) -> list[tuple[int, int, int]]:
    """Where a line is indexed: at each of its own segments.  See ``postings``."""
    return [(0, segment, 0) for segment in range(edits + 1)]


def places(edits: int) -> list[tuple[int, int, int]]:
    """Where a line looks for segments of lines of its length and up to ``edits`` characters shorter; its own are among them.

    Before a segment that stands unchanged there are as few edits as its number
    and after it as few as segments follow it, which leaves a few offsets.
    """
    return [
        (shorter, segment, offset)
        for shorter in range(edits + 1)
        for segment in range(edits + 1)
        for offset in range(max(-segment, shorter - (edits - segment)), min(segment, shorter + edits - segment) + 1)
    ]


def postings(lines: DataFrame, where: list[tuple[int, int, int]], edits: int, *columns: str) -> DataFrame:
    """The given columns and ``piece``, a hash of the text at each place that lies in the line.

    A place names a segment of a line some characters shorter, and how far from
    its position there the text is taken.  The last segments of a line hold
    what is left over when its length is divided.
    """
    spots = F.array(*[F.struct(F.lit(x).alias("shorter"), F.lit(y).alias("segment"), F.lit(z).alias("offset")) for x, y, z in where])
    rows = lines.select(*columns, "line", "length", F.inline(spots))
    parts = edits + 1
    target, following = F.col("length") - F.col("shorter"), F.lit(parts) - F.col("segment")
    size, over = (target / parts).cast("int"), target % parts
    start = size * F.col("segment") + F.greatest(F.lit(0), over - following) + F.col("offset")
    size = size + (following <= over).cast("int")
    piece = F.xxhash64("segment", target, F.col("line").substr(start + 1, size)).alias("piece")
    return rows.where((start >= 0) & (start + size <= F.col("length"))).select(*columns, piece)


def gram_levels(lines: DataFrame) -> Column:
    """How common the three-character pieces of all lines are: a literal with one byte for each of ``GRAM_BUCKETS`` hashes.

    Words are counted first, so that only distinct ones are cut into pieces.
    """
    words = lines.select(F.explode(F.regexp_extract_all("line", F.lit(r"\S+"), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    bucket = F.pmod(F.xxhash64("gram"), F.lit(GRAM_BUCKETS)).alias("bucket")
    counts = words.select("n", F.explode(_grams(F.col("word"))).alias("gram")).groupBy(bucket).agg(F.sum("n").alias("n"))
    levels = bytearray(GRAM_BUCKETS)
    for row in counts.select("bucket", F.floor(4 * F.log2("n")).alias("level")).collect():
        levels[row.bucket] = row.level
    return F.lit(levels)


def _grams(text: Column) -> Column:
    """Distinct three-character pieces of each word with a space on either side."""
    spaced = F.concat(F.lit(" "), F.regexp_replace(text, r"\s", " "), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(spaced, F.lit(r"(?s)(?=(.\S.))"), F.lit(1)))


def rare_grams(line: Column, levels: Column, edits: int) -> Column:
    """Hashes of the rarest three-character pieces of a line, rarest first; two lines within ``edits`` edits have one of them in common.

    An edit changes three pieces at most, so of any ``3 * edits + 1`` one is
    left, and all lines put their pieces into the same order.  Lines with fewer
    pieces also share the empty one.
    """

    def ranked(gram: Column) -> Column:
        place = F.pmod(F.xxhash64(gram), F.lit(GRAM_BUCKETS)).cast("int") + 1
        return F.concat(F.substring(levels, place, F.lit(1)), F.encode(gram, "UTF-8"))

    rarest = F.slice(F.sort_array(F.transform(_grams(line), ranked)), 1, 3 * edits + 1)
    rarest = F.when(F.size(rarest) <= 3 * edits, F.array_append(rarest, F.lit(b""))).otherwise(rarest)
    return F.transform(rarest, lambda gram: F.xxhash64(gram))


def odd_pairs(line: Column) -> Column:
    """Bits for the pairs of neighbouring characters that stand in a line an odd number of times; an edit changes four of them at most.

    There are as many bits as ``PAIR_WORDS`` numbers hold, so that few of the changes fall on the same one and cancel out.
    """
    pairs = F.regexp_extract_all(line, F.lit("(?s)(?=(..))"), F.lit(1))
    bits = F.transform(pairs, lambda pair: F.pmod(F.xxhash64(pair), F.lit(64 * PAIR_WORDS)).cast("int"))

    def flipped(words: Column, bit: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
        return F.transform(words, lambda word, i: F.when(i == F.floor(bit / 64), word.bitwiseXOR(one)).otherwise(word))

    return F.aggregate(bits, F.array_repeat(F.lit(0).cast("long"), PAIR_WORDS), flipped)


def alike(pairs: str, other_pairs: str, edits: int) -> Column:
    """Whether two lines differ in as few pairs of characters as any two within ``edits`` edits."""
    changed = [F.bit_count(F.col(pairs)[i].bitwiseXOR(F.col(other_pairs)[i])) for i in range(PAIR_WORDS)]
    return sum(changed[1:], changed[0]) <= 4 * edits


def verified(meet: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Column ``key``: the later line of each pair ``key``, ``other_key`` within ``edits`` edits; ``meet`` is read several times."""
    ids = meet.select("key").union(meet.select("other_key")).distinct().checkpoint()
    texts = join_narrow(lines.select("key", "line", "place"), ids, "key", "left_semi").checkpoint()
    other = texts.select(F.col("key").alias("other_key"), F.col("line").alias("other"), F.col("place").alias("other_place"))
    near = meet.join(texts, "key").join(other, "other_key").where(F.levenshtein("line", "other", edits) >= 0)
    return near.select(F.when(F.col("place") > F.col("other_place"), F.col("key")).otherwise(F.col("other_key")).alias("key")).distinct()


def later_near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Column ``key`` of the lines that are within ``edits`` edits of an earlier one.

    ``lines`` has distinct texts: ``key`` (a number for each text), ``line``,
    ``length`` and ``place``, which orders them.  It is read several times.

    Many lines may share a segment and differ elsewhere, such as copies of one
    form.  Lines in such a crowd meet only if they also share a rare piece and
    most pairs of neighbouring characters.
    """
    index, probes = postings(lines, own_places(edits), edits, "key"), postings(lines, places(edits), edits, "key")
    crowds = index.groupBy("piece").agg(F.count("*").alias("n")).where(F.col("n") >= CROWD).select("piece").checkpoint()
    # A crowd is in the index only as markers, dealt out by ``SALTS``: a line that finds one is a member.
    salted = F.xxhash64("piece", "salt")
    marks = crowds.select("piece", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")).select(F.lit(None).cast("long").alias("key"), salted.alias("piece"))
    posted = join_narrow(index, crowds, "piece", "left_anti").select("key", "piece").union(marks)
    probes = join_narrow(probes, crowds.withColumn("crowd", F.lit(True)), "piece", "left").withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int"))
    probes = probes.select(F.col("key").alias("other_key"), F.when(F.col("crowd"), salted).otherwise(F.col("piece")).alias("piece"))
    meet = posted.join(probes, "piece").where("key is null or key <> other_key").select("key", "other_key").distinct().checkpoint()
    near = verified(meet.where("key is not null"), lines, edits)
    members = meet.where("key is null").select(F.col("other_key").alias("key"))
    return near if members.isEmpty() else near.union(later_near_lines_in_crowds(lines, members, crowds, edits)).distinct()


def later_near_lines_in_crowds(lines: DataFrame, members: DataFrame, crowds: DataFrame, edits: int) -> DataFrame:
    """As ``later_near_lines``, for the lines ``members`` (column ``key``) that meet in one of the segments ``crowds``."""

    def crowded(rows: DataFrame, where: list[tuple[int, int, int]], *columns: str) -> DataFrame:
        return join_narrow(postings(rows, where, edits, *columns), crowds, "piece", "left_semi")

    held = join_narrow(lines, members, "key", "left_semi")
    rare = rare_grams(F.col("line"), gram_levels(held), edits)
    held = held.select("key", "place", "line", "length", rare.alias("rare"), odd_pairs(F.col("line")).alias("pairs")).checkpoint()

    def posted(where: list[tuple[int, int, int]]) -> DataFrame:
        rows = crowded(held, where, "key", "place", "pairs", "rare").select("key", "place", "pairs", "piece", "rare", F.posexplode("rare").alias("rank", "gram"))
        rarer = F.slice("rare", F.lit(1), F.col("rank")).alias("rarer")
        return rows.select("key", "place", "pairs", rarer, F.xxhash64("piece", "gram").alias("piece")).checkpoint()

    index, probes = posted(own_places(edits)), posted(places(edits))
    # What is near the first line of its list is settled; only other lines are compared with all earlier ones.
    close = alike("pairs", "other_pairs", edits)
    first = index.groupBy("piece").agg(F.min_by("key", "place").alias("other_key"), F.min_by("pairs", "place").alias("other_pairs"))
    leaders = probes.join(first, "piece").where(close & (F.col("key") != F.col("other_key"))).select("key", "other_key").distinct().checkpoint()
    settled = verified(leaders, held, edits).checkpoint()

    def earlier(later: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("piece", *[F.col(c).alias(f"other_{c}") for c in ("key", "place", "pairs", "rarer")])
        # Lines with several rare pieces in common meet in the rarest.
        first_meeting = ~F.arrays_overlap("rarer", "other_rarer")
        met = join_narrow(later, settled, "key", "left_anti").join(others, "piece")
        return met.where((F.col("place") > F.col("other_place")) & close & first_meeting).select("key", "other_key")

    return settled.union(verified(earlier(index, probes).union(earlier(probes, index)).distinct().checkpoint(), held, edits))


def repeated_lines(docs: DataFrame, edits: int = 2, least_characters: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to remove: columns ``id`` and ``lines``, the ascending numbers (from 0) of a document's repeated lines.

    A line is repeated if the same text, or one within ``edits`` edits, stands
    earlier: in a document with a smaller id or higher up in the same one.
    Lines of fewer than ``least_characters`` characters are repeated only by the
    same text, as a few edits make another line of them, and never if they are
    blank or a single word, which texts share by chance.  Equal lines are
    recognised by a 64-bit hash.

    Texts are not shuffled: only hashes, places and segments travel.  The
    distinct lines that are compared by edits are written once to the shared
    work folder.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, LINE_BREAK)).alias("number", "line"))
    long = F.col("length") >= least_characters
    rows = rows.withColumn("length", F.length("line")).where((long | F.col("line").rlike(WORDS)) & F.col("id").isNotNull())
    # One number orders all lines, so the tasks can find the first place of each text before anything is shuffled.
    place = F.col("id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("number")
    rows = rows.withColumns({"place": place.cast("decimal(38,0)"), "key": F.xxhash64("line")})
    repeated = rows.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    firsts = join_narrow(rows.where(long), repeated, "key", "left").where("first is null or place = first")
    folder = work_path(docs.sparkSession, "lines")
    firsts.select("key", "line", "length", "place").write.parquet(folder)
    near = later_near_lines(docs.sparkSession.read.parquet(folder), edits).withColumn("near", F.lit(True)).checkpoint()

    # An equal line may stay at its first place; a text near an earlier one goes everywhere.
    flagged = repeated.join(near, "key", "full").select("key", F.when(F.col("near").isNull(), F.col("first")).alias("stays")).checkpoint()
    found = join_narrow(rows.select("id", "number", "place", "key"), flagged, "key", "inner").where("stays is null or place > stays")
    return found.groupBy("id").agg(F.sort_array(F.collect_set("number")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, edits: int = 2, least_characters: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated lines taken out of their texts, and ``removed_lines``, the numbers of those lines from 0.

    See ``repeated_lines``; the first of several equal or nearly equal lines
    stays.  All columns and rows are kept.  Null texts stay null, a text of which
    all lines go becomes empty, and without repeated lines ``removed_lines`` is
    an empty array.  Rows with a null id keep their text; rows that repeat an
    id lose the same line numbers.
    """
    found = repeated_lines(docs, edits, least_characters, id_column, text_column).checkpoint()
    removed = found.select(F.col("id").alias("__id"), F.col("lines").alias("__lines"))
    small = removed.agg(F.coalesce(F.sum(F.size("__lines")), F.lit(0))).first()[0] <= 2_000_000
    joined = docs.join(F.broadcast(removed) if small else removed, docs[id_column] == removed["__id"], "left")
    lines = F.split(F.col(text_column), LINE_BREAK)
    left = F.filter(lines, lambda line, i: ~F.array_contains("__lines", i))
    text = F.when(F.col("__lines").isNull(), F.col(text_column)).otherwise(F.array_join(left, LINE_BREAK))
    none = F.array().cast("array<int>")
    return joined.withColumns({text_column: text, "removed_lines": F.coalesce("__lines", none)}).drop("__id", "__lines")
