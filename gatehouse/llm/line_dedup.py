"""Removal of repeated and nearly repeated lines across a corpus.

Lines within ``max_edits`` character edits are found by partition: of the
``max_edits + 1`` segments of the shorter line one must stand unchanged in the
longer, near the same place. Segments and the substrings that could equal them
meet in an ordinary join of 64-bit keys, where the set of characters at a line's ends,
which an edit can hardly change, parts most lines that share a segment only. The
others fetch their texts, for a banded bit-parallel edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.session import ensure_checkpoint_dir

#: Lines at least this long are also compared with similar lines. In shorter ones a few edits change the meaning ("Page 11", "Page 12").
MIN_CHARS = 20
MAX_EDITS = 2
_ALL = (1 << 31) - 1
#: Characters whose presence travels with each line's keys and parts most lines that only share a segment.
_MARKED = "abcdfghiklmnoprsuvwy0123456789,.-"
_END_CHARS = 32
#: A line is common if it makes up more than this share of all; there can't be more than 10,000 such lines.
COMMON_SHARE = 1e-4


def _segment(length: Column, i: Column | int, parts: int) -> tuple[Column, Column]:
    """(start from 0, length) of the i-th of ``parts`` nearly equal segments; the last ones take the rest."""
    base, longer = F.floor(length / parts).cast("int"), length % parts
    i = i if isinstance(i, Column) else F.lit(i)
    extra = F.greatest(F.lit(0), i - (parts - longer))
    return base * i + extra, base + (i >= parts - longer).cast("int")


def _segment_keys(lines: DataFrame, places: list[tuple[int, int, int]], parts: int) -> DataFrame:
    """Repeat each row for each (gap, i, shift), with ``segment``: a key of what stands where a line shorter by
    ``gap`` has its i-th segment, moved by ``shift``."""
    listed = F.array(*[F.struct(F.lit(gap).alias("gap"), F.lit(i).alias("i"), F.lit(shift).alias("shift")) for gap, i, shift in places])
    rows = lines.select("*", F.inline(listed))
    length, i = F.col("size") - F.col("gap"), F.col("i")
    start, size = _segment(length, i, parts)
    return rows.withColumn("segment", F.xxhash64(length, i, F.substring(F.col("line"), start + F.col("shift") + 1, size)))


def index_places(edits: int) -> list[tuple[int, int, int]]:
    """Each segment of a line itself."""
    return [(0, i, 0) for i in range(edits + 1)]


def probe_places(edits: int) -> list[tuple[int, int, int]]:
    """Places of the substrings that can equal a segment of another line up to ``edits`` shorter.

    With i segments before it, the first unchanged segment has moved by at most i; with the edits
    after it bounded likewise, few positions remain for each length.
    """
    shifts = lambda gap, i: range(max(-i, gap - (edits - i)), min(i, gap + (edits - i)) + 1)
    return [(gap, i, shift) for gap in range(edits + 1) for i in range(edits + 1) for shift in shifts(gap, i)]


def _bit(value: Column, place: Column) -> Column:
    return F.call_function("bit_get", value, place.cast("int")) == 1


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """True if the texts differ by at most ``edits`` insertions, deletions and substitutions.

    One integer holds, for each number of errors, a band of 2 x edits + 1 diagonals as bits: bit d of
    level e says that b's first j characters can become a's first j + d - edits with e errors. Each
    character of b moves all diagonals of all levels by shifts, ands and ors.
    """
    band = 2 * edits + 1
    full = (1 << band) - 1
    size_a, size_b = F.length(a), F.length(b)

    def level(state: Column, e: int) -> Column:
        return F.shiftright(state, band * e).bitwiseAND(F.lit(full).cast("long"))

    def start() -> int:
        # Before b's first character, a's first e characters cost e deletions.
        return sum(((((1 << (e + 1)) - 1) << edits) & full) << (band * e) for e in range(edits + 1))

    def step(state: Column, j: Column, x: Column, y: Column) -> Column:
        # j counts from 1; equal bits of the diagonals at this character.
        at = lambda d: j + (d - edits)
        equal = reduce(lambda p, q: p.bitwiseOR(q), [F.when(F.get(x, at(d) - 1) == F.get(y, j - 1), F.lit(1 << d).cast("long")).otherwise(F.lit(0).cast("long")) for d in range(band)])
        levels: list[Column] = []
        for e in range(edits + 1):
            now = level(state, e).bitwiseAND(equal)
            if e:
                before = level(state, e - 1)
                now = now.bitwiseOR(before).bitwiseOR(F.shiftleft(levels[e - 1], 1)).bitwiseOR(F.shiftright(before, 1))
            levels.append(now.bitwiseAND(F.lit(full).cast("long")))
        return reduce(lambda p, q: p.bitwiseOR(q), [F.shiftleft(v, band * e) for e, v in enumerate(levels)])

    if not 0 <= edits <= 4:
        raise ValueError("edits must be 0 to 4, for the band to fit in one integer")

    def run(characters: Column) -> Column:
        x, y = characters["x"], characters["y"]
        return F.aggregate(F.sequence(F.lit(1), F.size(y)), F.lit(start()).cast("long"), lambda state, j: step(state, j, x, y))

    # Bound to a lambda's variable, the texts are taken apart once and not at every step.
    end = F.get(F.transform(F.array(F.struct(F.split(a, "").alias("x"), F.split(b, "").alias("y"))), run), 0)
    return (F.abs(size_a - size_b) <= edits) & (F.when(size_b == 0, True).otherwise(_bit(end, size_a - size_b + edits + band * edits)))


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Every line as (row, doc_id, n, line); ``row`` names a document by its id and text."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("n", "line"))


def with_character_marks(lines: DataFrame) -> DataFrame:
    """Add ``marks`` to (line, size, ...): one bit for each of some characters, set if the line's ends hold it.

    The ends are the first and last ``_END_CHARS`` characters. One edit changes at most 2 bits: where it
    moves a character over the border of an end, it leaves the other end as it is.
    """
    line, ends = F.col("line"), F.col("ends")
    both = F.concat(F.substring(line, 1, _END_CHARS), F.substring(line, -_END_CHARS, _END_CHARS))
    marks = [F.when(F.contains(ends, F.lit(c)), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, c in enumerate(_MARKED)]
    held = lines.withColumn("ends", F.when(F.col("size") > 2 * _END_CHARS, both).otherwise(line))
    return held.withColumn("marks", reduce(Column.bitwiseOR, marks)).drop("ends")


def _without_common_start(a: Column, b: Column) -> Column:
    """(a, b) as a struct without the characters both begin with; for different texts.

    The common length is found bit by bit, from the greatest power of two in the shorter text's length down.
    """

    def common(shorter: Column) -> Column:
        step = lambda at, size: F.when((at + size <= shorter) & (F.substring(a, at + 1, size) == F.substring(b, at + 1, size)), at + size).otherwise(at)
        return F.aggregate(F.array(*[F.lit(1 << n) for n in range(30, -1, -1)]), F.lit(0), step)

    return F.transform(F.transform(F.array(F.least(F.length(a), F.length(b))), common), lambda n: F.struct(F.substring(a, n + 1, _ALL).alias("a"), F.substring(b, n + 1, _ALL).alias("b")))[0]


def differing_parts(a: Column, b: Column) -> Column:
    """(a, b) without their common start and end, reversed: as far apart as the whole texts, and mostly short."""
    rest = F.transform(F.array(_without_common_start(a, b)), lambda r: _without_common_start(F.reverse(r["a"]), F.reverse(r["b"])))
    return rest[0]


def _shares_pieces(a: Column, b: Column, edits: int, pieces: int = 8) -> Column:
    """False only if more than ``edits`` of a's pieces are missing in b, which takes as many edits."""
    missing = [(~F.contains(b, F.substring(a, start + 1, size))).cast("int") for start, size in (_segment(F.length(a), i, pieces) for i in range(pieces))]
    return reduce(Column.__add__, missing) <= edits


def _close_but_for_ends(a: Column, b: Column, edits: int) -> Column:
    """False only if texts that differ in their first and in their last character are more than ``edits`` edits apart.

    One edit stands at each end of such texts. With two edits at most, all between must be the same.
    """
    if edits > 2:
        return F.lit(True)
    # Characters that an edit takes from the one text and from the other.
    taken = [(1, 1), (1, 0), (0, 1)]
    inner = lambda text, first, last: F.substring(text, F.lit(first + 1), F.length(text) - first - last)
    same = [inner(a, i, k) == inner(b, j, m) for i, j in taken for k, m in taken]
    return (F.least(F.length(a), F.length(b)) < 2) | reduce(Column.__or__, same)


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, common: DataFrame | None = None) -> DataFrame:
    """All pairs (a, b) of keys (xxhash64) of different lines of at least ``min_chars`` within ``edits`` edits.

    ``lines`` has the column line, repeats allowed; ``min_chars`` must be at least 4 x (edits + 1).
    ``common`` (key) may list the lines with very many copies: those are reduced to one copy before the
    join, so that they don't gather in a few tasks. It is broadcast and must be of bounded size.
    """
    if min_chars < 4 * (edits + 1):
        raise ValueError("segments of lines this short would be too small to tell lines apart")
    long_lines = lines.select("line", F.xxhash64("line").alias("key")).where(F.length("line") >= min_chars)
    fewer = long_lines
    if common is not None:
        single = long_lines.join(F.broadcast(common), "key", "left_semi").distinct()
        fewer = long_lines.join(F.broadcast(common), "key", "left_anti").unionByName(single)
    measured = with_character_marks(fewer.withColumn("size", F.length("line")))

    def keyed(name: str, places: list[tuple[int, int, int]]) -> DataFrame:
        rows = _segment_keys(measured, places, edits + 1).select(F.col("key").alias(name), F.col("marks").alias(f"marks_{name}"), "segment")
        # Once together, copies are dropped in the same stage as the join.
        return rows.repartition("segment").distinct()

    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("marks_a").bitwiseXOR(F.col("marks_b"))) <= 2 * edits)
    met = keyed("a", index_places(edits)).join(keyed("b", probe_places(edits)), "segment").where(near)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = with_keys(long_lines, wanted).select("key", "line").distinct().checkpoint()
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    a, b = F.col("line_a"), F.col("line_b")
    # A cheap test goes first and leaves few, short texts for the exact one.
    exact = F.transform(F.array(differing_parts(a, b)), lambda r: F.when(_close_but_for_ends(r["a"], r["b"], edits), within_edits(r["a"], r["b"], edits)).otherwise(False))[0]
    # With more edits that test tells nothing, and one of the whole lines stands in for it.
    return both.where(exact if edits <= 2 else F.when(_shares_pieces(a, b, edits), exact)).select("a", "b")


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``likely``: false only if the 64-bit hash ``key`` isn't among ``keys``.

    A filter of 2^24 bits, one for the head of each key, is sent to every task: at most 2^18 rows of 64
    bits, whatever the size of ``keys``. It saves shuffling most rows that have nothing to meet.
    """
    head = F.shiftrightunsigned("key", 40)
    place, bit = F.shiftright(head, 6).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), head.bitwiseAND(F.lit(63)).cast("int"))
    heads = keys.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits"))
    found = rows.withColumn("place", place).join(F.broadcast(heads), "place", "left")
    return found.withColumn("likely", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("place", "bits")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash ``key`` is among ``keys``."""
    return _marked(rows, keys).where("likely").drop("likely").join(keys, "key", "left_semi")


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove each line that repeats an earlier one; adds ``n_lines`` and ``n_removed``.

    Lines are ordered by document id (null last), then by place. A line goes if an earlier line equals
    it or, from ``min_chars`` characters on, lies within ``edits`` edits. Blank lines stay and count as
    no repeats. Rows and other columns stay as they are; a null text stays null, with no lines; a
    document all of whose lines were seen before is left with its blank lines. Rows that agree in id
    and text are one document listed twice and are treated alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_removed")
    filled = corpus_lines(docs).where(F.trim("line") != "").withColumn("key", F.xxhash64("line"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "n")
    seen = filled.select("key", "row", "doc_id", "n").checkpoint()
    first = seen.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    common = first.where(F.col("times") > COMMON_SHARE * seen.count()).select("key")
    similar = similar_lines(filled, edits, min_chars, common)
    ends = similar.join(first.select(F.col("key").alias("a"), F.col("first").alias("first_a")), "a")
    ends = ends.join(first.select(F.col("key").alias("b"), F.col("first").alias("first_b")), "b")
    later = ends.select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("key"), F.lit(None).cast(first.schema["first"].dataType).alias("first"))
    # Of a repeated line the first place is kept; of a later similar line, none. Both tables are small
    # next to the lines, and reading them back lets Spark split the lines of a very common key.
    judged = first.where("times > 1").select("key", "first").union(later.distinct()).checkpoint()
    repeated = seen.join(judged, "key").where(F.col("first").isNull() | (place != F.col("first")))
    removed = repeated.groupBy(F.col("row").alias("key")).agg(F.array_sort(F.collect_set("n")).alias("removed")).checkpoint()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).withColumn("key", F.xxhash64("doc.doc_id", "doc.text"))
    whole = _marked(whole, removed)
    untouched = whole.where("NOT likely").withColumn("removed", F.lit(None).cast("array<int>"))
    touched = whole.where("likely").join(removed, "key", "left")
    return _without_lines(touched.unionByName(untouched), docs.columns)


def _without_lines(marked: DataFrame, columns: list[str]) -> DataFrame:
    """Cut the lines numbered in ``removed`` out of each document's text by joining the runs between them."""
    gone, lines, text = F.col("removed"), F.col("all_lines"), F.col("doc.text")

    def run(i: Column) -> Column:
        begin = F.coalesce(F.get(gone, i - 1) + 1, F.lit(0))
        end = F.coalesce(F.get(gone, i), F.size(lines))
        return F.slice(lines, begin + 1, end - begin)

    split = marked.withColumn("all_lines", F.split(text, "\n"))
    kept = F.when(gone.isNull(), text).otherwise(F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), run)), "\n"))
    own = [kept.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns]
    return split.select(*own, F.greatest(F.size(lines), F.lit(0)).alias("n_lines"), F.greatest(F.size(gone), F.lit(0)).alias("n_removed"))
