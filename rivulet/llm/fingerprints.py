"""Document fingerprints that tell which paragraphs two versions of a text don't share.

A fingerprint is an invertible Bloom lookup sketch: a few cells, each the
exclusive or of the paragraph digests that fall into it.  Subtracting the cells
of another version leaves only what the versions don't share.  A cell with a
single digest gives it away, as a digest holds its own check bits; taking it out
of its other cells frees more of them.  If digests stay stuck, a larger sketch
of the same paragraphs is tried.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each digest goes into one cell of each of three rows.
ROWS = 3
CHECK_BITS = 20
# Columns of the sketch that serves as a fingerprint.
BASE_COLUMNS = 4
# Larger sketches have a part for about so many paragraphs of both versions.  A part is tried with these columns in
# turn, and other cells for each digest every time; 21 columns are the most for which a 64-bit mask can name the cells.
DIGESTS_PER_PART = 5
PART_COLUMNS = (6, 12, 21, 21, 21, 21)
PEEL_ROUNDS = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def sealed(value: Column) -> Column:
    """``value`` with its low bits replaced by a check of the others."""
    low = (1 << CHECK_BITS) - 1
    return value.bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.shiftright(value, CHECK_BITS)).bitwiseAND(F.lit(low)))


def paragraph_digests(text: Column, max_words: int = 24) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; longer ones are cut every ``max_words`` words.

    Cutting keeps a small edit inside a long paragraph small.  White space
    around a piece doesn't count, and null and empty texts have no paragraphs.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?:\S++[^\S\n]*+){{1,{max_words}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: sealed(F.xxhash64(F.rtrim(p)))))


def _placed(digests: Column, columns: int, turn: int) -> Column:
    """Digests with a mask of the cells they go into."""

    def cell(bits: Column, row: int) -> Column:
        place = F.pmod(F.shiftright(bits, 16 * row).bitwiseAND(F.lit(0xFFFF)), F.lit(columns)) + row * columns
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))

    def mask(digest: Column) -> Column:
        return let(F.xxhash64(digest, F.lit(turn)), lambda bits: cell(bits, 0).bitwiseOR(cell(bits, 1)).bitwiseOR(cell(bits, 2)))

    return F.transform(digests, lambda d: F.struct(d.alias("digest"), mask(d).alias("cells")))


def _in_cell(placed: Column, n: Column) -> Column:
    """Exclusive or of the digests that go into cell ``n``."""
    own = F.filter(placed, lambda d: F.getbit(d["cells"], n) == 1)
    return F.aggregate(own, F.lit(0).cast("bigint"), lambda a, d: a.bitwiseXOR(d["digest"]))


def sketch(digests: Column, columns: int = BASE_COLUMNS, turn: int = 0) -> Column:
    """The cells of a set of digests, row after row."""
    return let(_placed(digests, columns, turn), lambda placed: F.transform(F.sequence(F.lit(0), F.lit(ROWS * columns - 1)), lambda n: _in_cell(placed, n)))


def subtract(a: Column, b: Column) -> Column:
    """The cells of what only one of two sketches of equal size holds."""
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column, columns: int = BASE_COLUMNS, turn: int = 0) -> Column:
    """The digests in a difference of sketches, or null if some can't be told apart."""

    def state(cells: Column, found: Column) -> Column:
        single = F.array_distinct(F.filter(cells, lambda c: (c != 0) & (c == sealed(c))))
        return F.struct(cells.alias("cells"), _placed(single, columns, turn).alias("singles"), found.alias("found"))

    def take_out(now: Column, _: Column) -> Column:
        rest = F.transform(now["cells"], lambda cell, n: cell.bitwiseXOR(_in_cell(now["singles"], n)))
        found = F.concat(now["found"], F.transform(now["singles"], lambda d: d["digest"]))
        return F.when(F.size(now["singles"]) > 0, let(rest, lambda cells: state(cells, found))).otherwise(now)

    start = let(cells, lambda c: state(c, F.array().cast("array<bigint>")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, take_out, lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"]))


def differing_digests(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests of the paragraphs that only one of two versions has.

    ``a`` and ``b`` are their :func:`paragraph_digests`, the sketches those of
    :func:`sketch`.  What these can't hold is read from larger sketches, which
    have a part for each remainder of the digests; a part that still can't be
    read is made larger.
    """

    def attempt(d: Column) -> Column:
        return F.coalesce(*[peel(subtract(sketch(d["a"], c, turn), sketch(d["b"], c, turn)), c, turn) for turn, c in enumerate(PART_COLUMNS, 1)])

    def larger(side: Column) -> Column:
        # Digests are dealt out in two steps, so that a long text isn't searched once for every part.
        def dealt(digests: Column) -> Column:
            hashed = F.transform(digests, lambda d: F.struct(d.alias("digest"), F.pmod(F.hash(d), side * side).alias("part")))
            return F.transform(hashed, lambda h: F.struct(h["digest"].alias("digest"), F.pmod(h["part"], side).alias("first"), F.floor(h["part"] / side).alias("second")))

        def pick(both: Column, field: str, n: Column, keep: Callable[[Column], Column]) -> Column:
            return F.struct(*[keep(F.filter(both[x], lambda d: d[field] == n)).alias(x) for x in ("a", "b")])

        def parts(group: Column) -> Column:
            return F.flatten(F.transform(places, lambda n: let(pick(group, "second", n, lambda ds: F.transform(ds, lambda d: d["digest"])), attempt)))

        places = F.sequence(F.lit(0), side - 1)
        return let(F.struct(dealt(a).alias("a"), dealt(b).alias("b")), lambda both: F.flatten(F.transform(places, lambda n: let(pick(both, "first", n, lambda ds: ds), parts))))

    side = F.ceil(F.sqrt((F.size(a) + F.size(b)) / DIGESTS_PER_PART)).cast("int")
    return F.coalesce(peel(subtract(sketch_a, sketch_b)), let(side, larger))


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Share of the two versions' paragraphs that both have, from 0 to 1; 1 for two versions without any."""
    return F.lit(1.0) - F.size(differing_digests(a, b, sketch_a, sketch_b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))


def fingerprint_text(cells: Column) -> Column:
    """A sketch as text: every cell in hexadecimal."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.lpad(F.hex(c), 16, "0")), ""))
