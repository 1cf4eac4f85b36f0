"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A paragraph is a line, but the first line counts sentence by sentence, so that texts of a single line
can be compared too.  The digest of a paragraph goes into one cell of each of four rows of cells; a cell
holds how many digests it got, their exclusive or, and that of their checks.  Two such tables of equal
size subtract cell by cell, and what both texts share cancels out.  A cell that is left with one digest
gives it away; taking that out of its other cells uncovers the next.  If this ends before all cells are
empty, the texts differ in more than the table can hold, and larger tables are made for both.

All of it is column expressions, so texts stay in their rows and nothing but the rows is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells per row of the fingerprint, and rows.
WIDTH, ROWS = 4, 4
#: Digests that larger tables hold at most; those of long texts are dealt out to several tables.
TABLE_DIGESTS = 16
#: Cells of larger tables for each digest that they may have to give away, tried one after another.
CELLS_PER_DIGEST = (1.5, 3.0)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text; a null text has none."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\n")
    first = F.split(F.get(lines, F.lit(0)), r"(?<=[.!?])\s+")
    parts = F.filter(F.concat(first, F.slice(lines, 2, F.size(lines))), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _places(digest: Column, width: Column, seed: int) -> Column:
    """The cell of a digest in each row of cells."""
    return F.array(*[(F.pmod(F.xxhash64(digest, F.lit(seed * ROWS + r)), width) + r * width).cast("int") for r in range(ROWS)])


def lookup_table(digests: Column, width: Column, seed: int = 0) -> Column:
    """The cells of a set of digests, ``width`` in each row."""
    placed = F.transform(
        digests, lambda d: F.struct(d.alias("key"), F.xxhash64(d).alias("check"), _places(d, width, seed).alias("at"))
    )
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))

    def cell(number: Column, entries: Column) -> Column:
        return F.aggregate(
            F.filter(entries, lambda e: F.array_contains(e["at"], number)),
            nothing,
            lambda c, e: F.struct(
                (c["n"] + 1).alias("n"),
                c["key"].bitwiseXOR(e["key"]).alias("key"),
                c["check"].bitwiseXOR(e["check"]).alias("check"),
            ),
        )

    numbers = F.sequence(F.lit(0), (width * ROWS - 1).cast("int"))
    return _let(placed, lambda entries: F.transform(numbers, lambda number: cell(number, entries)))


def subtracted(table: Column, other: Column) -> Column:
    """Cells of the digests that only one of two texts has."""
    return F.zip_with(
        table,
        other,
        lambda a, b: F.struct(
            (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")
        ),
    )


def peeled(cells: Column, width: Column, most: Column, seed: int = 0) -> Column:
    """The digests in a subtracted table, ``most`` at most, or null if it doesn't give all of them away.

    Each has ``sign`` 1 if the first text has it and -1 if the other one does.
    """

    def is_single(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"]))

    def without(state: Column, single: Column) -> Column:
        def cleared(places: Column) -> Column:
            return F.transform(
                state["cells"],
                lambda c, i: F.when(
                    F.array_contains(places, i),
                    F.struct(
                        (c["n"] - single["n"]).alias("n"),
                        c["key"].bitwiseXOR(single["key"]).alias("key"),
                        c["check"].bitwiseXOR(single["check"]).alias("check"),
                    ),
                ).otherwise(c),
            )

        return F.struct(
            _let(_places(single["key"], width, seed), cleared).alias("cells"),
            F.concat(state["found"], F.array(F.struct(single["key"].alias("digest"), single["n"].alias("sign")))).alias("found"),
        )

    def step(state: Column, _: Column) -> Column:
        single = F.get(F.filter(state["cells"], is_single), F.lit(0))
        return _let(single, lambda s: F.when(s.isNull(), state).otherwise(without(state, s)))

    start = F.struct(cells.alias("cells"), F.expr("cast(array() as array<struct<digest:bigint,sign:int>>)").alias("found"))
    empty = lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["check"] == 0)
    steps = F.when(most > 0, F.sequence(F.lit(1), most.cast("int"))).otherwise(F.expr("cast(array() as array<int>)"))
    return F.aggregate(steps, start, step, lambda s: F.when(F.forall(s["cells"], empty), s["found"]))


def _by_larger_tables(a: Column, b: Column) -> Column:
    """Differences of two sets of digests by tables made for their size.

    The digests of long texts are dealt out twice, to groups and then to the tables of each group, since
    each deal looks at all digests once per group or table.
    """

    def of_table(own: Column, other: Column) -> Column:
        most = F.size(own) + F.size(other)
        tries = []
        for seed, cells in enumerate(CELLS_PER_DIGEST, 1):
            width = (F.ceil(most * cells / ROWS) + 2).cast("int")
            tries.append(peeled(subtracted(lookup_table(own, width, seed), lookup_table(other, width, seed)), width, most, seed))
        # Two digests that share all their cells in every table are left to plain set operations.
        plain = F.concat(
            F.transform(F.array_except(own, other), lambda d: F.struct(d.alias("digest"), F.lit(1).alias("sign"))),
            F.transform(F.array_except(other, own), lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("sign"))),
        )
        return F.coalesce(*tries, plain)

    def dealt(own: Column, other: Column, parts: Column, bits: int, use) -> Column:
        def part(number: Column) -> Column:
            mine = lambda d: F.pmod(F.shiftrightunsigned(d, bits), parts) == number
            return _let(F.struct(F.filter(own, mine).alias("a"), F.filter(other, mine).alias("b")), lambda s: use(s["a"], s["b"]))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))), part))

    def tables(own: Column, other: Column) -> Column:
        return F.ceil((F.size(own) + F.size(other)) / TABLE_DIGESTS)

    groups = F.ceil(F.sqrt(tables(a, b))).cast("int")
    return dealt(a, b, groups, 7, lambda x, y: dealt(x, y, tables(x, y).cast("int"), 35, of_table))


def differing_digests(table: Column, digests: Column, other_table: Column, other_digests: Column) -> Column:
    """Digests that only one of two texts has, from their fingerprints if these hold enough."""
    width = F.lit(WIDTH)
    small = F.abs(F.size(digests) - F.size(other_digests)) <= WIDTH * ROWS
    return F.coalesce(
        F.when(small, peeled(subtracted(table, other_table), width, F.lit(WIDTH * ROWS))), _by_larger_tables(digests, other_digests)
    )


def likeness(differing: Column, digests: Column, other_digests: Column) -> Column:
    """Share of paragraphs that two texts have in common, from 0 to 1; 1 for two empty texts."""
    total = F.size(digests) + F.size(other_digests)
    return F.when(total == 0, F.lit(1.0)).otherwise(1 - F.size(differing) / total)


def as_text(table: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(
                table, lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.hex(c["key"]), F.lit("."), F.hex(F.pmod(c["check"], F.lit(1 << 16))))
            ),
            " ",
        )
    )


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and compare it with two others.

    ``docs`` has ``text`` and the texts to compare with, ``edited_text`` and ``next_text``; other columns stay, but for
    those that have the name of an added one.  Rows are compared each on its own, so ids may repeat or be null.  Null texts
    count as empty.  Equal texts have equal fingerprints.

    Adds ``fingerprint, edited_fingerprint, near_edited, near_next`` and the digests of paragraphs that only
    one of two versions has, ``edited_digests``.
    """
    docs = docs.withColumns({f"{k}_digests": paragraph_digests(F.col(f"{k}text")) for k in ("", "edited_", "next_")})
    docs = docs.withColumns({f"{k}_table": lookup_table(F.col(f"{k}_digests"), F.lit(WIDTH)) for k in ("", "edited_", "next_")})
    for k in ("edited_", "next_"):
        differing = differing_digests(F.col("_table"), F.col("_digests"), F.col(f"{k}_table"), F.col(f"{k}_digests"))
        docs = docs.withColumn(f"{k}differing", differing).withColumn(
            f"near_{k[:-1]}", likeness(F.col(f"{k}differing"), F.col("_digests"), F.col(f"{k}_digests"))
        )
    return (
        docs.withColumn("fingerprint", as_text(F.col("_table")))
        .withColumn("edited_fingerprint", as_text(F.col("edited__table")))
        .withColumnRenamed("edited_differing", "edited_digests")
        .drop("next_differing", *[f"{k}_{x}" for k in ("", "edited_", "next_") for x in ("digests", "table")])
    )
