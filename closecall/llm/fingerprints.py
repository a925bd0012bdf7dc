"""Document fingerprints that can be decoded to find which paragraphs differ.

A fingerprint is an invertible Bloom lookup table (IBLT). Each paragraph's digest is added to three
cells, which hold a count, the XOR of their digests and the XOR of the digests' checksums.
Subtracting two tables cancels their shared paragraphs. The difference is decoded by peeling: read
the digest from a pure cell (one with a single digest), then remove it from its other cells to
expose more pure cells. If too many paragraphs differ, peeling fails and is retried with twice the
cells.

A stored fingerprint supports these retries without the original text. It is wide enough to decode
on its own, so wider tables can be rebuilt from it, and narrower ones are sums of its cells.

Everything uses built-in, per-row Spark expressions, so there is no shuffle. A text is treated as
the set of its paragraphs (non-empty lines). Null text is treated as empty.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from closecall.llm.documents import bind, unique_column_name

# A table has this many bands of ``width`` cells, and a digest hashes to one cell per band.
_BANDS = 3
DEFAULT_WIDTH = 8
_MAX_WIDTH = 1 << 28
# A lightly loaded table peels in a few sweeps, so one that needs more is treated as too small.
_MIN_SWEEPS = 3
_CELLS_PER_SWEEP = 16
_MAX_SWEEPS = 24
# Initial fingerprint capacity. Peeling often fails at higher load factors.
_CELLS_PER_PARAGRAPH = 2
# A difference with a smaller fraction of empty cells rarely peels, so skip to the next width.
_MIN_EMPTY_SHARE = 0.1
_TABLE_TYPE = "array<struct<count: long, digests: long, checksums: long>>"
_DIFFERENCE_TYPE = (
    "struct<removed: array<long>, added: array<long>, likeness: double, cells: int>"
)


def with_fingerprints(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` to every row, including duplicates."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), width))


def compare_versions(
    pairs: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns row by row and add their paragraph-level diff.

    ``removed`` and ``added`` are the sorted digests of the paragraphs found only in the old or only
    in the new text. ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are
    empty. ``cells`` is the size of the table that was successfully decoded.
    """
    digest_sets = array(
        paragraph_digests(col(old_col)), paragraph_digests(col(new_col))
    )
    diff_col = unique_column_name(pairs, "found")
    compared = pairs.withColumn(
        diff_col,
        bind(digest_sets, lambda pair: _reconcile(pair, _doubling_widths(width))),
    )
    fields = ("removed", "added", "likeness", "cells")
    return compared.withColumns({name: col(diff_col)[name] for name in fields}).drop(
        diff_col
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of a text's paragraphs."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's IBLT as comma-separated ``count:digests:checksums`` cells.

    ``width`` is doubled until the table can be decoded, which takes two to four cells per
    paragraph. Texts with the same paragraphs have the same fingerprint.
    """

    def serialize_if_decodable(table: Column) -> Column:
        cells = transform(
            table,
            lambda cell: concat_ws(
                ":", cell["count"], cell["digests"], cell["checksums"]
            ),
        )
        return when(_peel(table).isNotNull(), array_join(cells, ","))

    def encode(digests: Column) -> Column:
        widths = _filter_widths_by_capacity(
            _doubling_widths(width), F.size(digests) * _CELLS_PER_PARAGRAPH
        )
        return _first_success(
            widths, lambda w: bind(_table(digests, w), serialize_if_decodable), "string"
        )

    return bind(paragraph_digests(text), encode)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Return the ``compare_versions`` fields as a struct, using only two stored fingerprints.

    The fingerprints may have any widths and differ in any number of paragraphs. The result is null
    if either is null.
    """

    def parse_table(serialized: Column) -> Column:
        cells = transform(
            split(serialized, ","), lambda c: split(c, ":").cast("array<long>")
        )
        return transform(cells, lambda fields: _cell(fields[0], fields[1], fields[2]))

    def diff_tables(tables: Column) -> Column:
        def divides_both(width: Column) -> Column:
            return forall(tables, lambda table: F.size(table) % (width * _BANDS) == 0)

        min_diff_size = F.abs(_count_digests(tables[0]) - _count_digests(tables[1]))
        fold_widths = _filter_widths_by_capacity(
            F.filter(_doubling_widths(DEFAULT_WIDTH), divides_both), min_diff_size
        )
        rebuild_widths = F.filter(
            _doubling_widths(DEFAULT_WIDTH), lambda width: ~divides_both(width)
        )
        return coalesce(
            _peel_with_retries(tables, _fold_table, fold_widths),
            _rebuild_and_compare(tables, rebuild_widths),
        )

    tables = transform(array(old, new), parse_table)
    return bind(tables, lambda pair: when(_both_not_null(pair), diff_tables(pair)))


def _rebuild_and_compare(tables: Column, widths: Column) -> Column:
    """Decode both tables and compare their digests in tables rebuilt at the given widths.

    The two steps share an explicitly typed aggregate state. Nesting one in the other would exceed
    the Spark analyzer's iteration limit.
    """
    initial_state = struct(
        lit(None).cast("array<array<long>>").alias("digests"),
        lit(None).cast(_DIFFERENCE_TYPE).alias("found"),
    )

    def step(state: Column, is_first: Column) -> Column:
        digests = transform(tables, lambda table: _peel(table)["digests"])
        diff = when(
            _both_not_null(state["digests"]), _reconcile(state["digests"], widths)
        )
        return struct(when(is_first, digests).alias("digests"), diff.alias("found"))

    return aggregate(lit([True, False]), initial_state, step)["found"]


def _reconcile(digests: Column, widths: Column) -> Column:
    """Diff two digest sets using IBLTs, skipping widths that are known to be too small."""
    min_diff_size = F.abs(F.size(digests[0]) - F.size(digests[1]))
    return _peel_with_retries(
        digests, _table, _filter_widths_by_capacity(widths, min_diff_size)
    )


def _peel_with_retries(
    versions: Column, table: Callable[[Column, Column], Column], widths: Column
) -> Column:
    """Build each version's ``table`` at increasing widths until their difference decodes."""

    def compare_at_width(width: Column) -> Column:
        tables = transform(versions, lambda version: table(version, width))
        return bind(tables, lambda pair: _compare(pair[0], pair[1]))

    return _first_success(widths, compare_at_width, _DIFFERENCE_TYPE)


def _first_success(
    widths: Column, attempt: Callable[[Column], Column], data_type: str
) -> Column:
    """Return the first non-null result of ``attempt``, without evaluating later widths."""
    null_result = lit(None).cast(data_type)
    return aggregate(
        widths, null_result, lambda acc, width: coalesce(acc, attempt(width))
    )


def _doubling_widths(width: int) -> Column:
    return lit([width << shift for shift in range((_MAX_WIDTH // width).bit_length())])


def _filter_widths_by_capacity(widths: Column, min_cells: Column) -> Column:
    """Return the widths whose tables have at least ``min_cells`` cells."""
    return bind(
        min_cells,
        lambda required: F.filter(widths, lambda width: width * _BANDS >= required),
    )


def _both_not_null(pair: Column) -> Column:
    return pair[0].isNotNull() & pair[1].isNotNull()


def _count_digests(table: Column) -> Column:
    """Return the number of digests in a text's table."""
    return aggregate(table["count"], lit(0).cast("long"), lambda a, b: a + b) / _BANDS


def _fold_table(table: Column, width: Column) -> Column:
    """Shrink a table to a divisor of its width by summing each band's cells modulo ``width``."""
    source_width = (F.size(table) / _BANDS).cast("int")

    def sum_source_cells(cell: Column) -> Column:
        band_start = (cell / width).cast("int") * source_width
        indices = sequence(
            band_start + cell % width, band_start + source_width - 1, width
        )
        return aggregate(
            indices, _empty_cell(), lambda acc, i: _add_cells(acc, table[i])
        )

    folded = transform(sequence(lit(0), width * _BANDS - 1), sum_source_cells)
    return when(source_width == width, table).otherwise(folded)


def _compare(old: Column, new: Column) -> Column:
    """Decode the difference of two tables, or return null if peeling fails."""
    n_old = _count_digests(old)

    def summarize(peeled: Column) -> Column:
        removed = F.filter(peeled, lambda cell: cell["count"] > 0)["digests"]
        added = F.filter(peeled, lambda cell: cell["count"] < 0)["digests"]
        similarity = try_divide(n_old - F.size(removed), n_old + F.size(added))
        summary = struct(
            sort_array(removed).alias("removed"),
            sort_array(added).alias("added"),
            coalesce(similarity, lit(1.0)).alias("likeness"),
            F.size(old).alias("cells"),
        )
        return when(peeled.isNotNull(), summary)

    def try_decode(difference: Column) -> Column:
        n_empty = F.size(F.filter(difference, lambda cell: cell["checksums"] == 0))
        has_capacity = n_empty >= F.size(difference) * _MIN_EMPTY_SHARE
        return when(has_capacity, bind(_peel(difference), summarize))

    return bind(
        zip_with(old, new, lambda a, b: _add_cells(a, _negate_cell(b))), try_decode
    )


def _peel(table: Column) -> Column:
    """Decode a table into the single-digest entries that sum to it, or return null on failure.

    Each sweep peels all currently pure cells. A digest occupies an odd number of cells, so the XOR
    of all cell checksums equals the XOR of all digest checksums. This detects when the last digests
    have been found, without having to remove them from the table.
    """
    empty_array = array().cast(_TABLE_TYPE)

    def xor_checksums(cells: Column, initial: Column) -> Column:
        return aggregate(
            cells, initial, lambda acc, cell: acc.bitwiseXOR(cell["checksums"])
        )

    def find_pure_entries(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checksums"] == xxhash64(cell["digests"])
            )

        return _entries(array_distinct(F.filter(cells, is_pure)["digests"]), count)

    def build_state(cells: Column, peeled: Column, residual_checksum: Column) -> Column:
        return bind(
            concat(find_pure_entries(cells, 1), find_pure_entries(cells, -1)),
            lambda pure_entries: struct(
                cells.alias("cells"),
                pure_entries.alias("in_view"),
                concat(peeled, pure_entries).alias("peeled"),
                xor_checksums(pure_entries, residual_checksum).alias("unexplained"),
            ),
        )

    def sweep(state: Column, _: Column) -> Column:
        remaining = _insert(state["cells"], transform(state["in_view"], _negate_cell))
        next_state = bind(
            remaining,
            lambda cells: build_state(cells, state["peeled"], state["unexplained"]),
        )
        should_continue = (state["unexplained"] != 0) & (F.size(state["in_view"]) > 0)
        # Spark copies the whole state at every step, so drop the cells once peeling has stopped.
        return when(should_continue, next_state).otherwise(
            state.withField("cells", empty_array)
        )

    def finish(state: Column) -> Column:
        return when(state["unexplained"] == 0, state["peeled"])

    initial_state = build_state(
        table, empty_array, xor_checksums(table, lit(0).cast("long"))
    )
    n_sweeps = least(_MIN_SWEEPS + F.size(table) / _CELLS_PER_SWEEP, lit(_MAX_SWEEPS))
    return aggregate(
        array_repeat(lit(0), n_sweeps.cast("int")), initial_state, sweep, finish
    )


def _table(digests: Column, width: Column) -> Column:
    empty_table = array_repeat(_empty_cell(), width * _BANDS)
    return bind(empty_table, lambda table: _insert(table, _entries(digests, 1)))


def _insert(table: Column, entries: Column) -> Column:
    """Insert single-digest entries into a table in ``O(n log n)`` time.

    Each placement is encoded as ``cell << 32 | entry``. After sorting, the codes for a cell form a
    contiguous run, so cells with no new entries add almost no cost.
    """
    size = F.size(table)
    width = (size / _BANDS).cast("long")

    def encode_placements(entry: Column, index: Column) -> Column:
        cells = (
            band * width + pmod(xxhash64(entry["digests"], lit(band)), width)
            for band in range(_BANDS)
        )
        return array(*(shiftleft(cell, 32) + index for cell in cells))

    def apply_entries(bound_entries: Column, codes: Column) -> Column:
        def cell_index_at(position: Column) -> Column:
            return shiftright(coalesce(get(codes, position), lit(-1)), 32).cast("int")

        def expand_run(end: Column, run_index: Column, ends: Column) -> Column:
            """Return a null per skipped cell, followed by the positions of this cell's codes."""
            prev_end = coalesce(get(ends, run_index - 1), lit(-1))
            skipped = array_repeat(
                lit(None), cell_index_at(end) - cell_index_at(prev_end) - 1
            )
            return concat(skipped, array(sequence(prev_end + 1, end)))

        def update_cell(cell: Column, positions: Column) -> Column:
            cell_entries = transform(
                positions, lambda i: bound_entries[codes[i].bitwiseAND(2**32 - 1)]
            )
            return coalesce(aggregate(cell_entries, cell, _add_cells), cell)

        positions = transform(codes, lambda _, i: i)
        runs = bind(
            F.filter(positions, lambda i: cell_index_at(i) != cell_index_at(i + 1)),
            lambda ends: transform(
                ends, lambda end, run_index: expand_run(end, run_index, ends)
            ),
        )
        return zip_with(table, flatten(runs), update_cell)

    def build_sorted_codes(bound_entries: Column) -> Column:
        return sort_array(flatten(transform(bound_entries, encode_placements)))

    return bind(
        entries,
        lambda bound: bind(
            build_sorted_codes(bound), lambda c: apply_entries(bound, c)
        ),
    )


def _entries(digests: Column, count: int) -> Column:
    return transform(
        digests, lambda digest: _cell(lit(count), digest, xxhash64(digest))
    )


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    fields = {"count": count, "digests": digests, "checksums": checksums}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _empty_cell() -> Column:
    return _cell(lit(0), lit(0), lit(0))


def _add_cells(a: Column, b: Column) -> Column:
    return _cell(
        a["count"] + b["count"],
        a["digests"].bitwiseXOR(b["digests"]),
        a["checksums"].bitwiseXOR(b["checksums"]),
    )


def _negate_cell(cell: Column) -> Column:
    return _cell(-cell["count"], cell["digests"], cell["checksums"])
