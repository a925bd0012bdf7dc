"""Deduplicate lines and runs of lines across a corpus using winnowing.

1. Each sliding window of line hashes selects its minimum as a fingerprint, so two copies of a run
   at least one window long are guaranteed to select the same line.
2. Positions with a duplicate fingerprint are joined to the first occurrence of the same window.
   Joining all pairs would be quadratic for frequent lines.
3. Each match is extended in both directions, up to the maximum distance between fingerprints, and
   overlapping matches are merged into runs.
4. Duplicates shorter than a window are looked up directly among the lines outside those runs.
5. All duplicates are removed from the later document.

Only built-in Spark functions are used. Lines are hashed once and texts are shuffled once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from closecall.llm.documents import bind, document_sort_key, text_or_empty
from closecall.llm.hot_keys import balanced_join
from closecall.llm.row_keys import KeyedRows
from closecall.storage.scratch import Materializer, materialize, scratch_tables

_DEFAULT_WINDOW = 3
_PADDING = " \t\r"
_RUNS_TYPE = "array<struct<start: int, end: int, seen_in: bigint>>"

_join_positions = partial(
    balanced_join, weight="count", spread_by=["key", "line"], shuffled=True
)


def drop_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate runs from ``text`` and add ``n_lines, n_removed, n_in_runs, removed_runs``.

    A line is removed if it is in a run of at least ``min_lines`` lines that also starts earlier,
    either in a document with a smaller id (nulls last) or in the same document. The default thus
    keeps only the first occurrence of each line, however short. Lines are split on line feeds,
    trimmed and compared by 64-bit hash. Blank lines are ignored when matching and removed only
    inside a run. ``removed_runs`` lists each run's ``start`` and exclusive ``end`` as zero-based
    input line numbers, and ``seen_in``, the smallest matching document id. ``n_in_runs``
    distinguishes copied passages from isolated boilerplate: by default it counts removed lines in
    duplicate runs of three or more, and with a larger ``min_lines`` it counts all removed lines.

    Every row is returned. Null text stays null and, like empty text, has no lines. Rows sharing an
    id are ordered by text hash, and duplicate rows are treated as later copies of the first.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    keyed_rows = KeyedRows(docs)
    with scratch_tables(docs.sparkSession) as store:
        hashed_df = store(
            keyed_rows.texts().select("key", _hash_lines().alias("lines"))
        )
        long_runs_df = _find_long_runs(
            hashed_df, _DEFAULT_WINDOW if min_lines == 1 else min_lines, store
        )
        duplicates_df = long_runs_df.withColumn("n_in_runs", col("end") - col("start"))
        if min_lines == 1:
            short_runs_df = _find_short_repeats(hashed_df, long_runs_df, store)
            duplicates_df = duplicates_df.unionByName(
                short_runs_df.withColumn("n_in_runs", lit(0))
            )
        n_in_runs = F.sum("n_in_runs").cast("int").alias("n_in_runs")
        removed_df = materialize(
            _collect_removed_runs(
                _merge_spans(duplicates_df, n_in_runs, overlap=0), n_in_runs
            )
        )
    runs = coalesce("removed_runs", array().cast(_RUNS_TYPE))
    return keyed_rows.with_results(removed_df).withColumns(
        {
            "text": when(size(runs) > 0, _remove_runs(runs)).otherwise(col("text")),
            "n_lines": when(text_or_empty() != "", size(_split_lines())).otherwise(0),
            "n_removed": aggregate(
                runs, lit(0), lambda acc, run: acc + run["end"] - run["start"]
            ),
            "n_in_runs": coalesce("n_in_runs", lit(0)),
            "removed_runs": runs,
        }
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines() -> Column:
    """Return the ``hash`` and ``number`` of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_PADDING))
        entry = struct(xxhash64(trimmed).alias("hash"), line_number.alias("number"))
        return bind(entry, lambda e: when(e["hash"] != xxhash64(lit("")), e))

    return array_compact(transform(_split_lines(), hash_line))


def _find_long_runs(hashed_df: DataFrame, width: int, store: Materializer) -> DataFrame:
    """Materialize disjoint spans covering every duplicate run of at least ``width`` lines."""
    lines = col("lines")
    fingerprints_df = hashed_df.filter(size(lines) >= width).select(
        "key", inline(_winnow(lines, width))
    )
    with scratch_tables(hashed_df.sparkSession) as store_temp:
        positions_df = _filter_repeated_fingerprints(
            store_temp(fingerprints_df), store_temp
        )
        matches_df = _find_later_occurrences(
            positions_df.withColumn("window", explode("windows")),
            ["fingerprint", "window"],
            store_temp,
            carried=["backwards", "forwards"],
        )
        return store(_merge_spans(_extend_matches(matches_df, width), overlap=1))


def _find_short_repeats(
    hashed_df: DataFrame, long_runs_df: DataFrame, store: Materializer
) -> DataFrame:
    """Find duplicate lines and line pairs that are not covered by a long run.

    A pair's span includes any blank lines between its two lines. Long runs only cover content that
    appeared earlier, so excluding them never drops a first occurrence.
    """
    lines = col("lines")
    runs = col("removed_runs")

    def make_span(fingerprint: Column, first: Column, last: Column) -> Column:
        bounds = (first["number"].alias("line"), (last["number"] + 1).alias("end"))
        return struct(fingerprint.alias("fingerprint"), *bounds)

    def make_pair_span(next_line: Column, index: Column) -> Column:
        return make_span(
            xxhash64(lines[index]["hash"], next_line["hash"]), lines[index], next_line
        )

    def expand_run_ends(run: Column, index: Column) -> Column:
        """Map each line since the previous run to this run's end, or to 0 if outside the run."""
        gap = run["start"] - coalesce(get(runs, index - 1)["end"], lit(0))
        run_ends = array_repeat(run["end"], run["end"] - run["start"])
        return concat(array_repeat(lit(0), gap), run_ends)

    def get_uncovered_spans(ends: Column) -> Column:
        line_spans = transform(lines, lambda line: make_span(line["hash"], line, line))
        spans = concat(
            line_spans, transform(F.slice(lines, 2, size(lines)), make_pair_span)
        )
        return F.filter(
            spans, lambda s: s["end"] > coalesce(get(ends, s["line"]), lit(0))
        )

    with_runs_df = hashed_df.join(
        _collect_removed_runs(long_runs_df).hint("merge"), "key", "left"
    )
    ends_by_line = flatten(transform(runs, expand_run_ends))
    uncovered_df = with_runs_df.select(
        "key", inline(bind(ends_by_line, get_uncovered_spans))
    )
    duplicates_df = _find_later_occurrences(
        _filter_repeated_fingerprints(store(uncovered_df), store),
        ["fingerprint"],
        store,
    )
    return duplicates_df.select("key", col("line").alias("start"), "end", "seen_in")


def _winnow(lines: Column, width: int) -> Column:
    last_start = size(lines) - width

    def get_window_hashes(start: Column) -> Column:
        return F.slice(lines, start + 1, width)["hash"]

    def find_min_index(start: Column) -> Column:
        position = bind(
            get_window_hashes(start),
            lambda hashes: array_position(hashes, array_min(hashes)),
        )
        return start + position.cast("int") - 1

    def make_fingerprint(index: Column, min_indices: Column) -> Column:
        first_start = greatest(index - width + 1, lit(0))
        starts = F.filter(
            sequence(first_start, least(index, last_start)),
            lambda s: min_indices[s] == index,
        )
        return struct(
            lines[index]["hash"].alias("fingerprint"),
            lines[index]["number"].alias("line"),
            reverse(F.slice(lines, first_start + 1, index - first_start + 1)).alias(
                "backwards"
            ),
            F.slice(lines, index + 1, width).alias("forwards"),
            transform(starts, lambda start: xxhash64(get_window_hashes(start))).alias(
                "windows"
            ),
        )

    return bind(
        transform(sequence(lit(0), last_start), find_min_index),
        lambda min_indices: transform(
            array_distinct(min_indices), lambda i: make_fingerprint(i, min_indices)
        ),
    )


def _filter_repeated_fingerprints(
    positions_df: DataFrame, store: Materializer
) -> DataFrame:
    """Materialize the positions whose ``fingerprint`` occurs more than once."""
    duplicate_counts_df = store(
        positions_df.groupBy("fingerprint").count().filter("count > 1")
    )
    return store(
        _join_positions(positions_df, duplicate_counts_df, ["fingerprint"], "left_semi")
    )


def _find_later_occurrences(
    positions_df: DataFrame,
    join_keys: Sequence[str],
    store: Materializer,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return positions after the ``first`` for each key, with its document id as ``seen_in``."""
    sort_key = struct(document_sort_key(col("key")).alias("document"), "line")
    earliest = F.min(struct(sort_key.alias("place"), *carried)).alias("first")
    earliest_df = positions_df.groupBy(*join_keys).agg(
        earliest, count("*").alias("count")
    )
    joined_df = _join_positions(
        positions_df, store(earliest_df.filter("count > 1")), join_keys
    )
    duplicates_df = joined_df.filter(col("first.place") < sort_key)
    return duplicates_df.withColumn("seen_in", col("first.place.document.key.doc_id"))


def _extend_matches(matches_df: DataFrame, min_lines: int) -> DataFrame:
    """Extend each match in both directions from its fingerprint while the line hashes are equal."""

    def count_matching(direction: str) -> Column:
        is_equal = zip_with(
            direction,
            f"first.{direction}",
            lambda a, b: a["hash"].eqNullSafe(b["hash"]),
        )
        return array_position(array_append(is_equal, False), False).cast("int") - 1

    return (
        matches_df.withColumns(
            {"back": count_matching("backwards"), "ahead": count_matching("forwards")}
        )
        .filter(col("back") + col("ahead") - 1 >= min_lines)
        .select(
            "key",
            element_at("backwards", col("back"))["number"].alias("start"),
            (element_at("forwards", col("ahead"))["number"] + 1).alias("end"),
            "seen_in",
        )
    )


def _merge_spans(spans_df: DataFrame, *agg_exprs: Column, overlap: int) -> DataFrame:
    """Merge spans that share at least ``overlap`` lines. With 0, adjacent spans also merge."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", col("start") + overlap > coalesce(prev_max_end, lit(-1))
        )
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("seen_in").alias("seen_in"),
            *agg_exprs,
        )
        .drop("run")
    )


def _collect_removed_runs(runs_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Collect each document's runs into a sorted ``removed_runs`` array."""
    sorted_runs = sort_array(collect_list(struct("start", "end", "seen_in")))
    return runs_df.groupBy("key").agg(sorted_runs.alias("removed_runs"), *agg_exprs)


def _remove_runs(runs: Column) -> Column:
    """Return the text without the lines covered by ``runs``."""

    def slice_between_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    return array_join(flatten(bind(_split_lines(), slice_between_runs)), "\n")
