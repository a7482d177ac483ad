"""Document fingerprints as invertible Bloom lookup tables (Eppstein and others, SIGCOMM 2011).

Each paragraph digest is added to three cells, one in each of three tables. A cell stores a count, the
XOR of its digests and the XOR of their checksums. Subtracting the sketches of two versions cancels all
shared paragraphs. A digest can be read directly from a pure cell (one that holds a single digest), and
removing it from its other cells can make those pure too. This peeling either recovers all differing digests
or stalls because they exceed the sketch's capacity, in which case both sketches are rebuilt at a larger width.

Only non-empty cells are stored, so cost scales with the paragraph count rather than the width. Everything is
implemented as column expressions, so rows are never shuffled and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.arrays import indices, let, make_struct, zip_with_next
from shelfwright.functions.numbers import positive_hash
from shelfwright.llm.texts import split_paragraphs

NUM_TABLES = 3
DEFAULT_WIDTH = 16
GROWTH_FACTOR = 4
# Enough for the widest sketch to have far more cells than any text has paragraphs.
_MAX_RETRIES = 20
# Peeling takes about log log n passes given enough capacity. Sketches that need more are retried at a larger width.
_MAX_PEEL_PASSES = 24
_CELL_FIELDS = {"place": "long", "count": "int", "digest": "long", "checksum": "int"}
_PEEL_RESULT_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, complete: boolean, width: long>"
)


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's sketch as a string of at most ``3 * width`` cells, for later comparison without the text."""
    return _serialize_sketch(
        _build_sketch(paragraph_digests(text), F.lit(width)), width
    )


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 63-bit digests of a text's paragraphs (its trimmed, non-blank lines)."""
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda line: positive_hash(line))
    )


def compare_versions(
    docs: DataFrame, versions: Mapping[str, Column], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint each document's ``text`` and diff it against each of its other ``versions``.

    Returns one row per input row: the original row as struct ``document``, its ``fingerprint``, and a struct
    for each name in ``versions``. Each struct holds the version's ``fingerprint``, the paragraph digests
    ``removed`` and ``added``, the ``width`` at which peeling succeeded, and ``likeness`` (Jaccard similarity).

    Null, empty and blank texts have no paragraphs, and two such texts have similarity 1. Paragraph order and
    duplicate paragraphs are ignored. Texts are compared without truncation. Rows are processed independently,
    so duplicate rows get identical results. Empty input produces an empty result.
    """

    def sketch_text(text: Column) -> Column:
        return let(
            paragraph_digests(text),
            lambda digests: make_struct(
                digests=digests, cells=_build_sketch(digests, F.lit(width))
            ),
        )

    def diff_versions(old: Column) -> Column:
        version_sketches = F.transform(F.array(*versions.values()), sketch_text)
        changes = F.transform(
            version_sketches, lambda new: _diff_sketches(old, new, width)
        )
        return make_struct(
            fingerprint=_serialize_sketch(old["cells"], width), changes=changes
        )

    diffs_df = docs.select(
        F.struct("*").alias("document"),
        let(sketch_text(F.col("text")), diff_versions).alias("found"),
    )
    version_cols = (
        F.col("found.changes")[index].alias(name) for index, name in enumerate(versions)
    )
    return diffs_df.select("document", "found.fingerprint", *version_cols)


def diff_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Return the digests ``removed`` and ``added`` between two stored fingerprints, without needing their texts.

    If ``complete`` is false, the diff is partial and wider fingerprints are required. The result is
    null if either fingerprint is null or their widths differ.
    """

    def diff_pair(pair: Column) -> Column:
        diff = _peel_cells(
            _subtract_cells(pair[0]["cells"], pair[1]["cells"]), pair[0]["width"]
        )
        return F.when(pair[0]["width"] == pair[1]["width"], diff)

    return let(F.transform(F.array(old, new), _deserialize_sketch), diff_pair)


def _diff_sketches(old: Column, new: Column, width: int) -> Column:
    """Decode the difference between two sketches, retrying at larger widths until peeling completes."""

    def try_decode(previous: Column, trial_width: Column) -> Column:
        rebuilt_cells = _subtract_cells(
            _cell_entries(old["digests"], trial_width),
            _cell_entries(new["digests"], trial_width),
        )
        cells = F.when(
            trial_width == width, _subtract_cells(old["cells"], new["cells"])
        ).otherwise(rebuilt_cells)
        return F.when(previous["complete"], previous).otherwise(
            _peel_cells(cells, trial_width)
        )

    def build_result(diff: Column) -> Column:
        old_count = F.size(old["digests"])
        similarity = F.try_divide(
            old_count - F.size(diff["removed"]), old_count + F.size(diff["added"])
        )
        return make_struct(
            fingerprint=_serialize_sketch(new["cells"], width),
            removed=diff["removed"],
            added=diff["added"],
            width=diff["width"],
            likeness=F.coalesce(similarity, F.lit(1.0)),
        )

    trial_widths = F.lit(
        [width * GROWTH_FACTOR**retry for retry in range(_MAX_RETRIES + 1)]
    ).cast("array<long>")
    return F.aggregate(
        trial_widths, F.lit(None).cast(_PEEL_RESULT_SCHEMA), try_decode, build_result
    )


def _peel_cells(cells: Column, width: Column) -> Column:
    """Decode a sketch difference by peeling all pure cells in each pass, until none remain or the pass limit is hit."""

    def peel_once(state: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            restored = F.concat(state["cells"], _cell_entries(decoded["added"], width))
            return make_struct(
                cells=_subtract_cells(
                    restored, _cell_entries(decoded["removed"], width)
                ),
                removed=F.concat(state["removed"], decoded["removed"]),
                added=F.concat(state["added"], decoded["added"]),
                moving=F.size(decoded["removed"]) + F.size(decoded["added"]) > 0,
            )

        return let(
            make_struct(
                removed=_pure_cell_digests(state["cells"], 1),
                added=_pure_cell_digests(state["cells"], -1),
            ),
            remove_digests,
        )

    empty_array = F.array().cast("array<long>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_PASSES)),
        make_struct(
            cells=cells, removed=empty_array, added=empty_array, moving=F.lit(True)
        ),
        lambda state, _: F.when(state["moving"], peel_once(state)).otherwise(state),
        lambda state: make_struct(
            removed=F.sort_array(state["removed"]),
            added=F.sort_array(state["added"]),
            complete=F.size(state["cells"]) == 0,
            width=width,
        ),
    )


def _pure_cell_digests(cells: Column, count: int) -> Column:
    """Return the digests of pure cells. The checksum rejects multi-digest cells with the same net count."""

    def is_pure(cell: Column) -> Column:
        return (cell["count"] == count) & (
            cell["checksum"] == _checksum(cell["digest"])
        )

    return F.array_distinct(F.filter(cells, is_pure)["digest"])


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_entries(_cell_entries(digests, width))


def _cell_entries(digests: Column, width: Column) -> Column:
    """Return one unaggregated cell entry per digest and table."""

    def make_entry(digest: Column, table: Column) -> Column:
        cell_index = table * width + F.pmod(F.xxhash64(digest, table), width)
        return make_struct(
            place=cell_index, count=F.lit(1), digest=digest, checksum=_checksum(digest)
        )

    tables = F.sequence(F.lit(0), F.lit(NUM_TABLES - 1))
    return F.flatten(
        F.transform(
            tables,
            lambda table: F.transform(
                digests, lambda digest: make_entry(digest, table)
            ),
        )
    )


def _subtract_cells(left: Column, right: Column) -> Column:
    return _sum_entries(
        F.concat(
            left,
            F.transform(right, lambda cell: cell.withField("count", -cell["count"])),
        )
    )


def _sum_entries(entries: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel to zero. Sorting keeps this O(n log n)."""

    def merge_cells(left: Column, right: Column) -> Column:
        return make_struct(
            place=right["place"],
            count=left["count"] + right["count"],
            digest=left["digest"].bitwiseXOR(right["digest"]),
            checksum=left["checksum"].bitwiseXOR(right["checksum"]),
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def sum_run(start: Column, next_start: Column) -> Column:
            run_indices = F.sequence(
                start, F.coalesce(next_start, F.size(sorted_entries)) - 1
            )
            zero = make_struct(
                **{name: F.lit(0).cast(dtype) for name, dtype in _CELL_FIELDS.items()}
            )
            return F.aggregate(
                run_indices, zero, lambda acc, i: merge_cells(acc, sorted_entries[i])
            )

        def is_run_start(i: Column) -> Column:
            return (i == 0) | (
                sorted_entries[i]["place"] != sorted_entries[i - 1]["place"]
            )

        return zip_with_next(F.filter(indices(sorted_entries), is_run_start), sum_run)

    def is_nonempty(cell: Column) -> Column:
        return (cell["digest"] != 0) | (cell["count"] != 0) | (cell["checksum"] != 0)

    return F.filter(let(F.sort_array(entries), sum_runs), is_nonempty)


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.hash(digest), 1)


def _serialize_sketch(cells: Column, width: int) -> Column:
    """Serialize the width, then each cell's fields in hexadecimal, as in ``16 3:1:5f0c…:7a31… 1b:…``."""
    hex_cells = F.transform(
        cells,
        lambda cell: F.concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS)),
    )
    return F.lower(F.concat_ws(" ", F.lit(str(width)), hex_cells))


def _deserialize_sketch(written: Column) -> Column:
    def parse_cell(hex_values: Column) -> Column:
        fields = enumerate(_CELL_FIELDS.items())
        return make_struct(
            **{
                name: F.conv(hex_values[i], 16, 10).cast(dtype)
                for i, (name, dtype) in fields
            }
        )

    def parse_sketch(parts: Column) -> Column:
        cells = F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda part: let(F.split(part, ":"), parse_cell),
        )
        return make_struct(width=parts[0].cast("long"), cells=cells)

    return let(F.split(written, " "), parse_sketch)
