"""Find strings that share a segment, without shuffling one row per substring.

A string allowed k edits is indexed under k + 1 segments, half numbered from its start and half
from its end. In any matching string, one of them is unchanged and shifted by no more than its
segment number. A string therefore needs up to about one probe per character.

Shuffling those probes would cost many times the size of the text. However, a probe can only match
segments in the same cell: a length band, a side and a range of segment numbers. Each cell thus
receives its piece of every string, and the task that holds the cell generates both segments and
probes. Most probes match nothing, and the cell's Bloom filter drops them before they become rows.
The more strings a band has, the narrower its cells. If even one segment per string is too much for
a task, probes are hash-partitioned instead.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.literals import array_literal
from tablesync.llm.expressions import let, make_struct
from tablesync.sources.workspace import session_setting, materialize_compressed

_BAND_BITS = 2
_FEWEST_CELLS, _MOST_CELLS = 4, 32
_USUAL_SPAN = 4
# Maximum size of a single cell, as a multiple of the target segments per task.
_OVERLOAD = 12
# Each pass frees its shuffle files before the next begins.
_PASSES, _DEALT_PASSES = 4, 16
# These give the Bloom filter a false positive rate of about 1 in 25.
_WORD_SEGMENTS, _SEGMENT_MARKS = 8, 3

# When disabled, a join accepts inputs that are partitioned by just one of its join keys.
_ALL_KEYS_PARTITION = "spark.sql.requireAllClusterKeysForCoPartition"
# Without whole-stage codegen, every probe row would get a copy of its Bloom filter.
_FUSED_STEPS = "spark.sql.codegen.wholeStage"
# Matches all but the last byte of a character in UTF-8 decoded as Latin-1.
_LEADING_BYTES = r"(?s)[\xC2-\xF4](?:(?<=[\xF0-\xF4])..|(?<=[\xE0-\xEF]).)?"
_CELL = (
    "band int, longest long, width int, side int, first int, last int, "
    "cell int, task int, words long"
)


class _Cell(NamedTuple):
    """Segments ``first`` to ``last`` of a band's strings, from the start (side 0) or end (1)."""

    band: int
    longest: int
    width: int
    side: int
    first: int
    last: int
    segments: int


def find_shared_entries(
    strings: DataFrame, chars_per_edit: int, task_segments: int
) -> DataFrame:
    """Find the segments and probes of ``(serial, length, text)`` rows that match another string's.

    Returns ``serial``, ``bucket``, the bucket's ``size`` in segments, and whether the entry is an
    ``indexed`` segment. If two strings match, the longer one probes a segment of the shorter.

    Buckets that index the same strings are merged; ``segments`` counts how many an entry represents.
    """
    band_counts = dict(strings.groupBy(_length_band(F.col("length"))).count().collect())
    max_cell_segments = _OVERLOAD * task_segments
    cells = list(_plan_cells(band_counts, chars_per_edit, max_cell_segments))
    regular_cells = [cell for cell in cells if cell.segments <= max_cell_segments]
    oversized_cells = [cell for cell in cells if cell.segments > max_cell_segments]

    pass_results = []
    with (
        session_setting(strings.sparkSession, _ALL_KEYS_PARTITION, "false"),
        session_setting(strings.sparkSession, _FUSED_STEPS, "true"),
    ):
        for pass_cells in _plan_passes(regular_cells, _PASSES, task_segments):
            pass_results.append(
                _match_segments(
                    strings, pass_cells, chars_per_edit, task_segments, dealt=False
                )
            )
        for pass_cells in filter(
            None, _plan_passes(oversized_cells, _DEALT_PASSES, task_segments)
        ):
            pass_results.append(
                _match_segments(
                    strings, pass_cells, chars_per_edit, task_segments, dealt=True
                )
            )
    entries = reduce(DataFrame.unionByName, pass_results).groupBy(
        "serial", "bucket", "size"
    )
    return materialize_compressed(
        entries.agg(
            F.bool_or("indexed").alias("indexed"), F.count("*").alias("segments")
        )
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient, rounded down."""
    return F.floor(dividend / divisor).cast("int")


def _length_band(length: Column) -> Column:
    """Map a length to its band: one per length for the shortest, then four per doubling."""
    shift = F.greatest(F.length(F.bin(length)) - _BAND_BITS - 1, F.lit(0))
    return F.shiftleft(shift, _BAND_BITS) + F.call_function("shiftright", length, shift)


def _band_min_length(band: int) -> int:
    shift = max((band >> _BAND_BITS) - 1, 0)
    return (band - (shift << _BAND_BITS)) << shift


def _min_match_length(chars_per_edit: int) -> Column:
    return F.col("length") - floor_div(F.col("length"), chars_per_edit + 1)


def _plan_cells(
    band_counts: Mapping[int, int], chars_per_edit: int, max_cell_segments: int
) -> Iterator[_Cell]:
    """Yield cells for the given string count per band: at most a few thousand for any input."""
    for band, count in sorted(band_counts.items()):
        shortest = _band_min_length(band)
        longest = _band_min_length(band + 1) - 1
        # At this width, all segments of any string in the band fit without overlapping.
        width = max(shortest * chars_per_edit // (shortest + chars_per_edit), 1)
        for side in (0, 1):
            num_segments = (longest // chars_per_edit - side) // 2 + 1
            span = min(
                max(_USUAL_SPAN, num_segments // _FEWEST_CELLS),
                max_cell_segments // count,
            )
            span = max(span, num_segments // _MOST_CELLS + 1)
            for first in range(0, num_segments, span):
                stop = min(first + span, num_segments)
                yield _Cell(
                    band, longest, width, side, first, stop - 1, count * (stop - first)
                )


def _plan_passes(
    cells: list[_Cell], max_passes: int, task_segments: int
) -> list[list[_Cell]]:
    """Group adjacent cells into passes, so that few strings are split in more than one pass."""
    *offsets, total = accumulate((cell.segments for cell in cells), initial=0)
    passes = [
        [] for _ in range(min(max_passes, total // (_OVERLOAD * task_segments) + 1))
    ]
    for cell, offset in zip(cells, offsets, strict=True):
        passes[offset * len(passes) // total].append(cell)
    return passes


def _match_segments(
    strings: DataFrame,
    cells: list[_Cell],
    chars_per_edit: int,
    task_segments: int,
    dealt: bool,
) -> DataFrame:
    """Return the shared entries of ``cells``. Equal segments have the same ``task`` and ``code``.

    If ``dealt`` is set, substrings are partitioned by hash instead of by cell.
    """
    spark = strings.sparkSession
    *offsets, total = accumulate((cell.segments for cell in cells), initial=0)
    segments_per_task = min(
        task_segments, total // spark.sparkContext.defaultParallelism + 1
    )
    num_tasks = total // segments_per_task + 1
    cell_records = [
        cell._asdict()
        | {"cell": index, "task": offsets[index] // segments_per_task}
        | {"words": cell.segments // _WORD_SEGMENTS + 1}
        for index, cell in enumerate(cells)
    ]
    cells_df = spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(cell_records, StructType.fromDDL(_CELL)))
    )
    pieces = _split_into_pieces(
        strings.where(_overlaps_cells(cells, chars_per_edit)), cells_df, chars_per_edit
    )
    pieces = pieces if dealt else pieces.repartitionById(num_tasks, "task")

    def add_join_keys(substrings: DataFrame) -> DataFrame:
        # Two ints make a faster join key than any pair that contains a long.
        code = F.shiftright("value", 32).cast("int").alias("code")
        task = (
            F.pmod("value", F.lit(num_tasks)).cast("int").alias("task")
            if dealt
            else "task"
        )
        keyed = substrings.select(
            task, code, "serial", "length", _is_segment().alias("indexed")
        )
        return keyed.repartitionById(num_tasks, "task") if dealt else keyed

    # A filter on ``own`` would be pushed below the shuffle, so the two sides could not reuse it.
    segment_positions = F.when(
        F.col("own"), F.array(_place(F.col("number") * F.col("width")))
    )
    segments = _hash_substrings(pieces, segment_positions)
    probes = (
        _hash_substrings(pieces, _probe_positions())
        if dealt
        else _bloom_filter_probes(pieces, segments)
    )
    return materialize_compressed(
        _joined(add_join_keys(segments), add_join_keys(probes), chars_per_edit)
    )


def _hash_substrings(pieces: DataFrame, positions: Column) -> DataFrame:
    """Emit a row with the substring hash ``value`` for each ``place`` of each segment ``number``."""
    # Referencing these columns here copies the piece once instead of once per probe, and makes all
    # consumers of the pieces read the same columns, so that they reuse one shuffle.
    always_true = F.greatest(F.length("piece"), "serial", "length", "words") >= 0
    substring_hash = F.xxhash64(
        "cell", F.substring("piece", F.col("place"), F.col("width"))
    )
    return (
        pieces.withColumn(
            "number", F.explode(F.when(always_true, F.sequence("first", "last")))
        ).withColumn("place", F.explode(positions))
        # Depending on the partition id stops a filter from recomputing the hash at each use.
        .withColumn(
            "value", F.when(F.spark_partition_id() >= 0, substring_hash).otherwise(0)
        )
    )


def _bloom_filter_probes(pieces: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the probes that pass a Bloom filter of their cell's segments; no match is lost."""
    value, one = F.col("value"), F.lit(1).cast("long")
    word_index = F.shiftright(
        F.shiftrightunsigned(value, 32) * F.col("words"), 32
    ).cast("int")
    bits = [
        F.shiftright(value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_SEGMENT_MARKS)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", one, bit) for bit in bits],
    )

    def to_dense(sparse_words: Column) -> Column:
        def backfill(entry: Column, i: Column) -> Column:
            previous = F.coalesce(F.get(sparse_words, i - 1)["word"], F.lit(-1))
            return F.array_repeat(entry["marks"], entry["word"] - previous)

        return F.flatten(F.transform(sparse_words, backfill))

    bloom_filters = (
        segments.groupBy("task", "cell", word_index.alias("word"))
        .agg(F.bit_or(mask).alias("marks"))
        .groupBy("task", "cell")
        .agg(F.sort_array(F.collect_list(F.struct("word", "marks"))).alias("used"))
        .select("task", "cell", let(F.col("used"), to_dense).alias("sieve"))
    )
    probes = _hash_substrings(
        pieces.join(bloom_filters.hint("shuffle_hash"), ["task", "cell"]),
        _probe_positions(),
    )
    return probes.where(
        F.coalesce(F.get("sieve", word_index), F.lit(0)).bitwiseAND(mask) == mask
    )


def _overlaps_cells(cells: list[_Cell], chars_per_edit: int) -> Column:
    """Check whether a string's length allows it to have a piece in one of the cells."""
    shortest = min((_band_min_length(cell.band) for cell in cells), default=1)
    longest = max((cell.longest for cell in cells), default=0)
    return F.col("length").between(shortest, longest + longest // chars_per_edit)


def _split_into_pieces(
    strings: DataFrame, cells: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Extract the piece each string probes per cell, in its own band and those of shorter matches."""
    length, width, side, last = map(F.col, ("length", "width", "side", "last"))
    bands = F.sequence(
        _length_band(_min_match_length(chars_per_edit)), _length_band(length)
    )
    max_segment = floor_div(
        floor_div(F.least(length, "longest"), chars_per_edit) - side, 2
    )
    start = _piece_start()
    stop = F.least(last * (width + 1) + width, length)
    offset = F.when(side == 0, start).otherwise(length - stop)
    piece = F.substring("symbols", offset + 1, stop - start).alias("piece")
    # Nullable keys get a null filter for only some consumers, which prevents shuffle reuse.
    keys = [F.coalesce(key, F.lit(0)).alias(key) for key in ("task", "cell")]
    return (
        strings.withColumn("symbols", _single_byte_text())
        .withColumn("band", F.explode(F.when(F.col("symbols").isNotNull(), bands)))
        .join(F.broadcast(cells), "band")
        .withColumn("last", F.least(last, max_segment))
        .where(last >= F.col("first"))
        .withColumn("own", length <= F.col("longest"))
        .select(
            *keys,
            "words",
            "width",
            "side",
            "first",
            "last",
            "own",
            "length",
            "serial",
            piece
        )
    )


def _single_byte_text() -> Column:
    """Encode the text as one byte per character, using the last byte of its UTF-8 encoding.

    Unlike with a string, a substring of binary data does not scan everything before it. Different
    characters can map to the same byte, which may add false candidates but never loses a match.
    """
    encoded = F.col("text").cast("binary")
    last_bytes = F.regexp_replace(F.decode(encoded, "ISO-8859-1"), _LEADING_BYTES, "")
    is_ascii = F.col("length") == F.octet_length("text")
    return F.when(is_ascii, encoded).otherwise(F.encode(last_bytes, "ISO-8859-1"))


def _piece_start() -> Column:
    return F.col("first") * (F.col("width") - 1)


def _place(offset: Column) -> Column:
    """Convert a substring's offset to its start position in the piece, negative from the end."""
    piece_offset = offset - _piece_start()
    return F.when(F.col("side") == 0, piece_offset + 1).otherwise(
        -piece_offset - F.col("width")
    )


def _probe_positions() -> Column:
    """Return the positions a segment can shift to, except those the previous segment covers."""
    number, width = F.col("number"), F.col("width")
    first_uncovered = F.when(number > F.col("first"), (number - 1) * (width + 1) + 1)
    min_offset = F.greatest(number * (width - 1), first_uncovered)
    max_offset = number * (width + 1)
    return F.sequence(_place(min_offset), _place(max_offset))


def _is_segment() -> Column:
    position, width = F.col("place"), F.col("width")
    offset = (
        F.when(position > 0, position - 1).otherwise(-position - width) + _piece_start()
    )
    in_cell = offset.between(F.col("first") * width, F.col("last") * width)
    return F.col("own") & (offset % width == 0) & in_cell


def _joined(segments: DataFrame, probes: DataFrame, chars_per_edit: int) -> DataFrame:
    """Join probes to segment buckets and return the resulting entries.

    Strings also probe their own segments, so only a bucket's sole owner has to be added explicitly.
    """
    serial = F.col("serial")
    owner = F.col("owner")
    length = F.col("length")
    buckets = segments.groupBy("task", "code").agg(
        F.count("*").alias("size"),
        F.when(F.min(serial) == F.max(serial), F.min(serial)).alias("owner"),
        F.min(length).alias("shortest"),
        F.xxhash64(F.min(serial), F.max(serial), F.bit_xor(serial), F.count("*")).alias(
            "bucket"
        ),
    )
    length_in_range = F.col("shortest").between(
        _min_match_length(chars_per_edit), length
    )
    entry = make_struct(serial=serial, indexed=F.col("indexed"))
    with_owner = F.array(entry, make_struct(serial=owner, indexed=F.lit(True)))
    entries = F.when(owner.isNull(), F.array(entry)).otherwise(with_owner)
    # Probes far outnumber segments, so use a hash join to avoid sorting them.
    return (
        probes.join(buckets.hint("shuffle_hash"), ["task", "code"])
        .where(owner.isNull() | ((owner != serial) & length_in_range))
        .select("bucket", "size", F.inline(entries))
    )
