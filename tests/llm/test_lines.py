import random
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import scaled_join, segment_cells
from tablesync.llm.edit_distance import (
    within_variable_edits,
    within_edits,
    within_edits_by_blocks,
)
from tablesync.llm.edit_join import find_near_duplicates
from tablesync.llm.lines import dedup_lines
from tablesync.llm.scaled_join import find_scaled_near_duplicates
from tablesync.sources import workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    create_docs_df,
    split_words,
)
from tests.support import to_multiset, create_df


def is_within_edit_distance(a, b, max_edits):
    """Check the edit distance bound by recursively trying each edit at the first mismatch."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    pos = next((pos for pos, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), None)
    edit_ops = ((1, 1), (1, 0), (0, 1))
    return pos is None or any(
        is_within_edit_distance(a[pos + i :], b[pos + j :], max_edits - 1)
        for i, j in edit_ops
    )


def distance(a, b):
    """Compute the Levenshtein distance with row-by-row dynamic programming."""
    code_points = np.array([ord(char) for char in b])
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def edited(text, num_edits, rng, alphabet="abé😀"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def generate_variants(rng, count, base_texts):
    return [
        edited(rng.choice(base_texts), rng.randint(0, 5), rng) for _ in range(count)
    ]


def assert_join_equals_brute_force(spark, texts, max_edits, **kwargs):
    strings_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    expected = [
        (n,)
        for n, text in enumerate(texts)
        if any(is_within_edit_distance(text, other, max_edits) for other in texts[:n])
    ]
    assert 0 < len(expected) < len(texts) - 10
    assert to_multiset(
        find_near_duplicates(strings_df, max_edits, **kwargs)
    ) == to_multiset(expected)


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_banded_edit_distance_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("abé😀", k=length)) for length in (0, 1, 3, 9, 90) * 600
    ]
    pairs = [(text, edited(text, rng.randint(0, edits + 3), rng)) for text in texts]
    pairs_df = create_df(spark, pairs, "a string, b string")
    result_df = pairs_df.select("a", "b", within_edits(F.col("a"), F.col("b"), edits))
    assert to_multiset(result_df) == to_multiset(
        [(a, b, is_within_edit_distance(a, b, edits)) for a, b in pairs]
    )


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_join_matches_brute_force_across_lengths(spark, edits):
    rng = random.Random(edits)
    base_texts = ["".join(rng.choices("abcdé😀", k=length)) for length in range(110)]
    assert_join_equals_brute_force(
        spark, generate_variants(rng, 700, base_texts), edits
    )


def test_edit_join_finds_all_matches_in_skewed_buckets(spark, each_route):
    rng = random.Random(0)
    template = prose(1, 8) + " {} " + prose(2, 5)
    texts = generate_variants(rng, 200, [prose(3, 9), "ab" * 20])
    texts += [
        template.format(rng.randrange(10 ** rng.randint(1, 7))) for _ in range(200)
    ]
    rng.shuffle(texts)
    assert_join_equals_brute_force(spark, texts, 2, crowd=4)


def test_variable_edit_threshold_is_exact_at_boundary(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abéè😀", k=length)) for length in (0, 1, 9, 90, 400) * 40
    ]
    pairs = [(text, edited(text, rng.randint(0, 90), rng)) for text in texts]
    pairs_df = create_df(
        spark, [(a, b, distance(a, b)) for a, b in pairs], "a string, b string, d int"
    )
    checks = [
        within_variable_edits(F.col("a"), F.col("b"), F.col("d") + delta)
        for delta in (-1, 0, 1)
    ]
    assert set(map(tuple, pairs_df.where("d > 0").select(*checks).collect())) == {
        (False, True, True)
    }


@pytest.mark.parametrize("chars_per_edit, crowd", [(20, 64), (7, 1)])
def test_scaled_join_matches_brute_force(spark, each_route, chars_per_edit, crowd):
    rng = random.Random(chars_per_edit)
    lengths = [*range(0, 130, 3), 180, 380, 700]
    base_texts = [
        "ab" * 60,
        *["".join(rng.choices("abcdé😀", k=length)) for length in lengths],
    ]
    texts = [
        edited(base, rng.randint(0, 2 * len(base) // chars_per_edit), rng)
        for base in base_texts * 10
    ]
    strings_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    max_edits_sql = f"least(length(text), length(other)) div {chars_per_edit}"
    pairs_df = strings_df.join(
        strings_df.toDF("earlier", "other"), F.expr("earlier < id")
    )
    expected = set(
        pairs_df.where(f"levenshtein(text, other) <= {max_edits_sql}")
        .select("id")
        .collect()
    )
    assert 100 < len(expected) < len(texts) - 100
    assert to_multiset(
        find_scaled_near_duplicates(strings_df, chars_per_edit, crowd)
    ) == to_multiset(list(expected))


def test_scaled_join_matches_on_single_shifted_segment(spark):
    texts = []
    for length, width in [(60, 15), (200, 18), (1500, 19)]:
        offsets = [(i % 2, i // 2 * width) for i in range(length // 20 + 1)]
        midpoints = [
            length - offset - 7 if from_end else offset + 7
            for from_end, offset in offsets
        ]
        for unedited_pos in midpoints:
            for repeats in (0, 2):
                base, edit_positions = prose(len(texts), length)[:length], set(
                    midpoints
                ) - {unedited_pos}
                variant = "".join(
                    c * repeats if pos in edit_positions else c
                    for pos, c in enumerate(base)
                )
                texts += [base, variant]
    strings_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    # Deletions shorten the string, which lowers its threshold below the number of edits applied.
    assert to_multiset(find_scaled_near_duplicates(strings_df, 20)) == to_multiset(
        [(n,) for n in range(3, len(texts), 4)]
    )


def get_shuffle_file_sizes(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize("freed, bytes_per_char", [(False, 4), (True, 0.5)])
def test_scaled_join_limits_shuffle_size_and_cleans_up_files(
    spark, monkeypatch, freed, bytes_per_char
):
    if not freed:
        monkeypatch.setattr(
            workspace, "_SHUFFLE_CLEANUP", "spark.tablesync.unused", raising=False
        )
    texts = [prose(n, 200) for n in range(1000)]
    rows = [*enumerate(texts), (1000, f"#{texts[7]}")]
    strings_df = workspace.staged(create_df(spark, rows, "id long, text string"))
    existing_files = get_shuffle_file_sizes(spark)
    file_sizes = {}
    original_write_files = workspace.write_files

    def spy_write_files(*args, **kwargs):
        files = original_write_files(*args, **kwargs)
        file_sizes.update(get_shuffle_file_sizes(spark))
        return files

    monkeypatch.setattr(workspace, "write_files", spy_write_files)
    result_df = find_scaled_near_duplicates(strings_df, 20)
    shuffle_bytes = sum(
        size for file, size in file_sizes.items() if file not in existing_files
    )
    assert to_multiset(result_df) == to_multiset([(1000,)])
    assert shuffle_bytes < bytes_per_char * sum(map(len, texts))


def generate_scrambled_copies(count):
    """Generate synthetic variants of a line by swapping adjacent characters.

    The variants are similar, but rarely within the edit threshold of each other.
    """
    rng, texts = random.Random(count), []
    for _ in range(count):
        chars = list(prose(1, 200)[:200])
        for pos in rng.sample(range(0, 200, 2), 6):
            chars[pos], chars[pos + 1] = chars[pos + 1], chars[pos]
        texts.append("".join(chars))
    return texts


def find_near_duplicate_ids(strings_df):
    pairs_df = strings_df.repartition(8).join(
        strings_df.toDF("earlier", "other"), F.expr("earlier < id")
    )
    max_edits_sql = "int(least(length(text), length(other)) div 20)"
    return to_multiset(
        pairs_df.where(f"levenshtein(text, other, {max_edits_sql}) >= 0")
        .select("id")
        .distinct()
    )


def test_shuffle_size_scales_linearly_with_similar_string_count(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_SHUFFLE_CLEANUP", "spark.tablesync.unused")
    file_sizes = {}
    shuffle_bytes = []
    original_write_files = workspace.write_files

    def spy_write_files(*args, **kwargs):
        files = original_write_files(*args, **kwargs)
        file_sizes.update(get_shuffle_file_sizes(spark))
        return files

    monkeypatch.setattr(workspace, "write_files", spy_write_files)
    for count in (150, 600):
        rows = list(enumerate(generate_scrambled_copies(count)))
        strings_df = workspace.staged(create_df(spark, rows, "id long, text string"))
        existing_files = set(file_sizes)
        result_df = find_scaled_near_duplicates(strings_df, 20)
        shuffle_bytes.append(
            sum(size for file, size in file_sizes.items() if file not in existing_files)
        )
        expected = find_near_duplicate_ids(strings_df)
        assert 0 < expected.total() < count / 2
        assert to_multiset(result_df) == expected
    assert shuffle_bytes[1] < 6 * shuffle_bytes[0]


def test_scaled_join_finds_all_matches_across_lanes_and_tiles(spark, each_route):
    rng = random.Random(0)
    texts = generate_scrambled_copies(150)
    # Edits accumulate across chained variants, so near-duplicates end up in different clusters.
    for _ in range(250):
        texts.append(edited(rng.choice(texts[-40:]), rng.randint(6, 16), rng))
    rng.shuffle(texts)
    strings_df = workspace.staged(
        create_df(spark, list(enumerate(texts)), "id long, text string")
    )
    expected = find_near_duplicate_ids(strings_df)
    assert 50 < expected.total() < len(texts) - 100
    assert (
        to_multiset(
            find_scaled_near_duplicates(strings_df, 20, crowd=1, task_segments=400)
        )
        == expected
    )


def test_scaled_join_finds_all_matches_when_cells_exceed_task_limit(spark):
    rng = random.Random(0)
    base_texts = [
        "".join(rng.choices("abcdé😀", k=length)) for length in [70] * 60 + [140] * 15
    ]
    texts = [
        edited(base, rng.randint(0, len(base) // 12), rng) for base in base_texts * 8
    ]
    strings_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    pairs_df = strings_df.join(
        strings_df.toDF("earlier", "other"), F.expr("earlier < id")
    )
    matches_df = pairs_df.where(
        "levenshtein(text, other) <= least(length(text), length(other)) div 20"
    )
    expected = set(matches_df.select("id").collect())
    assert 100 < len(expected) < len(texts) - 100
    assert to_multiset(
        find_scaled_near_duplicates(strings_df, 20, task_segments=30)
    ) == to_multiset(list(expected))


def test_unmatched_probes_are_filtered_before_join(spark, monkeypatch):
    row_counts = []
    original_join = segment_cells._joined

    def spy_join(segments, probes, chars_per_edit):
        row_counts.append((segments.count(), probes.count()))
        return original_join(segments, probes, chars_per_edit)

    monkeypatch.setattr(segment_cells, "_joined", spy_join)
    texts = [prose(n, 200) for n in range(200)]
    rows = [(n, len(text), text) for n, text in enumerate([*texts, f"#{texts[7]}#"])]
    strings_df = create_df(spark, rows, "serial long, length int, text string")
    entries_df = segment_cells.find_shared_entries(strings_df, 20, 100_000)
    assert {7, 200} <= {row.serial for row in entries_df.collect()}
    [(segment_count, probe_count)] = row_counts
    assert segment_count < probe_count < 3 * segment_count


def test_lines_sharing_only_a_phrase_skip_best_candidate_check(spark, monkeypatch):
    pair_counts = []
    original_close_in_pairs = scaled_join.close_in_pairs

    def spy_close_in_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return original_close_in_pairs(pairs, *args)

    monkeypatch.setattr(scaled_join, "close_in_pairs", spy_close_in_pairs)
    texts = [prose(0, 50)[:20] + prose(n, 200)[:380] for n in range(1, 20)]
    # Only the shared prefix is unchanged, but the line is still within the edit threshold.
    edit_positions = {*range(26, 209, 19), *range(392, 210, -19)}
    texts += [
        f"{texts[3]}#",
        "".join("#" if pos in edit_positions else c for pos, c in enumerate(texts[5])),
    ]
    strings_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    assert to_multiset(find_scaled_near_duplicates(strings_df, 20)) == to_multiset(
        [(19,), (20,)]
    )
    assert sum(pair_counts) <= 2


def test_segment_shifts_count_characters_not_bytes(spark):
    rng, texts = random.Random(0), []
    for unedited_pos in (7, 22, 37, 52):
        for inserted_char in "#ą€😀":
            base = "".join(rng.choices("abéąя€語😅", k=60))
            edit_positions = {7, 22, 37, 52} - {unedited_pos}
            texts += [
                base,
                "".join(
                    c + inserted_char * (pos in edit_positions)
                    for pos, c in enumerate(base)
                ),
            ]
    strings_df = create_df(spark, list(enumerate(texts)), "id long, text string")
    assert to_multiset(find_scaled_near_duplicates(strings_df, 20)) == to_multiset(
        [(n,) for n in range(1, len(texts), 2)]
    )


def test_block_check_finds_most_matches_without_false_positives(spark):
    rng = random.Random(0)
    texts = [
        "",
        "ab" * 150,
        "abcde" * 40,
        *[prose(n, 10 * n) for n in range(1, 10)],
    ] * 15
    pairs = [(text, edited(text, rng.randint(1, 20), rng)) for text in texts]
    pairs += [(text, text[90:] + text[:90]) for text in texts[:12]]
    pairs_df = create_df(
        spark, [(a, b, distance(a, b)) for a, b in pairs], "a string, b string, d int"
    )
    checks = [
        within_edits_by_blocks(F.col("a"), F.col("b"), F.col("d") + delta)
        for delta in (-1, 0)
    ]
    false_positives, true_positives = (
        pairs_df.where("d > 0").select(*map(F.count_if, checks)).first()
    )
    assert false_positives == 0 and true_positives > len(pairs) / 2


def test_edit_threshold_scales_with_line_length(spark):
    words = prose(1, 52).split()
    texts = [" ".join(words), " ".join([*words[:20], "DIFFERENT", *words[21:]])]
    for length, max_edits in [(59, 2), (60, 3), (200, 10), (3000, 150)]:
        for num_edits in (max_edits, max_edits + 1):
            line = prose(len(texts), length)[:length]
            edit_positions = set(
                random.Random(num_edits).sample(range(length), num_edits)
            )
            texts += [
                line,
                "".join(
                    "#" if pos in edit_positions else c for pos, c in enumerate(line)
                ),
            ]
    rows = collect_by_doc_id(dedup_lines(documents(spark, texts)))
    assert [rows[n].n_near_removed for n in range(len(texts))] == [0, 1] + [
        0,
        1,
        0,
        0,
    ] * 4
    assert [rows[n].deduped_text for n in range(2)] == [texts[0], ""]


@pytest.mark.parametrize("chars_per_edit", [20, 1000])
def test_dedup_lines_matches_brute_force(spark, chars_per_edit):
    def is_near_duplicate(a, b):
        min_length = min(len(a), len(b))
        return min_length >= 20 and is_within_edit_distance(
            a, b, max(2, min_length // chars_per_edit)
        )

    rng = random.Random(1)
    base_texts = ["", " ", *[prose(n, 2 + n % 12) for n in range(60)]]
    texts = [
        *EDGE_CASE_TEXTS,
        *["\n".join(generate_variants(rng, 5, base_texts)) for _ in range(80)],
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        exact_count = 0
        for line in lines:
            has_near_match = any(is_near_duplicate(line, other) for other in seen)
            exact_count += line in seen
            kept_lines += [] if has_near_match or line in seen else [line]
            seen |= {line} if split_words(line) else set()
        counts = (len(lines), exact_count, len(lines) - len(kept_lines) - exact_count)
        expected.append((doc_id, text, text and "\n".join(kept_lines), *counts))
    assert to_multiset(
        dedup_lines(documents(spark, texts), chars_per_edit=chars_per_edit)
    ) == to_multiset(expected)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    rows = [(1, "a\nb\nb"), (1, "a\nb\nb"), (None, "a"), (2, "b\na")]
    result_df = dedup_lines(create_docs_df(spark, rows)).select(
        "doc_id", "deduped_text", "n_exact_removed"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "b", 2), (1, "b", 2), (None, "a", 0), (2, "", 2)]
    )


def test_handles_very_long_lines_and_texts(spark, each_route):
    long_line = prose(1, 20_000)
    rows = collect_by_doc_id(
        dedup_lines(
            documents(spark, [long_line, f"x{long_line[1:]}y", "same\n" * 50_000])
        )
    )
    assert [rows[n].deduped_text for n in range(3)] == [long_line, "", "same\n"]
