import random
from contextlib import suppress
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    records,
    generate_text,
    split_words,
)
from tests.support import setting, read_rows
from visatide.llm import edit_distance, line_dedup
from visatide.llm.edit_distance import EncodedLines
from visatide.llm.line_dedup import remove_duplicate_lines
from visatide.llm.queries import duplicate_lines
from visatide.llm.segment_join import IndexedBlock
from visatide.llm.segments import EditTolerance
from visatide.workspace import settle


def is_within(a: str, b: str, edits: int) -> bool:
    if abs(len(a) - len(b)) > edits or not edits or not a or not b:
        return a == b or (not (a and b) and len(a + b) <= edits)
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within(a[prefix_len + i :], b[prefix_len + j :], edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def is_within_many(a: str, b: str, edits: int) -> bool:
    """Return whether the edit distance is at most ``edits``, for thresholds too large for brute force.

    Uses the diagonal transition algorithm, tracking the furthest offset in ``a`` on each diagonal per edit count.
    """
    if not any(
        a[n * len(a) // (edits + 1) : (n + 1) * len(a) // (edits + 1)] in b
        for n in range(edits + 1)
    ):
        return False
    furthest = {0: -1}
    for distance in range(edits + 1):
        prev, furthest = furthest, {}
        for diagonal in range(max(-distance, -len(a)), min(distance, len(b)) + 1):
            if abs(len(b) - len(a) - diagonal) <= edits - distance:
                i = max(
                    prev.get(diagonal, -2) + 1,
                    prev.get(diagonal + 1, -2) + 1,
                    prev.get(diagonal - 1, -1),
                )
                i = min(i, end := min(len(a), len(b) - diagonal))
                while i < end and a[i] == b[i + diagonal]:
                    i += 1
                furthest[diagonal] = i
        if furthest.get(len(b) - len(a)) == len(a):
            return True
    return False


def reference_line_dedup(
    texts: dict, tolerance: EditTolerance = EditTolerance()
) -> dict:
    def get_max_edits(length):
        return min(
            length // tolerance.chars_per_edit,
            length if tolerance.most_edits is None else tolerance.most_edits,
        )

    def is_near_duplicate(a, b):
        edits = get_max_edits(min(len(a), len(b)))
        return (is_within if edits <= 3 else is_within_many)(a, b, edits)

    seen, result = {}, {}
    for doc_id in sorted(texts):
        exact_dups, near_dups, retained_lines = [], [], []
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            lengths = range(
                len(line) - get_max_edits(len(line)),
                len(line) + get_max_edits(len(line)) + 1,
            )
            if split_words(line) and line in seen.get(len(line), ()):
                exact_dups.append(line_no)
            elif split_words(line) and any(
                is_near_duplicate(line, other)
                for length in lengths
                for other in seen.get(length, ())
            ):
                near_dups.append(line_no)
            else:
                retained_lines.append(line)
            seen.setdefault(len(line), set()).update(
                [line] if split_words(line) else []
            )
        result[doc_id] = (exact_dups, near_dups, "\n".join(retained_lines))
    return result


def apply_random_edits(
    rng: random.Random, line: str, edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def collect_results(df) -> dict:
    return {
        doc_id: (row["exact_lines"], row["near_lines"], row["text"])
        for doc_id, row in collect_by_id(df).items()
    }


def test_banded_edit_distance_matches_brute_force():
    rng = random.Random(0)
    a = ["".join(rng.choices("ab😀", k=rng.randint(0, 90))) for _ in range(4000)]
    b = [apply_random_edits(rng, line, rng.randint(0, 6)) for line in a]
    thresholds = [rng.randint(0, 4) for _ in a]
    actual = EncodedLines(pa.array(a + b)).within(
        np.arange(len(a)), np.arange(len(a)) + len(a), np.array(thresholds)
    )
    assert actual.tolist() == list(map(is_within, a, b, thresholds))


def test_line_dedup_matches_all_pairs_reference(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    expected = reference_line_dedup(
        {row["doc_id"]: row["text"] for row in read_rows(sf_dir, "documents")}
    )
    actual = collect_by_id(duplicate_lines(spark, sf_dir))
    assert {
        doc_id: (row["n_exact_lines"], row["n_near_lines"], row["text"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (len(exact_dups), len(near_dups), text)
        for doc_id, (exact_dups, near_dups, text) in expected.items()
    }


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(3, 8), EditTolerance(0)]
)
def test_handles_random_edits_and_segment_skew(spark, monkeypatch, tolerance):
    monkeypatch.setattr(line_dedup, "_LINES_PER_BLOCK", 16)
    rng = random.Random(1)
    originals = [generate_text(n, 12)[: rng.randint(6, 60)] for n in range(150)]
    lines = [apply_random_edits(rng, line, rng.randint(0, 4)) for line in originals * 3]
    lines += [
        f"Posted by the editorial team on day {rng.randrange(10**5):05d}"
        for _ in range(120)
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::100]) for doc_id in range(100)}
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        actual = collect_results(
            remove_duplicate_lines(make_documents_df(spark, texts.items()), tolerance)
        )
    assert actual == reference_line_dedup(texts, tolerance)


def test_edit_threshold_scales_with_line_length(spark):
    # Synthetic lines, deliberately corrupted at evenly spaced positions: at the edit threshold and one edit over.
    texts, expected = [], []
    for length, is_substitution, extra_edits in product(
        (16, 47, 48, 162, 495, 496, 572, 5000), (0, 1), (0, 1)
    ):
        for order in (1, -1):
            line, edits = (
                generate_text(len(texts), length)[:length],
                length // 16 + extra_edits,
            )
            positions = {n * length // edits for n in range(edits)}
            corrupted = "".join(
                "#" + char[is_substitution:] if i in positions else char
                for i, char in enumerate(line)
            )
            texts.append("\n".join([line, corrupted][::order]))
            expected.append([] if extra_edits else [1])
    actual = collect_results(
        remove_duplicate_lines(make_documents_df(spark, enumerate(texts)))
    )
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(chars_per_edit=2)],
    ids=["usual", "loosest"],
)
def test_long_and_repetitive_lines_match_all_pairs_reference(
    spark, monkeypatch, tolerance
):
    monkeypatch.setattr(line_dedup, "_CHARS_PER_BLOCK", 2000)
    rng = random.Random(2)
    chars_per_edit = tolerance.chars_per_edit
    # Synthetic lines, deliberately corrupted.
    originals = [
        (generate_text(n, rng.choice([1, 200])) * 300)[
            : rng.randint(1, 50 * chars_per_edit)
        ]
        for n in range(40)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, len(line) // chars_per_edit + 1))
        for line in originals * 4
    ]
    texts = dict(enumerate(lines))
    assert collect_results(
        remove_duplicate_lines(make_documents_df(spark, texts.items()), tolerance)
    ) == reference_line_dedup(texts, tolerance)


def test_edit_distance_is_exact_for_large_thresholds():
    # Synthetic lines, deliberately corrupted.
    rng = random.Random(3)
    a = ["".join(rng.choices("ab😀", k=rng.randint(300, 700))) for _ in range(150)]
    b = [apply_random_edits(rng, line, 90) for line in a]
    thresholds = [rng.randint(35, 65) for _ in a]
    actual = EncodedLines(pa.array(a + b)).within(
        np.arange(len(a)), np.arange(len(a)) + len(a), np.array(thresholds)
    )
    assert actual.tolist() == list(
        map(is_within_many, a, b, thresholds)
    ) and 0 < actual.sum() < len(a)


def test_shuffles_each_line_once_regardless_of_block_count(spark, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(line_dedup, "_LINES_PER_BLOCK", 100)
    # Synthetic lines of equal length, plus a few deliberately corrupted copies.
    rng = random.Random(4)
    lines = [rng.randbytes(500).hex() for _ in range(2000)]
    lines += [f"#{line[1:]}" for line in lines[::100]]
    docs = settle(make_documents_df(spark, enumerate(lines)))
    existing_files = list_shuffle_files()
    deduped_df = remove_duplicate_lines(docs)
    shuffle_bytes = 0
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < 2 * sum(map(len, lines))
    assert sorted(
        doc_id for doc_id, result in collect_results(deduped_df).items() if result[1]
    ) == list(range(2000, 2020))


def match_in_single_block(
    lines: list[str], tolerance: EditTolerance = EditTolerance()
) -> list[int]:
    batch = pa.record_batch(
        {"doc_id": range(len(lines)), "line_no": [0] * len(lines), "line": lines}
    )
    return np.flatnonzero(IndexedBlock(batch, tolerance).match_earlier(batch)).tolist()


def test_skips_edit_distance_for_long_lines_sharing_only_a_prefix(monkeypatch):
    monkeypatch.setattr(
        edit_distance,
        "_reach_the_end",
        lambda *_: pytest.fail("a distance was computed"),
    )
    # Synthetic lines.
    rng = random.Random(5)
    assert (
        match_in_single_block(
            [
                f"All begin with these words: {rng.randbytes(5000).hex()}"
                for _ in range(9)
            ]
        )
        == []
    )


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(5), EditTolerance(chars_per_edit=3)]
)
def test_matches_single_intact_segment_at_any_offset(tolerance):
    # A synthetic line, deliberately corrupted in every segment except one.
    line = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyzé😀", k=1100))
    num_segments = int(tolerance.edits(np.array(len(line)))) + 1
    segment_len = len(line) // num_segments
    segments = [
        line[n * segment_len : (n + 1) * segment_len] for n in range(num_segments)
    ]
    for intact_index in range(0, num_segments, num_segments // 70 + 1):
        corrupted = "".join(
            seg if n == intact_index else f"{seg[0]}#{seg[1:]}"
            for n, seg in enumerate(segments)
        )
        assert match_in_single_block(
            [line, corrupted + line[num_segments * segment_len :]], tolerance
        ) == [1]


def test_handles_edge_cases(spark):
    long_line = generate_text(1, 40_000)
    texts = {
        1: None,
        2: "",
        3: "Yes.\n\n \nYes.\nYes!\n",
        4: "\n \nYes.",
        5: "alone",
        6: f"{long_line}\n{'-' * 60}",
    }
    texts[7] = (
        f"{long_line[:99_000]}#{long_line[99_001:99_500]}{long_line[99_501:]}\nrest"
    )
    deduped_df = remove_duplicate_lines(
        make_documents_df(spark, [*texts.items(), (5, "alone"), (None, "alone")])
    )

    assert collect_results(deduped_df) == reference_line_dedup(texts)
    assert collect_results(deduped_df)[7] == ([], [0], "rest")
    assert sorted(row["doc_id"] for row in records(deduped_df)) == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    assert records(remove_duplicate_lines(make_documents_df(spark, []))) == []
