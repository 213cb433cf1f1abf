from __future__ import annotations

import random
from itertools import combinations, groupby

import pytest

from newsloom.llm import queries
from newsloom.llm.paragraphs import LSHConfig
from newsloom.llm.substrings import remove_repeats, report_repeats
from tests.llm.corpora import (
    edge_case_rows,
    make_documents,
    replace_words,
    reference_connected_components,
    generate_text,
)
from tests.tables import collect_rows


def reference_remaining_words(rows, min_words=50):
    """Return each document's ID and remaining words after brute-force paragraph and sliding-window deduplication."""
    paragraphs, blocks, first_doc_by_window, removed = [], set(), {}, set()
    for doc_id, text in sorted(rows):
        words, offset = text.lower().split(), 0
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed.update(
                    (doc_id, position) for position in range(start, start + min_words)
                )
        spans = []
        lengths = [len(line.split()) for line in text.split("\n") if line.split()]
        for is_short, run in groupby(lengths, lambda length: length < min_words):
            start = offset
            for length in run:
                spans.append((offset, length))
                offset += length
            if is_short and offset - start >= min_words:
                spans.append((start, offset - start))
                blocks.add((doc_id, start, offset - start))
        for start, length in spans:
            span_words = words[start : start + length]
            paragraphs.append(
                (
                    (doc_id, start, length),
                    set(zip(*(span_words[i:] for i in range(5))))
                    or {tuple(span_words)},
                )
            )
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(paragraphs, 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    )
    clusters = reference_connected_components(edges)
    repeated = set(removed)
    counted = set(removed)
    for paragraph, root in sorted(
        clusters.items(), key=lambda entry: entry[0] in blocks
    ):
        doc_id, offset, n_words = paragraph
        max_prior_length = max(
            (
                length
                for (n, _, length), other_root in clusters.items()
                if other_root == root and n < doc_id
            ),
            default=0,
        )
        positions = [(doc_id, position) for position in range(offset, offset + n_words)]
        if paragraph not in blocks and max_prior_length:
            repeated.update(positions)
            counted.update(positions[:max_prior_length])
        elif max_prior_length >= min_words:
            repeat_offsets = [
                position
                for position in range(offset - 1, offset + n_words + 1)
                if (doc_id, position) in repeated
            ]
            inner_positions = [
                (n, position)
                for n, position in positions
                if repeat_offsets
                and repeat_offsets[0] <= position <= repeat_offsets[-1]
            ]
            for position_set in (repeated, counted):
                position_set.update(
                    inner_positions if len(inner_positions) >= min_words else positions
                )
    for _, run in groupby(
        enumerate(sorted(repeated)), lambda entry: (entry[1][0], entry[1][1] - entry[0])
    ):
        positions = {position for _, position in run}
        if len(positions & counted) >= min_words:
            removed |= positions
    return [
        (n, [word for i, word in enumerate(text.split()) if (n, i) not in removed])
        for n, text in sorted(rows)
    ]


def collect_remaining_words(report):
    return [
        (doc_id, text.split())
        for doc_id, text in collect_rows(report, "doc_id", "text")
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall(threshold):
    bands, rows = LSHConfig(threshold=threshold).shape()
    assert bands * rows <= 80
    assert 1 - (1 - threshold**rows) ** bands >= 0.995


def test_large_paragraph_cluster_and_duplicate_substrings_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(0, 90)
    source_words = generate_text(1, 400).split()
    rows = [
        (
            n,
            f"{generate_text(n, 5)}\n{replace_words(base_text, *rng.sample(range(10, 85, 5), 3))}",
        )
        for n in range(10, 160)
    ]
    for n in range(200, 240):
        start = rng.randrange(300)
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_text(n, 80),
                        *source_words[start : start + rng.randint(45, 70)],
                        generate_text(-n, 80),
                    ]
                ),
            )
        )
    rows += [(300 + n, "again " * (45 + 3 * n)) for n in range(5)]
    report = report_repeats(
        make_documents(spark, rows), banding=LSHConfig(recall=0.99999, tile_size=8)
    )
    assert collect_remaining_words(report) == reference_remaining_words(rows)


def test_remove_repeats_preserves_formatting_and_unaffected_rows(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 49)
    intra_doc_repeat = generate_text(3, 60)
    unchanged_rows = [
        (1, f"{passage}\n{short_passage}"),
        (2, f" kept  {short_passage}\n"),
        (3, f"{intra_doc_repeat}\n{intra_doc_repeat}"),
        *edge_case_rows(),
    ]
    cleaned_by_row = {
        (4, f"Head\n{replace_words(passage, 30)}\nfoot "): "Head\nfoot ",
        (
            5,
            f"{generate_text(5, 40)}  {passage.upper()}\tafter 🙂",
        ): f"{generate_text(5, 40)} after 🙂",
        (6, "Before\n" + passage.replace(" ", "\n", 30)): "Before",
        (None, f"{passage}\nlast"): "last",
    }
    documents = make_documents(
        spark, [*unchanged_rows, *cleaned_by_row, *cleaned_by_row, (7, passage)]
    )
    expected_df = make_documents(
        spark,
        unchanged_rows
        + [
            (doc_id, cleaned_text)
            for (doc_id, _), cleaned_text in cleaned_by_row.items()
        ]
        * 2,
    )
    actual_df = remove_repeats(documents)
    assert actual_df.dtypes == documents.dtypes
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_removes_multiline_near_duplicate_and_keeps_isolated_short_lines(spark):
    first = generate_text(1, 20)
    second = generate_text(2, 27)
    third = generate_text(3, 20)
    rows = [
        (1, f"{first}\n{second}\nSo far\n{third}"),
        (2, f"Head\n{first}\n{replace_words(second, 26)}\n\nSo far\n{third}\nfoot"),
        (
            3,
            f"{first}\n{generate_text(4, 9)}\n{second}\n{generate_text(5, 9)}\n{third}",
        ),
        (4, f"{first}\n{replace_words(second, 0)}\nSo far"),
    ]
    expected = [(n, 69, "Head\nfoot") if n == 2 else (n, 0, text) for n, text in rows]
    assert (
        collect_rows(
            report_repeats(make_documents(spark, rows)),
            "doc_id",
            "removed_words",
            "text",
        )
        == expected
    )


def test_removes_short_lines_that_are_near_duplicates_only_as_a_block(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 20)
    third = generate_text(3, 40)
    rows = [
        (1, f"{first}\n{second}\n{third}"),
        (2, f"Head\n{first}\n{replace_words(second, 8, 11)}\n{third}"),
        (3, f"{first} {replace_words(second, 8, 11)} {third}".replace(" ", "\n")),
    ]
    assert collect_remaining_words(report_repeats(make_documents(spark, rows))) == [
        (1, rows[0][1].split()),
        (2, ["Head"]),
        (3, []),
    ]


def test_query_matches_brute_force(spark, tiny_data):
    rows = collect_rows(
        queries.load_table(spark, tiny_data, "documents"), "doc_id", "text"
    )
    report = queries.repeated_passages(spark, tiny_data)
    expected = reference_remaining_words(rows)
    assert collect_remaining_words(report) == expected
    removed_counts = [
        (n, len(text.split()) - len(remaining_words))
        for (n, text), (_, remaining_words) in zip(rows, expected)
    ]
    assert collect_rows(report, "doc_id", "removed_words", "has_repeats") == [
        (n, count, count > 0) for n, count in removed_counts
    ]
