from __future__ import annotations

import re

from newsloom.llm import queries
from newsloom.llm.decontamination import drop_contaminated, flag_contamination
from newsloom.session import create_small_dataframe
from tests.llm.corpora import edge_case_rows, make_documents, generate_text
from tests.tables import collect_rows

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = "{} gives {} {} {} of flour for the village fair, and later {} returns {} {} to {}. How much is left?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Mary", 12, "kg", "Mary", 5, "kg", "Tom"
)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, "Which planet has the shortest orbit around our sun?"),
    (3, "Is it true?"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (5, None),
    (6, ""),
    (7, ORIGINAL_QUESTION),
    (None, generate_text(7, 12)),
]


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def test_flags_reparameterized_questions_with_consistent_substitutions(
    spark, any_budget
):
    variant = QUESTION_TEMPLATE.format(
        "Anna Lena", "Bo", "1,250.5", "pounds", "Bo", "three", "lbs", "Anna Lena"
    )
    texts = {
        1: f"{generate_text(1, 50_000)} {ORIGINAL_QUESTION} {generate_text(2, 20)}",
        2: f"🙂 {variant}",
        3: ORIGINAL_QUESTION.upper().replace(" ", " | "),
        4: "Quiz: which planet has the shortest orbit around our sun",
        5: QUESTION_TEMPLATE.format("Ann", "Bob", 7, "kg", "Carl", 2, "miles", "Dan"),
        6: "Is it true? 1 2 3 4 5 6 7 8 9 10 11 12. Tom gives Mary 12 kg of flour.",
        7: "Which planet has the shortest",
        8: "orbit around our sun?",
    }
    flagged_rows = flag_contamination(
        make_documents(spark, texts.items(), 1), make_benchmark(spark, BENCHMARK)
    ).collect()
    leaks = {row.doc_id: row.leaks for row in flagged_rows if row.contaminated}
    summary = {
        doc_id: {(leak.item_id, leak.reparameterized) for leak in doc_leaks}
        for doc_id, doc_leaks in leaks.items()
    }
    assert len(flagged_rows) == len(texts)
    assert summary == {
        1: {(1, False)},
        2: {(1, True)},
        3: {(1, False)},
        4: {(2, False)},
    }
    assert ORIGINAL_QUESTION[:-1] in [
        texts[1][leak.start : leak.end] for leak in leaks[1]
    ]
    assert (
        "pounds of flour for the village fair"
        in texts[2][leaks[2][0].start : leaks[2][0].end]
    )


def test_flags_questions_dominated_by_numbers_names_and_units(spark, any_budget):
    # The questions and their variants are synthetic.
    race_template = "{} runs {} {} in {} {} and {} runs {} {} in {} {}. Who is faster?"
    items = {
        1: race_template.format(
            "Tom", 5, "km", 30, "minutes", "Mary", 8, "km", 45, "minutes"
        ),
        2: "Find the median of 12, 15, 7, 22, 31, 9, 18 and 40.",
        3: "17 + 4 * 93 - 28 / 7 + 61 = ?",
        4: f"Sum up {', '.join(map(str, range(500)))}.",
    }
    texts = {
        1: f"{generate_text(1, 30)} {race_template.format('Ann', 3, 'miles', 2, 'hours', 'Bob', 7, 'miles', 4, 'hours')} {generate_text(2, 9)}",
        2: f"{generate_text(3, 30)} {items[2]}",
        3: "Find the median of 1, 2, 3, 4, 5, 6, 7 and 8.",
        4: f"Homework: {items[3]}",
        5: items[4],
        6: race_template.format(
            "Ann", 3, "miles", 3, "hours", "Ann", 3, "km", 3, "days"
        ),
        7: "Find the mean of 1, 2, 3, 4, 5, 6, 7 and 8.",
        8: "Find the median of 12, 15, 7, 22, 31, 9, 18",
        9: "and 40.",
    }
    flagged_df = flag_contamination(
        make_documents(spark, texts.items(), 1),
        make_benchmark(spark, list(items.items())),
    )
    actual = {
        (row.doc_id, leak.item_id, leak.reparameterized)
        for row in flagged_df.collect()
        for leak in row.leaks
    }
    assert actual == {
        (1, 1, True),
        (2, 2, False),
        (3, 2, True),
        (4, 3, False),
        (5, 4, False),
    }


def test_preserves_clean_rows_that_share_an_id_with_contaminated_rows(spark):
    clean_df = make_documents(spark, edge_case_rows())
    documents = clean_df.union(
        make_documents(
            spark,
            [
                (908, ORIGINAL_QUESTION),
                (None, generate_text(7, 12)),
                *[(1, ORIGINAL_QUESTION)] * 2,
            ],
        )
    )
    assert collect_rows(
        drop_contaminated(documents, make_benchmark(spark, BENCHMARK))
    ) == collect_rows(clean_df)
    assert (
        drop_contaminated(documents, make_benchmark(spark, [])).count()
        == documents.count()
    )


def test_query_flags_only_documents_with_10_gram_benchmark_overlap(spark, small_data):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(10))))

    items = collect_rows(queries.load_table(spark, small_data, "benchmark"), "text")
    benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in items))
    documents = collect_rows(
        queries.load_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_rows(
            queries.benchmark_leaks(spark, small_data), "doc_id", "contaminated"
        )
        == expected
    )
