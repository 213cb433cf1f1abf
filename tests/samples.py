"""Small tables for the tests. All texts, names and damaged lines in here are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timezone
from math import inf, nan

import numpy as np

from tests.tables import to_sparse_rows

FOUR_ARTICLES = [
    (1, "The goal", "the goal and the match 2016", "Football"),
    (2, "The match", "a late goal", "Football"),
    (3, "The film", "film and star", "Film"),
    (4, "The vote", "late vote, mp3", "Politics"),
]

TOPICS = {
    "Sport": "goal match team coach league keeper",
    "sport": "race track lap medal sprint relay",
    ' Café "talk" ': "bean roast cup milk brew crema",
    "Politics": "vote party law seat poll bill",
}
LATE_EVENING = datetime(2025, 1, 1, 23, 59, 59, 999999, timezone.utc)
MIDNIGHT = datetime(2025, 1, 2, tzinfo=timezone.utc)


def generate_articles(count: int, seed: int) -> list[tuple[str, str, str]]:
    """Generate (title, text, category) rows with per-category vocabularies; about half belong to one category."""
    rng = random.Random(seed)
    articles = []
    for category in rng.choices(list(TOPICS), weights=[3, 1, 1, 1], k=count):
        words = rng.choices(
            f"{TOPICS[category]} the and of The, news".split(), k=rng.randint(3, 20)
        )
        rare_word = "".join(rng.choices("abcdefg", k=3))
        articles.append(
            (f"{words[0].title()} today", " ".join([*words, rare_word]), category)
        )
    return articles


def make_article_lines(count: int = 60) -> list[str]:
    """Build article file lines, leaving every fifth unlabelled and appending one malformed line."""
    lines = [
        "\t".join([str(article_id), title, text, category if article_id % 5 else ""])
        for article_id, (title, text, category) in enumerate(
            generate_articles(count, seed=2)
        )
    ]
    return [*lines, "cut\tshort"]


def make_topic_lines() -> list[str]:
    """Build labelled lines for three topics, each with enough unique terms for a word bag, plus one with no text."""
    rng = random.Random(5)
    suffixes = [first + second for first in "abcdefghijkl" for second in "abcdefghij"]
    lines = [
        f"{article_id}\t\t{' '.join(topic + suffix for suffix in rng.choices(suffixes, k=60))}\t{topic}"
        for article_id, topic in enumerate(["film", "goal", "vote"] * 400)
    ]
    return [*lines, "0\t\t\tfilm"]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build every input table, mixing regular rows with nulls, duplicates, ties, empty texts and malformed lines."""
    edge_case_articles = [
        (None, None, "Sport"),
        ("", " \t\n", "Wordless"),
        ("1 2", "3 x", None),
        ("Uncategorized goal", "unheard of words", None),
        ("Don't STOP-me", "mp3 a_b __ café Kelvin 😀smile now\x0bthen\r\n\n", "Sport"),
        ("Reprint", "  leading  and trailing  ", "Sport"),
        ("Reprint", "  leading  and trailing  ", "Politics"),
        ("Long", "polygenelubricants " + "z" * 500 + " vote" * 300, ""),
    ]
    edge_case_lines = [
        "",
        "\t\t",
        "id\ttitle\ttext\tcategory",
        "7\t\t\tSport",
        "7\t\t\tSport",
        "8\ttitle only\t\t",
        '007\t"open quote\tback\\slash goal\tUnlisted\t\t',
        "1234567890123456789\ttoo\tlong\tSport",
        "-1\tnegative\tid",
        "٣\tarabic\tdigit",
        "5 \tseparator\tafter id",
        "9\tfive\tfields\there\tSport",
        "10\t1\t2",
    ]
    timestamps = [LATE_EVENING, MIDNIGHT, None]
    incoming = [
        (n % 7, title, text, timestamps[n % 3])
        for n, (title, text, _) in enumerate(generate_articles(12, 3))
    ]
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.2, (30, 100))
    counts[0], counts[1], counts[3, 5] = 0, counts[2], 10_000
    embeddings = rng.normal(size=(20, 64)).tolist()
    terms = [
        *" ".join(TOPICS.values()).split(),
        "Goal",
        "é",
        *(f"filler{n}" for n in range(110)),
    ]
    numbers = [0.0, -0.0, 1.0, 1.0, 2.0, 1.5, -1e118, nan, inf, None]
    return {
        "articles": [
            (2**40 + n, *article)
            for n, article in enumerate(generate_articles(40, 1) + edge_case_articles)
        ],
        "documents": [
            (n, text, category)
            for n, (_, text, category) in enumerate(
                generate_articles(20, 4) + edge_case_articles
            )
        ],
        "article_lines": [
            (n, f"{n % 2}.csv", MIDNIGHT, line)
            for n, line in enumerate(make_article_lines(40) + edge_case_lines)
        ],
        "incoming_articles": [
            *incoming,
            incoming[0],
            incoming[0],
            (8, None, None, None),
            (9, "entirely", "novel", MIDNIGHT),
        ],
        "labelled_points": to_sparse_rows(
            counts, [[0, 1, 4, 0, None][n % 5] for n in range(30)]
        ),
        "embeddings": [
            *(
                (n, vector, n % 3 * 5 - 5)
                for n, vector in enumerate(embeddings + embeddings[:2])
            ),
            (30, None, 0),
            (31, embeddings[0], None),
            (32, [1.0] * 63, 0),
            (33, [1.0] * 63 + [None], 0),
            (34, [1.0] * 63 + [nan], 0),
        ],
        "point_lines": list(
            enumerate(
                "1 1:0.5 3:-2|0 2:1e-1  3:0 | +1 1:1.0|1.0|-0 2:2|-1 9:1|# 1 1:1||   |1 0:1|1 2:1 2:1|0 3:1 2:1|x 1:1"
                "|1 1:|1 1:.5|1 1:1e999|1e999 1:1|1 1234567890:1|1\t1:1|1 1:1:1|1 1:NaN|1 1:0.5 3:-2".split(
                    "|"
                )
            )
        ),
        "predictions": [
            *(
                (n, model, label, prediction, timestamps[n % 3])
                for model in ['Bêta "2"/50% a+b', "007", ""]
                for label in numbers
                for n, prediction in enumerate(numbers[len(model) % 4 :])
            ),
            (1, "one class", 1.0, 1.0, MIDNIGHT),
            (2, "one class", 1.0, 0.0, MIDNIGHT),
            (1, "One class", 1.0, 1.0, None),
            (1, "nothing usable", None, 1.0, MIDNIGHT),
        ],
        "prediction_lines": [
            *(
                (n, "a.tsv", line)
                for n, line in enumerate(
                    "1\t1|1.0\t+1e0\t\t| 2 \t 1 |0\t-0.0|2\t-1.5E205|label\tprediction||1|1\t2\t3|\t1|1,5\t1|NaN\t1"
                    "|1\t1e999|1.\t1|1d\t1|1\t1".split("|")
                )
            ),
            (100, "broken.tsv", "x"),
            (101, "single.tsv", "1\t1"),
        ],
        "class_scores": [
            (n, model, class_no, [0, 1, None, 0][n % 4], score)
            for model in ["a", "A"]
            for class_no in [0, 1, 30]
            for n, score in enumerate(numbers * 2 + [0.25] * class_no)
        ],
        "category_list": [
            ("Sport", 2),
            ('Café "talk"', 0),
            ("Politics", 1),
            ("Unused", 3),
        ],
        "stop_words": [("the",), ("THE",), ("and",), ("Café",), ("don't",)],
        "word_vectors": [
            *((term, (1 + 0.3 * rng.normal(size=4)).tolist()) for term in terms),
            ("zero", [0.0] * 4),
            ("twin", [1.0, 2.0, 1.0, 1.0]),
            ("Twin", [1.0, 2.0, 1.0, 1.0]),
            ("short", [0.1] * 4),
            ("opposite", [-2.0] * 4),
        ],
    }
