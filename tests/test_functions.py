from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, datetime, timezone

from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from newsloom.functions.arrays import item_counts
from newsloom.functions.numbers import round_half_up, parse_decimal, utc_day
from newsloom.functions.text import (
    term_bucket,
    term_hash,
    trim_controls,
    whitespace_tokens,
    word_tokens,
)
from newsloom.session import create_small_dataframe

VALUE_COL = "value"


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"{VALUE_COL} {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def random_texts():
    """Generate synthetic random strings that exercise lowercasing and tokenization edge cases."""
    rng = random.Random(1)
    return [
        "".join(rng.choices("aabBZ_7 \t\n\x0b-'éKİ\xa0😀", k=rng.randint(0, 40)))
        for _ in range(500)
    ]


def test_word_tokens_on_known_inputs(spark):
    expected = {
        "Don't STOP-me now": ["don", "stop", "me", "now"],
        "mp3 2016 a_b __ x": ["a_b", "__"],
        "café über niño": ["caf", "ber", "ni"],
        "Kelvin": ["elvin"],
        "": [],
        None: [],
    }
    assert evaluate(spark, word_tokens(VALUE_COL), expected) == list(expected.values())


def test_word_tokens_match_reference_on_random_text(spark):
    texts = random_texts()
    expected = [
        [
            token.lower()
            for token in re.findall("[A-Za-z0-9_]+", text)
            if len(token) > 1 and not re.search("[0-9]", token)
        ]
        for text in texts
    ]
    assert evaluate(spark, word_tokens(VALUE_COL), texts) == expected


def test_word_tokens_respect_column_boundaries_and_custom_pattern(spark):
    assert evaluate(
        spark, word_tokens(VALUE_COL, VALUE_COL, pattern=r"\p{L}+"), ["Café"]
    ) == [["café", "café"]]


def test_counts_terms_in_large_text_without_truncation(spark):
    text = "ab cd " * 200_000 + "e" * 300_000 + "1 " + "z" * 300_000
    (counts,) = evaluate(
        spark, item_counts(word_tokens(VALUE_COL), "term", "tf"), [text]
    )
    assert counts == [("ab", 200_000), ("cd", 200_000), ("z" * 300_000, 1)]


def test_whitespace_tokens_match_reference(spark):
    texts = [*random_texts(), "ΟΔΟΣ ΟΔΟΣ."]
    trimmed = [text.lower().rstrip(" \t\n\x0b") for text in texts]
    expected = [re.split("[ \t\n\x0b]", text) if text else [] for text in trimmed]
    assert evaluate(spark, whitespace_tokens(VALUE_COL), [*texts, None]) == [
        *expected,
        [],
    ]


def test_whitespace_tokens_match_spark_tokenizer(spark):
    texts = create_small_dataframe(
        spark, [(" Two  Spaces,\tand more \n",), ("one",)], "text string"
    )
    tokenized = (
        Tokenizer(inputCol="text", outputCol="theirs")
        .transform(texts)
        .select("theirs", whitespace_tokens("text"))
    )
    assert all(expected == actual for expected, actual in tokenized.collect())


def test_term_hash_wraps_as_signed_int32(spark):
    words = ["spark", "football", "environment", "polygenelubricants"]
    assert evaluate(spark, term_bucket(col(VALUE_COL), 1000), words) == [
        365,
        909,
        123,
        352,
    ]
    assert evaluate(spark, term_hash(col(VALUE_COL)), ["polygenelubricants", "ab"]) == [
        -(2**31),
        97 * 31 + 98,
    ]


def test_item_counts_match_python_counter(spark):
    rng = random.Random(2)
    arrays = [rng.choices(range(6), k=length) for length in range(20)]
    counts = evaluate(spark, item_counts(VALUE_COL, "item", "n"), arrays, "array<int>")
    assert counts == [sorted(Counter(array).items()) for array in arrays]


def test_parse_decimal_accepts_only_well_formed_finite_values(spark):
    valid = {"1": 1.0, "+1.50": 1.5, "-1.5E205": -1.5e205, "007e-2": 0.07}
    invalid = [
        "",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x1",
        "١",
        None,
    ]
    parsed = evaluate(spark, parse_decimal(col(VALUE_COL)), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_round_half_up_uses_double_arithmetic(spark):
    assert evaluate(
        spark, round_half_up(col(VALUE_COL), 2), [29 / 200, 0.125, None], "double"
    ) == [0.14, 0.13, None]


def test_trim_controls_preserves_inner_and_non_breaking_spaces(spark):
    assert evaluate(spark, trim_controls(VALUE_COL), ["\0\t a b\x1f\n", "\xa0a"]) == [
        "a b",
        "\xa0a",
    ]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert evaluate(spark, utc_day(VALUE_COL), timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2024, 12, 31),
    ]
