"""Tokenization and term hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    collate,
    concat_ws,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
)

# Matches a maximal run of two or more ASCII word characters that contains no digits.
WORD_PATTERN = r"(?<!\w)[A-Za-z_]{2,}(?!\w)"
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def word_tokens(*columns: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize the columns into lowercase words, in order. Null columns produce no tokens.

    Words are extracted before lowercasing because a few non-ASCII letters lowercase to ASCII ones.
    """
    words = regexp_extract_all(concat_ws(" ", *columns), lit(pattern), 0)
    return transform(words, lambda word: lower(word))


def unicode_lower(column: Column | str) -> Column:
    """Lowercase using Unicode's default rules. Plain ``lower`` depends on the JVM locale for non-ASCII text."""
    return lower(collate(column, "UNICODE")).cast("string")


def whitespace_tokens(column: Column | str) -> Column:
    """Lowercase text and split on each ASCII whitespace character. Empty tokens are kept unless they are trailing."""
    trimmed = rtrim(column, lit(ASCII_WHITESPACE))
    return when(trimmed != "", split(unicode_lower(trimmed), r"\s")).otherwise(array())


def term_hash(term: Column) -> Column:
    """Compute a term's signed 32-bit polynomial hash: ``hash = 31 * hash + code`` for each character."""
    unsigned = aggregate(
        split(term, ""),
        lit(0).cast("long"),
        lambda acc, char: (acc * 31 + F.ascii(char)).bitwiseAND(0xFFFFFFFF),
    )
    return shiftright(shiftleft(unsigned, 32), 32)


def term_bucket(term: Column, n_buckets: Column | int) -> Column:
    """Assign a term to one of ``n_buckets`` hash buckets."""
    return pmod(term_hash(term), lit(n_buckets))


def trim_controls(column: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters (U+0000 through U+0020)."""
    return btrim(column, lit("".join(map(chr, range(0x21)))))


def tab_fields(line: Column | str) -> Column:
    """Split a line on tabs after stripping trailing tabs. Return an empty array if the stripped line is empty."""
    trimmed = rtrim(line, lit("\t"))
    return when(trimmed != "", split(trimmed, "\t")).otherwise(array())
