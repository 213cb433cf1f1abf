"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from newsloom.llm.hashing import mix
from newsloom.llm.words import DIGIT, Alphabet, Characters, Words

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, money and a few others. Slashes separate alternative spellings of a unit.
UNITS = """
    mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres
    meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres
    inch/inches ft/foot/feet yd/yard/yards mile/miles acre/acres hectare/hectares
    mg/milligram/milligrams gram/grams kg/kilogram/kilograms oz/ounce/ounces lb/lbs/pound/pounds ton/tons/tonne/tonnes
    ml/milliliter/milliliters/millilitre/millilitres liter/liters/litre/litres cup/cups pint/pints gallon/gallons
    sec/second/seconds min/minute/minutes hr/hour/hours day/days week/weeks month/months year/years
    cent/cents usd/dollar/dollars eur/euro/euros yen rupee/rupees
    percent degree/degrees mph kph watt/watts volt/volts joule/joules calorie/calories
"""
# Words that often start an English sentence or question. They are not treated as names, even when capitalized.
SENTENCE_STARTERS = """
    a an the this that these those each every all some any no both another
    i you he she it we they my your his her its our their there
    who whom whose what which when where why how
    if and but or so because while since although then now next first last finally also however
    in on at of to for from by with as after before during
    is are was were be do does did has have had can could would should
    find calculate compute determine solve suppose assume given let consider explain write
"""


class Tokens(NamedTuple):
    """A tokenized view of a batch of texts. Token ``t`` covers the words ``first[t]`` through ``last[t]``.

    ``symbols`` are the hashes compared when matching. ``values`` hash the content of each placeholder, and are 0 for
    other tokens. ``plain`` marks literal tokens, as opposed to parameters.
    """

    symbols: np.ndarray
    values: np.ndarray
    plain: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Canonicalizer:
    """Converts texts to tokens, ignoring case and punctuation except that an initial capital marks a name."""

    def __init__(self):
        self._alphabet = Alphabet()
        lexicon = [(word, LITERAL, word) for word in SENTENCE_STARTERS.split()]
        lexicon += [(word, NUMBER, word) for word in NUMBER_WORDS.split()]
        lexicon += [
            (word, UNIT, unit.split("/")[0])
            for unit in UNITS.split()
            for word in unit.split("/")
        ]
        spellings, types, canonical_forms = zip(*lexicon)
        self._listed, order = np.unique(self.words(spellings).hashes, return_index=True)
        self._types, self._meanings = (
            np.array(types)[order],
            self.words(canonical_forms).hashes[order],
        )
        self._may_be_listed = np.isin(np.arange(2**16), self._listed >> 48)

    def words(self, texts: list[str]) -> Words:
        """Split texts into runs of letters and runs of digits."""
        characters = Characters(texts, self._alphabet)
        char_classes = characters.kinds * (characters.kinds >= DIGIT)
        boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(char_classes[boundaries])
        return Words(
            characters, boundaries[start_indices], boundaries[start_indices + 1]
        )

    def views(self, words: Words) -> tuple[Tokens, Tokens]:
        """Return the verbatim view and the template view of the words.

        The verbatim view matches copies whose case was changed, which defeats name detection. In the template, adjacent
        parameters of the same type at most one character apart share one placeholder, as in "1,250.5" or "Mary Ann".
        """
        characters = words.characters
        starts = words.starts
        positions = np.arange(len(words))
        first_is_upper, second_is_upper = (
            characters.codes[i] != characters.lower[i] for i in (starts, starts + 1)
        )
        types = NAME * (first_is_upper & ~second_is_upper & (words.ends - starts > 1))
        types[characters.kinds[starts] == DIGIT] = NUMBER
        values = words.hashes.copy()
        matches = np.flatnonzero(self._may_be_listed[values >> 48])
        entries = self._listed.searchsorted(values[matches]) % len(self._listed)
        matches, entries = (
            indices[self._listed[entries] == values[matches]]
            for indices in (matches, entries)
        )
        types[matches], values[matches] = self._types[entries], self._meanings[entries]
        verbatim = Tokens(
            words.hashes, np.zeros_like(values), types != NUMBER, positions, positions
        )

        is_boundary = np.ones(len(words) + 1, bool)
        is_boundary[1:-1] = (
            (types[1:] == LITERAL)
            | (types[1:] != types[:-1])
            | (starts[1:] - words.ends[:-1] > 1)
        )
        is_boundary[words.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        first = bounds[:-1]
        is_literal = types[bounds[:-1]] == LITERAL
        symbols = np.where(
            is_literal, words.hashes[first], mix(np.arange(4))[types[first]]
        )
        return verbatim, Tokens(
            symbols,
            np.add.reduceat(values, first) * ~is_literal,
            is_literal,
            first,
            bounds[1:] - 1,
        )
