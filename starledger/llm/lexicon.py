"""Match a weighted lexicon against text that may use obfuscated spelling."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import ahocorasick

# Cyrillic and Greek letters, digits and symbols used as substitutes for each Latin letter.
# "1" can mean "i" or "l", so both letters normalize to "i".
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вьβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "һн",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
UPPERCASE_HOMOGLYPHS = {"Ζ": "Z", "Η": "H", "Μ": "M", "Ν": "N", "Υ": "Y"}
# Generic combining marks. Any left uncomposed after NFKC are decorative, such as strikethroughs.
COMBINING_MARKS = range(0x300, 0x370)
STEM_WILDCARD = "*"
# Smoothing added to every word count, so that a single-word text does not get the highest score.
PADDING_WORDS = 25

_LEETSPEAK_RUN = re.compile(r"[0-9@$][0-9@$]*")
_LATIN_WORD = re.compile(r"\b[^\WA-Za-z]*+[A-Za-z]\w*")
_TO_LATIN_TABLE = str.maketrans(UPPERCASE_HOMOGLYPHS)


class Lexicon(NamedTuple):
    """Weighted words, phrases and ``stem*`` prefixes. Matches inside ``exceptions`` are ignored.

    A text whose match density equals ``scale`` scores ``1 - 1/e``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    scale: float = 0.2


class Match(NamedTuple):
    """A term's span in normalized text, including its leading and any matched trailing space."""

    start: int
    end: int
    weight: float


class _SkeletonTable(dict):
    """A memoizing translation table that keeps, drops or maps to a space each unseen character."""

    def __missing__(self, code_point: int) -> str | None:
        category = unicodedata.category(chr(code_point))
        invisible = category == "Cf" or code_point in COMBINING_MARKS
        self[code_point] = (
            None if invisible else chr(code_point) if category[0] in "LMN" else " "
        )
        return self[code_point]


_SKELETON_TABLE = _SkeletonTable(
    {ord(c): letter for letter, glyphs in HOMOGLYPHS.items() for c in glyphs}
)


def normalize_text(text: str) -> str:
    """Normalize text to canonical lowercase words, separated and surrounded by single spaces.

    Maps homoglyphs to Latin letters. Removes numbers, invisible characters, decorative marks,
    punctuation, and a word's leading ``@`` or trailing ``@`` or ``$``. Preserves accented letters.
    """
    text = unicodedata.normalize("NFKC", text)
    if any(capital in text for capital in UPPERCASE_HOMOGLYPHS):
        text = _LATIN_WORD.sub(lambda word: word[0].translate(_TO_LATIN_TABLE), text)
    words = (
        _LEETSPEAK_RUN.sub(_resolve_leetspeak_run, f" {text.lower()} ")
        .translate(_SKELETON_TABLE)
        .split()
    )
    return " ".join(["", *words, ""])


def _resolve_leetspeak_run(run: re.Match) -> str:
    follows_letter = _is_next_visible_char_letter(run.string, run.start() - 1, step=-1)
    precedes_letter = _is_next_visible_char_letter(run.string, run.end(), step=1)
    if precedes_letter:
        return run[0] if follows_letter else run[0].lstrip("@")
    return run[0].rstrip("@$") if follows_letter else " "


def _is_next_visible_char_letter(padded_text: str, index: int, step: int) -> bool:
    """Scan from ``index`` by ``step`` and check whether the first visible character is a letter."""
    while _SKELETON_TABLE[ord(padded_text[index])] is None:
        index += step
    return padded_text[index].isalpha()


class Matcher:
    """An Aho-Corasick matcher for a lexicon's terms and exceptions. Expects normalized text."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._scale = lexicon.scale
        self._automaton = ahocorasick.Automaton()
        for entry, weight in {
            **lexicon.terms,
            **dict.fromkeys(lexicon.exceptions),
        }.items():
            pattern = (
                normalize_text(entry).rstrip()
                if entry.endswith(STEM_WILDCARD)
                else normalize_text(entry)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def matches(self, normalized: str) -> list[Match]:
        """Return the highest-weight match starting at each word, ignoring those in exceptions."""
        candidates, exception_ends = [], {}
        for last_index, (length, weight) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            start = last_index + 1 - length
            end = last_index + 1
            if weight is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            else:
                candidates.append(Match(start, end, weight))
        valid = (
            match
            for match in candidates
            if exception_ends.get(match.start, 0) < match.end
        )
        return list(
            {m.start: m for m in sorted(valid, key=lambda m: m.weight)}.values()
        )

    def density(self, normalized: str) -> float:
        """Return the total match weight divided by the square root of the smoothed word count.

        This discounts isolated matches in long texts without letting filler mask a toxic passage.
        """
        weight = sum(match.weight for match in self.matches(normalized))
        return max(0.0, weight) / math.sqrt(normalized.count(" ") - 1 + PADDING_WORDS)

    def score(self, normalized: str) -> float:
        return 1 - math.exp(-self.density(normalized) / self._scale)
