"""Candidate segment generation and segment-level feature extraction for PII detection.

An entity spans at most 8 tokens and 100 characters on one line, and contains an anchor: a digit, an
at sign, or the start of a name. Text far from any anchor always gets the outside label, so the
decoder only needs to process the passages around anchors.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

from lakeprep.llm.pii_patterns import extract_digits, is_card_number, is_ip_address

# Gazetteers of honorifics, common given names and street types.
TITLES = "Dr Dra Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer
    Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Lucia Luis Manuel Maria Marie Mary
    Michael Michel Monika Nathalie Nicolas Olivia Patricia Paul Peter Pierre Priya Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Wei William Wolfgang
""".split()
STREET_WORDS = (
    "Avenue Ave Boulevard Court Drive Lane Place Road Square Street Way".split()
)
NAME_CUES = ("name is ", "Name: ", "Dear ", "signed by ")

_MAX_TOKENS, _MAX_CHARS, _REACH = 8, 100, 160
_GAZETTEERS = {"title": TITLES, "given": GIVEN_NAMES, "street": STREET_WORDS}
_WORD_CLASSES = {word: name for name, words in _GAZETTEERS.items() for word in words}
_TOKEN_PATTERN = re.compile(r"\w+(?:(?:[.@%+/'-]| ?[\[(](?:at|dot)[\])] ?)\w+)*|[^ \t]")
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@\[(](?:(?<![\[(])[0-9]{0,8}|at[\])])")
_NAME_START_PATTERN = re.compile(r"[A-Z][a-z]++(?=\.? [A-Z])")
_CHAR_RUN_PATTERN = re.compile(r"[0-9]+|[^\W\d_]+")


class Passage:
    """A tokenized text window around the given anchor offsets, which must be sorted."""

    def __init__(self, text: str, anchors: list[int]):
        matches = _TOKEN_PATTERN.finditer(
            text, max(anchors[0] - _REACH, 0), anchors[-1] + _REACH
        )
        self._text, self._anchors = text, anchors
        self._starts, self._ends = zip(
            *(match.span() for match in matches), strict=True
        )

    def offsets(self, start: int, end: int) -> tuple[int, int]:
        """Convert a token range to code point offsets."""
        return self._starts[start], self._ends[end - 1]

    def candidates(self) -> Iterator[list[tuple[int, list[str]]]]:
        """For each token, yield the ``(start, features)`` of the candidates ending at it."""
        for end in range(1, len(self._ends) + 1):
            last_token = self._token(end - 1)
            can_end = last_token[-1].isalnum() and not _is_plain_word(last_token)
            starts = range(max(end - _MAX_TOKENS, 0), end) if can_end else ()
            yield [
                (i, self._features(i, end))
                for i in starts
                if self._is_admissible(i, end)
            ]

    def _token(self, i: int) -> str:
        return (
            self._text[self._starts[i] : self._ends[i]]
            if 0 <= i < len(self._ends)
            else "\n"
        )

    def _is_admissible(self, start: int, end: int) -> bool:
        char_start, char_end = self.offsets(start, end)
        if char_end - char_start > _MAX_CHARS:
            return False
        if bisect_left(self._anchors, char_start) == bisect_left(
            self._anchors, char_end
        ):
            return False
        first_token = self._token(start)
        can_start = (
            first_token in "+("
            or first_token[0].isalnum()
            and not _is_plain_word(first_token)
        )
        return can_start and "\n" not in self._text[char_start:char_end]

    def _features(self, start: int, end: int) -> list[str]:
        span = self._text[slice(*self.offsets(start, end))]
        digits = extract_digits(span)
        shape = _word_shape(span)
        prev_class, *classes, next_class = (
            _token_class(self._token(i)) for i in range(start - 1, end + 1)
        )
        context = [self._token(i)[-20:].lower() for i in range(start - 3, start)]
        has_letters = any(map(str.isalpha, span))
        return [
            "entity",
            f"outline={shape}",
            f"pattern={_CHAR_RUN_PATTERN.sub(_run_shape_with_length, span)}",
            f"signs={sorted(set(shape) - set('aA9'))},{has_letters}",
            f"classes={classes}",
            f"digits={len(digits)},{has_letters}",
            f"leading={digits[:1]},{len(digits)},{has_letters}",
            f"luhn={is_card_number(digits) and not has_letters}",
            f"octets={is_ip_address(span)}",
            f"mailbox={len(classes) == 1 and '.' in span.partition('@')[2]}",
            f"enters={prev_class},{classes[0]}",
            f"leaves={classes[-1]},{next_class}",
            f"opens={classes[0]}",
            f"closes={classes[-1]}",
            *(f"pair={left},{right}" for left, right in pairwise(classes)),
            *(f"cue={word}" for word in context if word.isalpha()),
        ]


def iter_candidate_passages(text: str) -> Iterator[Passage]:
    """Yield the non-overlapping passages of ``text`` that may contain entities."""
    name_starts = (
        match.start()
        for match in _NAME_START_PATTERN.finditer(text)
        if _WORD_CLASSES.get(match[0]) in ("title", "given")
        or text.endswith(NAME_CUES, 0, match.start())
    )
    anchor_group = []
    for anchor in sorted(
        [
            *name_starts,
            *(match.start() for match in _DIGIT_OR_AT_PATTERN.finditer(text)),
        ]
    ):
        if anchor_group and anchor - anchor_group[-1] > 2 * _REACH:
            yield Passage(text, anchor_group)
            anchor_group = []
        anchor_group.append(anchor)
    if anchor_group:
        yield Passage(text, anchor_group)


def _is_plain_word(token: str) -> bool:
    return token.isalpha() and token.islower()


def _word_shape(text: str) -> str:
    """Replace each digit run with ``9`` and each word with ``A`` if capitalized, else ``a``."""
    return _CHAR_RUN_PATTERN.sub(_run_shape, text)


def _run_shape(run: re.Match) -> str:
    return "9" if run[0].isdigit() else "A" if run[0][0].isupper() else "a"


def _run_shape_with_length(run: re.Match) -> str:
    return str(len(run[0])) if run[0].isdigit() else _run_shape(run)


def _token_class(token: str) -> str:
    return _WORD_CLASSES.get(token) or _word_shape(token[:_MAX_CHARS])
