"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

Text is normalized to single-space-separated words with ASCII letters lowercased, so punctuation and line breaks
do not count as edits. A notice that allows k edits is split into k + 1 seeds; by the pigeonhole principle, one
of them appears intact in any match. A single Aho-Corasick pass finds all seeds, and the regex library's fuzzy
matching verifies a small window around each. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column

from billrelay.llm.batches import map_texts

SCAN_TYPE = (
    "struct<n_words: long, notices: array<struct<"
    "label: string, phrase: string, edits: int, word: long, start: int, end: int>>>"
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A normalized phrase to search for, with its label and the maximum edit distance allowed."""

    label: str
    phrase: str
    edits: int = 0

    def __post_init__(self) -> None:
        if b" ".join(_words(self.phrase.encode())).decode() != self.phrase:
            raise ValueError(
                f"{self.phrase!r} must be lower-case words with one space between them"
            )
        if not 0 <= 2 * self.edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.edits} edits")

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into ``edits + 1`` seeds of nearly equal length, as (offset, text) pairs."""
        boundaries = [
            len(self.phrase) * i // (self.edits + 1) for i in range(self.edits + 2)
        ]
        return ((start, self.phrase[start:end]) for start, end in pairwise(boundaries))


#: Standard wording of common licenses. Short phrases must match exactly to avoid false positives on ordinary words.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("gfdl", "free documentation license", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit licence"),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
    Notice("reserved", "alle rechte vorbehalten", 2),
    Notice("reserved", "todos los derechos reservados", 2),
    Notice("reserved", "tous droits réservés", 2),
)


def scan_notices(text: Column | str, notices: Sequence[Notice] = NOTICES) -> Column:
    """Return a struct with the text's total word count (``n_words``) and matched ``notices``, ordered by position.

    A match spans whole words. It contains the notice's ``label`` and ``phrase``, the edit distance to the phrase
    (``edits``), the index of its first ``word``, and its ``start`` and ``end`` code point offsets in the original
    text. All positions are zero-based. Every exact match is reported. A fuzzy match is dropped if it overlaps
    a better match, or an equally good earlier match, of the same notice.

    Null or empty text yields no words and no notices. This is a column expression: duplicate rows get identical
    results, an empty DataFrame stays empty, and other columns are ignored.
    """
    if not notices:
        raise ValueError("there are no notices to look for")
    return map_texts(
        text, lambda: _Scanner(list(dict.fromkeys(notices))).scan_all, SCAN_TYPE
    )


class _Scanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = notices
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.edits + 1)
            ]
            for notice in notices
        ]
        postings_by_seed = defaultdict(list)
        for notice_id, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                postings_by_seed[seed].append((notice_id, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan_all(self, texts: pa.Array) -> list[dict]:
        return [self._scan(text) for text in texts.cast(pa.binary()).to_pylist()]

    def _scan(self, text: bytes) -> dict:
        words = _words(text)
        normalized = f" {b' '.join(words).decode()} "
        candidates = {
            (notice_id, pos - offset)
            for pos, postings in self._seeds.iter(normalized)
            for notice_id, offset in postings
        }
        matches = {
            match
            for notice_id, start in candidates
            for match in self._verify(normalized, notice_id, start)
        }
        notices = (
            list(self._report(text.decode(), normalized, _resolve_overlaps(matches)))
            if matches
            else []
        )
        return {"n_words": len(words), "notices": notices}

    def _verify(
        self, normalized: str, notice_id: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, start, end, notice_id) for each whole-word match near the candidate ``start`` offset."""
        notice = self._notices[notice_id]
        patterns = self._patterns[notice_id]

        def find_nearby_spaces(offset: int) -> list[int]:
            window = range(
                max(0, offset - notice.edits),
                min(len(normalized), offset + notice.edits + 1),
            )
            return [pos for pos in window if normalized[pos] == " "]

        for left_boundary in find_nearby_spaces(start - 1):
            for end in find_nearby_spaces(start + len(notice.phrase)):
                candidate = normalized[left_boundary + 1 : end]
                if patterns[-1].fullmatch(candidate):
                    edits = next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield edits, left_boundary + 1, end, notice_id

    def _report(
        self, text: str, normalized: str, matches: list[tuple[int, int, int, int]]
    ) -> Iterator[dict]:
        spans = [word.span() for word in _WORD.finditer(text)]
        word_index, prev_start = -1, 0
        for start, end, notice_id, edits in matches:
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            yield {
                "label": self._notices[notice_id].label,
                "phrase": self._notices[notice_id].phrase,
                "edits": edits,
                "word": word_index,
                "start": spans[word_index][0],
                "end": spans[word_index + normalized.count(" ", start, end)][1],
            }


def _resolve_overlaps(
    matches: set[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Return (start, end, notice_id, edits) for exact matches and each notice's best non-overlapping fuzzy matches."""
    covered: dict[int, set[int]] = defaultdict(set)
    selected_matches = []
    for edits, start, end, notice_id in sorted(matches):
        if edits == 0 or covered[notice_id].isdisjoint(range(start, end)):
            covered[notice_id].update(range(start, end))
            selected_matches.append((start, end, notice_id, edits))
    return sorted(selected_matches)
