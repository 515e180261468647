"""Approximate alignment of a log line with the sentence it should have been."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

# The fixed words around the four fields of a weather report.
SENTENCE = ["In the region of ", " on ", " at ", " the following weather conditions were reported: "]
# A line that needs more edits than this is not trusted.
MOST_EDITS = 2

_MARK = re.compile(r"(?<=[0-9])[^0-9A-Za-z](?=[0-9])")
_DATE = re.compile(r"[0-9]{2}[^0-9A-Za-z][0-9]{2}[^0-9A-Za-z][0-9]{4}")
_TIME = re.compile(r"[0-9:]+")


def edits(found: str, right: str, most: int) -> int:
    """Characters to insert, delete or replace; more than ``most`` counts as ``most + 1``."""
    over = most + 1
    if abs(len(found) - len(right)) > most:
        return over
    # Places in ``right`` that differ by more than ``most`` from the place in ``found`` are never needed.
    band = [over] * most + list(range(most + 1)) + [over]
    for i, a in enumerate(found):
        for k in range(2 * most + 1):
            j = i + k - most
            replaced = band[k] + (a != right[j]) if 0 <= j < len(right) else over
            band[k] = min(replaced, band[k + 1] + 1, band[k - 1] + 1 if k else over, over) if -1 <= j < len(right) else over
        if min(band) > most:
            return over
    return band[len(right) - len(found) + most]


def _regions(line: str, start: int, most: int) -> Iterator[tuple[int, str, int]]:
    """Authority codes that may begin at ``start``: where they end, their right form, and its edits."""
    kept, wrong = "", 0
    for end in range(start, len(line)):
        c = line[end]
        wrong += not ("A" <= c <= "Z" or "0" <= c <= "9")
        kept += c.upper() if c.isascii() and c.isalnum() else ""
        if line[start : end + 1] == "null":
            yield end + 1, "null", 0
        elif wrong > most:
            if end + 1 - start >= len("null"):
                return
        elif kept:
            yield end + 1, kept, wrong


def _dates(line: str, start: int, most: int) -> Iterator[tuple[int, str, int]]:
    if line.startswith("null", start):
        yield start + 4, "null", 0
    if found := _DATE.match(line, start):
        right = _MARK.sub("/", found[0])
        yield found.end(), right, edits(found[0], right, most)


def _times(line: str, start: int, most: int) -> Iterator[tuple[int, str, int]]:
    if line.startswith("null", start):
        yield start + 4, "null", 0
    for end in range(start + 1, len(line)):
        right = _MARK.sub(":", line[start:end])
        wrong = sum(a != b for a, b in zip(line[start:end], right, strict=True))
        if wrong > most or line[end - 1].isalpha():
            return
        if _TIME.fullmatch(right):
            yield end, right, wrong


def _conditions(line: str, start: int, most: int) -> Iterator[tuple[int, str, int]]:
    found = line[start:]
    plain = "".join(c for c in unicodedata.normalize("NFD", found) if not unicodedata.combining(c))
    right = re.sub("[^A-Za-z]+", " ", plain).strip(" ")
    if right:
        yield len(line), right, edits(found, right, most)


_FIELDS = [_regions, _dates, _times, _conditions]


def repair(line: str | None) -> tuple[str, str, str, str, int] | None:
    """Region, date, time and conditions of a faulty report and the edits it takes, or None.

    Of all ways to cut the line into fixed words and fields, the one with the
    fewest edits counts; of equal ones that with the longest fields. If different
    fields remain equally good, the line can't be repaired.
    """
    best: list = [MOST_EDITS, 0, set()]

    def cut(part: int, start: int, spent: int, fields: tuple[str, ...]) -> None:
        if part == len(SENTENCE):
            rank, length = (spent, -sum(map(len, fields))), (best[0], best[1])
            if rank < length:
                best[:] = [*rank, {fields}]
            elif rank == length:
                best[2].add(fields)
            return
        words = SENTENCE[part]
        left = best[0] - spent
        for end in range(max(start, start + len(words) - left), min(len(line), start + len(words) + left) + 1):
            used = edits(line[start:end], words, left)
            if used > left:
                continue
            for after, right, more in _FIELDS[part](line, end, left - used):
                if spent + used + more <= best[0]:
                    cut(part + 1, after, spent + used + more, (*fields, right))

    if line:
        cut(0, 0, 0, ())
    return (*best[2].pop(), best[0]) if len(best[2]) == 1 else None
