"""How many guesses a password is worth, by its cheapest segmentation.

A value is cut into dictionary words, dates, repeats, keyboard walks and
brute-force spans so that the total cost, in log10 guesses, is least.  The
cut is found by dynamic programming over positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log10

# Frequent passwords and their parts, most frequent first: the rank is the number of guesses.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "login", "test", "example", "changeme",
    "secret", "dragon", "monkey", "master", "shadow", "sunshine", "princess", "football",
    "baseball", "superman", "batman", "hello", "freedom", "whatever", "trustno", "iloveyou",
    "default", "guest", "root", "user", "pass", "token", "key", "your", "my", "the", "here",
    "placeholder", "dummy", "sample", "demo", "temp", "none", "null", "true", "false", "value",
    "string", "insert", "enter", "summer", "winter", "spring", "autumn", "monday", "friday",
    "january", "december", "love", "money", "computer", "internet", "server", "system", "database",
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

MAX_WORD = max(map(len, COMMON_WORDS))
# Dates are guessed over about a century of days, walks by start, length and direction.
DATE_COST = log10(365 * 120)
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
                   r"|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.+?)\1+", re.DOTALL)
_LEET = str.maketrans("@4031$5!7", "aaoeissit")


def _neighbours() -> set[tuple[str, str]]:
    """Pairs of keys that lie side by side in a row or touch between two rows."""
    pairs = set()
    for r, row in enumerate(KEY_ROWS):
        for i, key in enumerate(row):
            near = row[i + 1:i + 2]
            if r + 1 < len(KEY_ROWS):
                near += KEY_ROWS[r + 1][max(0, i - 1):i + 1]
            pairs |= {(key, x) for x in near} | {(x, key) for x in near}
    return pairs


_ADJACENT = _neighbours()


def _alphabet(text: str) -> int:
    """Size of the character classes that occur in ``text``."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    known = sum(size for test, size in kinds if any(map(test, text)))
    return known + 33 * any(not c.isalnum() for c in text) or 100


def word_ranks(words: Iterable[str] = ()) -> dict[str, int]:
    """Ranks of COMMON_WORDS and then ``words``, most frequent first."""
    return {word: i + 1 for i, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]))}


COMMON_RANKS = word_ranks()


def log10_guesses(value: str, rank: dict[str, int] = COMMON_RANKS, longest: int = MAX_WORD,
                  enough: float = float("inf")) -> float:
    """Least cost of ``value`` over all segmentations, in log10 guesses; 0 if empty.

    ``longest`` is the length of the longest word in ``rank``.  The search ends
    with ``enough`` once no segmentation can cost less, so long random values
    take no longer than short ones.
    """
    lower = value.lower()
    plain = lower.translate(_LEET)
    single = log10(_alphabet(value))
    best = [0.0] + [float("inf")] * len(value)
    # The last position that a cheap segmentation reaches, and the end of the last run of repeats.
    cheap = run = 0

    def offer(end: int, cost: float) -> None:
        nonlocal cheap
        best[end] = min(best[end], cost)
        if cost < enough:
            cheap = max(cheap, end)

    for i in range(len(value)):
        if i > cheap:
            return enough
        here = best[i]
        offer(i + 1, here + single)
        for j in range(i + 3, min(len(value), i + longest) + 1):
            if (word := plain[i:j]) in rank:
                changed = (value[i:j] != lower[i:j]) + (lower[i:j] != word)
                offer(j, here + log10(rank[word] + 1) + changed * log10(4))
        for match in (_DATE.match(value, i),):
            if match:
                offer(match.end(), here + DATE_COST)
        repeat = _REPEAT.match(value, i, min(len(value), i + 64))
        if repeat and repeat.end() - i >= 3:
            unit, end = repeat[1], repeat.end()
            if end > run:  # the whole run, however long
                while value.startswith(unit, end):
                    end += len(unit)
                run = end + len(unit)
            offer(end, here + len(unit) * single + log10((end - i) // len(unit)))
        j = i + 1
        while j < len(value) and (lower[j - 1], lower[j]) in _ADJACENT:
            j += 1
            if j - i >= 4:
                offer(j, here + log10(47 * 4 * (j - i)))
    return best[-1]
