"""Finding secrets in texts: fixed patterns, and hard-to-guess values beside credential words.

Spans are ``kind:start:end`` in code points, end exclusive.  Three kinds have
fixed patterns:

* ``assign``: a credential name, ``:`` or ``=``, and a value of 12 or more characters;
* ``access``: an access key id of 18 or more characters;
* ``hex``: a run of 16 or more lower-case hexadecimal digits.

The kind ``guess`` adds values that a credential word introduces (also the
words and punctuation that ``assign`` does not know) if breaking them takes at
least ``MIN_LOG10_GUESSES`` guesses by ``guess_cost``.  Placeholders such as
``changeme123`` stay below that, and so do words that are frequent in the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.guess_cost import COMMON_RANKS, MAX_WORD, log10_guesses, word_ranks
from tarmac.llm.tables import saved

KINDS = ("assign", "access", "hex", "guess")
MIN_LOG10_GUESSES = 10.0
# The dictionary of the guesses: so many of the most frequent words, each in a few documents at least.
DICTIONARY_WORDS = 50_000
MIN_DOCUMENTS = 3
# Letters of a dictionary word; shorter ones are as cheap letter by letter.
WORD_LETTERS = (3, 30)

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CONTEXT = re.compile(
    r"""\b(?:password|passwd|passphrase|pwd|pass|pin|secret|token|api[ _-]?key|credentials?|auth)\b["']?"""
    r"""\x20*(?:[:=]|=>|\bis\b)\x20*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>,;]{6,}))""",
    re.IGNORECASE | re.ASCII)


def frequent_words(docs: DataFrame) -> list[str]:
    """The words in most documents, most frequent first, without the values that credential words introduce.

    At most ``DICTIONARY_WORDS``: of words that tie at the limit, none is taken.
    """
    text = F.regexp_replace("text", "(?i)" + _CONTEXT.pattern, " ")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word"))
    counts = words.where(F.char_length("word").between(*WORD_LETTERS)).groupBy("word").count()
    counts = saved(counts.where(F.col("count") >= MIN_DOCUMENTS), "frequent_words")
    # Only words above the limit leave their tasks.  Few counts differ, so ranking them is small work.
    higher = Window.orderBy(F.desc("count"))
    least = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")) \
        .select("count", F.sum("words").over(higher).alias("taken")) \
        .where(F.col("taken") <= DICTIONARY_WORDS).agg(F.min("count")).first()[0]
    if least is None:
        return []
    return [r.word for r in counts.where(F.col("count") >= least).orderBy(F.desc("count"), "word").collect()]


def find_spans(text: str, rank: dict[str, int] = COMMON_RANKS, longest: int = MAX_WORD) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of every secret, by start and then kind.

    ``rank`` is the dictionary of ``log10_guesses``, ``longest`` the length of its longest word.
    """
    spans = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:  # each assignment has one of them
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "=" in text or ":" in text or " is " in text:
        taken, passed, reach = sorted(spans), 0, 0
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            # ``reach`` is where the furthest of the fixed spans that start before the value ends.
            while passed < len(taken) and taken[passed][0] <= start:
                reach = max(reach, taken[passed][2])
                passed += 1
            if end > reach and log10_guesses(text[start:end], rank, longest, MIN_LOG10_GUESSES) >= MIN_LOG10_GUESSES:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every document.

    A null text has no spans; repeated rows stay repeated.
    """
    rank = word_ranks(frequent_words(docs))
    longest = max(map(len, rank))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text or "", rank, longest)]
                     for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": spans})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
