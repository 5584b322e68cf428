"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, payment card and phone numbers are found
in the text as it stands.  Then a transducer rewrites disguises: letters and
digits of other scripts that look like Latin ones, spelled digits, and "at" and
"dot" written out.  It keeps, for every rewritten part, where it came from, so
that what is detected in the rewritten text maps back to characters of the
source.  The whole text is rewritten and searched.

Spans are ``kind``, ``start``, ``end`` in code points, end exclusive.  Null texts
count as empty.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
#: Cyrillic and Greek letters with the Latin letter each looks like.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнАВЕКМНОРСТУХІЈЅαοριντυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmtbhABEKMHOPCTYXIJSaopivtuABEZHIKMNOPTYX"))

#: Characters that stand for one other character: look-alikes and full-width forms.
SINGLE = {ord(c): latin for c, latin in LOOKALIKES.items()} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
ANY_SINGLE = re.compile(f"[{''.join(map(chr, SINGLE))}]")

SPOKEN = "|".join(DIGIT_WORDS)
#: Every match of REWRITE has one of these words, at most three characters after its start.
WORD = re.compile(rf"\b(?:at|dot|{SPOKEN})\b")
REWRITE = re.compile(rf"""(?x)
    (?P<at> \s?[\[({{]\s?at\s?[\])}}]\s? | \sat\s (?=[a-z0-9-]+(?:\sdot\s|\s?[\[({{]\s?dot|\.[a-z])) )
    | (?P<dot> \s?[\[({{]\s?dot\s?[\])}}]\s? | \sdot\s )
    | (?P<digit> \b(?:{SPOKEN})\b (?:[ -](?=(?:{SPOKEN})\b))? )""")
FIRST_DIGIT = re.compile(rf"(?i)(?:{SPOKEN})[ -]")
LAST_DIGIT = re.compile(rf"(?i)[ -](?:{SPOKEN})\Z")


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @, as a scan of every word would take long."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (m := LOCAL_PART.search(text, max(done, start - 256), start)):
            start = m.start()
            if start > max(done, m.endpos - 256):
                break
        if start < at and (m := DOMAIN.match(text, at)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def ips(text: str) -> Iterator[Span]:
    return (m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))


def _luhn(digits: str) -> bool:
    twice = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    return (m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 12
            and 12 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d))


def phones(text: str) -> Iterator[Span]:
    return (m.span() for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15)


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (emails, ips, cards, phones)))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data written plainly, by start, then kind."""
    found = [(kind, *span) for kind, find in FINDERS.items() for span in find(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Rewritten:
    """A text with disguises undone, and the way back to the source."""

    def __init__(self, source: str) -> None:
        plain = source.translate(SINGLE) if not source.isascii() and ANY_SINGLE.search(source) else source
        lower = plain.replace("İ", "I").lower()  # the only letter that gets longer
        parts, self.at, self.source = [], [0], [0]  # from here on, rewritten and source positions run side by side
        length = done = 0
        for word in WORD.finditer(lower):
            if LOOKALIKES.keys() >= set(source[word.start() : word.end()]):
                continue  # a word of another language
            starts = range(max(done, word.start() - 3), word.start() + 1)
            m = next((m for i in starts if (m := REWRITE.match(lower, i)) and m.end() >= word.end()), None)
            if m is None:
                continue
            new = {"at": "@", "dot": "."}.get(m.lastgroup) or DIGIT_WORDS[m[0].rstrip(" -")]
            parts += [plain[done : m.start()], new]
            length += m.start() - done
            self.at += [length, length + len(new)]
            self.source += [m.start(), m.end()]
            length += len(new)
            done = m.end()
        self.text = "".join([*parts, plain[done:]])

    def back(self, start: int, end: int) -> Span:
        """The source characters behind a part of the rewritten text."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first = self.source[i] + (start - self.at[i]) * (i % 2 == 0)
        last = self.source[j + 1] if j % 2 else self.source[j] + end - self.at[j]
        return first, last


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data in the text with disguises undone; none if it has no disguise."""
    undone, found = Rewritten(text), []
    if undone.text == text:
        return found
    for kind, find in FINDERS.items():
        for span in find(undone.text):
            start, end = undone.back(*span)
            source = text[start:end]
            found.append((kind, start, end - len(source) + len(source.rstrip())))
    return found


def all_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and plain and disguised ones together.

    A disguised span inside a plain one of its kind is left out, and one that only
    adds a single spelled digit to a plain one: "+49 30 1234567 one day".
    """
    plain = plain_spans(text)
    of_kind = {kind: [s[1:] for s in plain if s[0] == kind] for kind in KINDS}

    def inside(kind: str, start: int, end: int) -> bool:
        i = bisect_right(of_kind[kind], start, key=lambda s: s[0])
        return i > 0 and end <= of_kind[kind][i - 1][1]

    def is_new(kind: str, start: int, end: int) -> bool:
        if inside(kind, start, end):
            return False
        first, last = FIRST_DIGIT.match(text, start, end), LAST_DIGIT.search(text, start, end)
        return not any((first and inside(k, first.end(), end)) or (last and inside(k, start, last.start())) for k in KINDS)

    more = {s for s in disguised_spans(text) if is_new(*s)}
    return plain, sorted({*plain, *more}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def with_spans(docs: DataFrame, text_col: str = "text", name: str = "pii") -> DataFrame:
    """Adds a struct of ``plain`` and ``all`` spans of each whole text."""

    @F.pandas_udf(f"plain {SPANS}, all {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [all_spans(t or "") for t in texts]
        return pd.DataFrame({"plain": [r[0] for r in rows], "all": [r[1] for r in rows]})

    return docs.withColumn(name, find(F.col(text_col)))


def masked(text: Column) -> Column:
    """The text with personal data replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _masked(t) for t in texts], dtype=object)

    return mask(text)


def _masked(text: str) -> str:
    out, done = [], 0
    for kind, start, end in all_spans(text)[1]:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
