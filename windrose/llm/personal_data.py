"""Personal data in texts, plainly written or disguised, with its exact position.

Plain identifiers are found in the text as it stands. Disguised ones are found in
a rewritten copy, in which look-alike characters, spelled-out digits and words for
"@" and "." are put back; every rewriting step records where its output came from,
so that each find is mapped back to the characters of the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrose.llm.words import in_parts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A find starts at the first digit of a run of digits, so later digits need no try of their own.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){15}")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O",
    "Р": "P", "С": "C", "Т": "T", "Х": "X", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "Α": "A", "Β": "B", "Ε": "E",
    "Ο": "O", "Ρ": "P", "Τ": "T",
}
# Full-width forms of the printable ASCII characters, U+FF01 to U+FF5E.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}

_LOOKALIKE = re.compile(f"[{''.join(map(re.escape, LOOKALIKES))}]")
_DIGIT_WORD = "|".join(DIGITS)
# Two spelled digits in a row at least; "one" alone is a common word.
_SPELLED = re.compile(rf"\b(?:{_DIGIT_WORD})(?:[ -]+(?:{_DIGIT_WORD}|[0-9]+))*[ -]+(?:{_DIGIT_WORD})\b", re.I)
_DIGIT = re.compile(rf"(?:{_DIGIT_WORD})(?:[ -]+(?={_DIGIT_WORD}|[0-9]))?", re.I)
_NAME = r"[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*"
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s*@\s*)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_LABEL = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*"
# Words for "@" and "." count only together, or in brackets: "at" alone is a common word.
_DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9._%+-])(?:{_NAME}{_AT}{_LABEL}(?:{_DOT}{_LABEL})+"
    rf"|{_NAME}\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    re.I,
)
# Endings after which "dot" in plain words is taken for a sign; endings that are common words are left out.
_ENDING = re.compile(r"\b(?:com|org|net|edu|gov|info|biz|io|dev|app|co|uk|de|fr|es|nl|eu|ca|au|jp|cn|ru|ch|br|pl|se)\Z", re.I)
_SIGN = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.I)
_HINT = re.compile(r"\bdot\b|[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]", re.I)
_DIGIT_HINT = re.compile(rf"\b(?:{_DIGIT_WORD})[ -]+(?:{_DIGIT_WORD}|[0-9])", re.I)


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Start and end (exclusive) of each identifier, in code points, by kind."""
    cards = _CARD.finditer(text) if _LONG_NUMBER.search(text) else ()
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))],
        "card": [m.span() for m in cards if 16 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else [],
    }


class Rewritten:
    """A text with some stretches replaced, which knows where each character came from."""

    def __init__(self, text: str):
        self.text = text
        # Stretches of the text: where each begins here, and its span in the original.
        self.begins, self.origins = [0], [(0, len(text), True)]

    def origin(self, start: int, end: int) -> Span:
        first, last = (bisect_right(self.begins, x) - 1 for x in (start, end - 1))
        (low, _, copied), (last_low, high, last_copied) = self.origins[first], self.origins[last]
        return (
            low + start - self.begins[first] if copied else low,
            last_low + end - self.begins[last] if last_copied else high,
        )

    def touched(self, start: int, end: int) -> bool:
        """Whether the stretch holds anything that was rewritten."""
        first, last = (bisect_right(self.begins, x) - 1 for x in (start, end - 1))
        return not all(copied for _, _, copied in self.origins[first : last + 1])

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put new text for stretches that are in order and don't overlap."""
        if not changes:
            return
        parts, begins, origins, length, at = [], [], [], 0, 0

        def add(part: str, start: int, end: int, copied: bool) -> None:
            nonlocal length
            if part:
                parts.append(part)
                begins.append(length)
                origins.append((*self.origin(start, end), copied))
                length += len(part)

        def keep(start: int, end: int) -> None:
            # Copied piece by piece, as earlier replacements lie between.
            piece = bisect_right(self.begins, start) - 1
            while start < end:
                stop = min(end, self.begins[piece + 1]) if piece + 1 < len(self.begins) else end
                add(self.text[start:stop], start, stop, self.origins[piece][2])
                start, piece = stop, piece + 1

        for start, end, new in changes:
            keep(at, start)
            add(new, start, end, False)
            at = end
        keep(at, len(self.text))
        self.text, self.begins, self.origins = "".join(parts), begins or [0], origins or [(0, 0, True)]


def _lookalikes(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), LOOKALIKES[m[0]]) for m in _LOOKALIKE.finditer(text)]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    if not _DIGIT_HINT.search(text):
        return []
    return [
        (m.start(), m.end(), DIGITS[re.match("[a-z]+", m[0].lower())[0]])
        for run in _SPELLED.finditer(text)
        for m in _DIGIT.finditer(text, *run.span())
    ]


def _signs(text: str) -> list[tuple[int, int, str]]:
    if not _HINT.search(text):
        return []
    return [
        (*m.span(), "@" if m["at"] else ".")
        for address in _DISGUISED.finditer(text)
        if _ENDING.search(address[0]) or not re.search(r"\w\s+dot\s+\w", address[0], re.I)
        for m in _SIGN.finditer(text, *address.span())
    ]


def disguised_spans(text: str) -> dict[str, list[Span]]:
    """Identifiers that show only once the disguises are undone, as spans of ``text``."""
    rewritten = Rewritten(text)
    for step in (_lookalikes, _spelled_digits, _signs):
        rewritten.replace(step(rewritten.text))
    if len(rewritten.origins) == 1 and rewritten.origins[0][2]:
        return {}
    return {
        kind: [rewritten.origin(*s) for s in spans if rewritten.touched(*s)]
        for kind, spans in plain_spans(rewritten.text).items()
    }


def find_spans(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The plain spans of each kind, and those that undoing disguises adds."""
    plain = plain_spans(text)
    taken = sorted(s for spans in plain.values() for s in spans)
    added: dict[str, list[Span]] = {}
    for kind, spans in disguised_spans(text).items():
        # Where only a part is disguised, the rest may look like a shorter plain one.
        free = [s for s in spans if all(s[0] <= a and b <= s[1] and s != (a, b) for a, b in taken if a < s[1] and s[0] < b)]
        if free:
            added[kind] = free
    return plain, added


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail addresses, IP addresses, card numbers and phone numbers in each text.

    Returns a row per input row: ``doc_id`` and ``spans``, an array of ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``disguised``, in order of
    kind and start. Plain spans of one kind never overlap; a disguised one is added
    where no plain one lies, or around those that are only a part of it. Null and empty texts have no spans. Other columns
    are ignored, repeated rows are each returned, and an empty table gives an empty
    result. Texts are scanned where they are read, without a shuffle.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in in_parts(batches):
            rows = []
            for text in texts:
                both = find_spans(text or "")
                rows.append(
                    [
                        (kind, start, end, disguised)
                        for kind in KINDS
                        for start, end, disguised in sorted((*s, i == 1) for i in (0, 1) for s in both[i].get(kind, ()))
                    ]
                )
            rows = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in row] for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string, start:long, end:long, disguised:boolean>>"
    )


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with each identifier replaced by its kind in angle brackets.

    Null texts stay null.
    """

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        plain, added = find_spans(text)
        spans = sorted(((*s, kind) for found in (plain, added) for kind in found for s in found[kind]), key=lambda s: (s[0], -s[1]))
        parts, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                column = part.schema.get_field_index(text_column)
                texts = pa.array([mask(t) for t in part.column(column).to_pylist()], pa.string())
                yield part.set_column(column, text_column, texts)

    return docs.mapInArrow(rewrite, docs.schema)
