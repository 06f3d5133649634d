"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import text_slices

# Kinds in report order.  The first four are reported whenever their check
# passes; the others only if context lifts them to the threshold.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "local_phone", "social_number")
THRESHOLD = 0.5
# Score of a confirmed span without context, and what a context word adds.
SCORES = {
    "email": 0.9,
    "ip": 0.6,
    "card": 0.8,
    "phone": 0.7,
    "iban": 0.9,
    "short_card": 0.3,
    "local_phone": 0.2,
    "social_number": 0.3,
}
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write to)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|cell|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
    "short_card": re.compile(r"(?i)\b(?:card|amex|credit|debit|payment)\b"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|cell|fax)\b"),
    "social_number": re.compile(r"(?i)\b(?:ssn|social security)\b"),
}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits does, so later digits need no try.
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SOCIAL_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    doubled = [sum(divmod(2 * d, 10)) for d in values[1::2]]
    return (sum(values[::2]) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an international account number has the right check digits."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start at each @ and domain and look back over the name before it, never past an earlier @ or match."""
    done = 0
    for m in AT_DOMAIN.finditer(text):
        floor = max(done, text.rfind("@", 0, m.start()) + 1)
        before = text[floor : m.start()]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        if name:
            done = m.end()
            yield m.start() - name, done


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not DIGITS.search(text):
        return
    for m in FOUR_NUMBERS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in DIGIT_RUN.finditer(text):
        if 13 <= m.end() - m.start() <= 40:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield ("card" if len(digits) >= 16 else "short_card"), *m.span()
    if "+" in text:
        for m in PLUS_NUMBER.finditer(text):
            if 8 <= len(DIGITS.findall(m[0])) <= 15:
                yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if 15 <= len(m[0].replace(" ", "")) <= 34 and mod97(m[0]):
            yield "iban", *m.span()
    for kind, pattern in (("local_phone", LOCAL_PHONE), ("social_number", SOCIAL_NUMBER)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_in_text(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of a text's personal data, by kind in report order, then start."""
    found = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = round(min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near))), 2)
        if score >= THRESHOLD:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text: (key, spans), one row per input row.

    A span has its kind, its first character and the one after its last, and
    a score from 0 to 1.  A null or empty text has an empty list; null keys,
    repeated rows and other columns of ``docs`` do not matter.
    """
    span = "struct<kind:string,start:int,end:int,score:double>"
    arrow_span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = [
                [dict(zip(("kind", "start", "end", "score"), s)) for s in find_in_text(t)]
                for t in part.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(rows, pa.list_(arrow_span))], names=["key", "spans"]
            )

    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, spans array<{span}>"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
