"""Personal data in texts: patterns propose, checksums confirm, context words adjust.

Every kind has a pattern with linear running time, a check of the proposed
span (number ranges, Luhn, ISO 7064 mod 97-10) and a starting score that rises
when a word of its context stands close to the span, on either side.  Kinds whose shape
alone says little are reported only with such a word.  Spans count code
points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.texts import map_texts, strings


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Kind(NamedTuple):
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern


CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
THRESHOLD = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: a long run of letters is read only once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def _digits(least: int, most: int) -> Callable[[str], bool]:
    return lambda span: least <= len(_DIGIT.sub("", span)) <= most


def luhn(number: str) -> bool:
    """Whether the digits pass the check used by payment cards."""
    digits = [int(d) for d in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _card(span: str) -> bool:
    number = _DIGIT.sub("", span)
    return 16 <= len(number) <= 19 and luhn(number)


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    account = account.replace(" ", "")
    if not 15 <= len(account) <= 34:
        return False
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


_ACCOUNT = re.compile(
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)
# Characters of an account number by its country, without spaces.
_ACCOUNT_CHARS = {
    country: chars
    for chars, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, which words or numbers in capitals may follow.

    Of the ends at a space or at the last group, the one that fits the country
    is tried first, then the others from the longest on.
    """
    found = _ACCOUNT.search(text)
    while found:
        start, end = found.span()
        chars = _ACCOUNT_CHARS.get(text[start : start + 2])
        ends = [end, *(at for at in range(end - 1, start, -1) if text[at] == " ")]
        ends.sort(key=lambda at: len(text[start:at].replace(" ", "")) != chars)
        done = next((at for at in ends if mod97(text[start:at])), None)
        if done:
            yield start, done
        found = _ACCOUNT.search(text, done or start + 1)


def _address(span: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in span.split("."))


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(words)})s?\b", re.IGNORECASE)


def _has_context(words: re.Pattern, text: str, start: int, end: int) -> bool:
    """Whether one of the words, as a whole word, begins within ``CONTEXT_CHARS`` before or after the span."""
    if words.search(text, max(0, start - CONTEXT_CHARS), start):
        return True
    # Read on, so that the end of the stretch doesn't cut a longer word into one of these.
    after = words.search(text, end, end + 2 * CONTEXT_CHARS)
    return bool(after) and after.start() < end + CONTEXT_CHARS


# Kinds in report order.  Starting scores of the first four are high enough to stand alone.
KINDS = (
    Kind("email", _emails, lambda s: True, 0.9, _words("e?mail", "contact", "write")),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _address, 0.6, _words("ip", "address", "host", "server")),
    Kind("card", _matches(r"[0-9](?:[\x20-]?[0-9])+"), _card, 0.6, _words("card", "visa", "mastercard", "credit", "pay", "payment")),
    Kind("phone", _matches(r"\+[0-9][\x20().0-9-]+[0-9]"), _digits(8, 15), 0.6, _words("phone", "call", "tel", "telephone", "mobile", "fax")),
    Kind("iban", _accounts, mod97, 0.6, _words("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind(
        "ssn",
        _matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        lambda s: True, 0.3, _words("ssn", "social security"),
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find_spans(text: str) -> list[Span]:
    """Spans of personal data by kind in report order, then by start."""
    found = []
    for kind in KINDS:
        for start, end in kind.propose(text):
            if not kind.valid(text[start:end]):
                continue
            near = _has_context(kind.context, text, start, end)
            score = min(1.0, kind.score + CONTEXT_BONUS * near)
            if score >= THRESHOLD:
                found.append(Span(kind.name, start, end, score))
    return found


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: counts per basic kind, a digest of the basic spans, and all spans.

    ``spans`` lists ``kind:start:end``, comma-joined; ``max_score`` is that of
    the surest span, NULL without any.  A NULL or empty text has no spans.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [find_spans(text) for text in strings(batch, "text")]
        base = [[s for s in spans if s.kind in BASE_KINDS] for spans in found]
        columns = [batch.column(0)]
        columns += [pa.array([sum(s.kind == k for s in b) for b in base], pa.int64()) for k in BASE_KINDS]
        columns += [
            pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b in base], pa.string()),
            pa.array([_joined(spans) for spans in found], pa.string()),
            pa.array([max((s.score for s in spans), default=None) for spans in found], pa.float64()),
        ]
        names = ["id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans", "max_score"]
        return pa.RecordBatch.from_arrays(columns, names)

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {counts}, base_sha256 string, spans string, max_score double"
    return map_texts(rows, "text", run, schema).withColumnRenamed("id", id_column)


def redact_documents(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced in the text and the length column brought up to date.

    All other columns are kept as they are; rows without personal data don't change.
    """
    at, length_at = docs.columns.index(text_column), docs.columns.index(length_column)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, lengths = batch.column(at).to_pylist(), batch.column(length_at).to_pylist()
        for i, text in enumerate(texts):
            if text and (spans := find_spans(text)):
                texts[i] = redact(text, spans)
                lengths[i] = len(texts[i])
        columns = list(batch.columns)
        columns[at] = pa.array(texts, columns[at].type)
        columns[length_at] = pa.array(lengths, columns[length_at].type)
        return pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return map_texts(docs, text_column, run, docs.schema)
