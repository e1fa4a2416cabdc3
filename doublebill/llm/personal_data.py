"""Finding and masking e-mail addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doublebill.llm.corpus import map_texts, texts
from doublebill.llm.transducers import DISGUISE_HINT, Deobfuscated

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look back rules out starts inside a run of digits, which could only fail again.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
# Every identifier that is written plainly holds a match of this.
_PLAIN_HINT = r"@|[0-9][ ().-]*[0-9][ ().-]*[0-9][ ().-]*[0-9]"

_SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """Code points ``start`` up to ``end``; ``disguised`` if only deobfuscation reveals them."""

    kind: str
    start: int
    end: int
    disguised: bool


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from the @ sign outwards, which takes linear time even in a very long word."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        start = free + len(text[free : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()
        else:
            free = domain.start()


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        parts = (part.lstrip("0") or "0" for part in match[0].split("."))
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield match.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            yield match.span()


_DETECTORS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}
KINDS = tuple(_DETECTORS)


def spans_in(batch: pa.Array) -> Iterator[list[Span]]:
    """Each text's spans, by kind and then by start. Texts without any hint stay inside Arrow."""
    plain = pc.match_substring_regex(batch, _PLAIN_HINT).to_pylist()
    disguised = pc.match_substring_regex(batch, DISGUISE_HINT).to_pylist()
    for text, may_show, may_hide in zip(batch, plain, disguised):
        yield _spans(text.as_py(), may_hide) if may_show or may_hide else []


def _spans(text: str, may_hide: bool) -> list[Span]:
    revealed = Deobfuscated(text) if may_hide else None
    spans = []
    for kind, detect in _DETECTORS.items():
        written = found = set(detect(text))
        if revealed and revealed.text != text:
            found = written | {
                revealed.source_span(*span) for span in detect(revealed.text)
            }
        spans += (Span(kind, *span, span not in written) for span in sorted(found))
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans`` of ``kind, start, end, disguised``, in the text's code points.

    Each kind is matched leftmost and without overlap, in the text as written and again with its
    disguises undone. IP parts are at most 255, cards have 13 to 19 digits and pass the Luhn check,
    and phones have a plus and 9 to 15 digits. Spans of different kinds, or of the two readings, may
    overlap.

    A null or empty text has no spans. Texts of any length are searched whole. Every row gives one
    row, also with a null or repeated id. Other columns are ignored, whatever their names. An empty
    table gives no rows.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = pa.array(list(spans_in(batch["text"])), _ARROW_SPANS)
        return pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return map_texts(texts(docs), find, f"doc_id long, spans {_SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with each span of ``find_personal_data`` replaced by a tag: ``[EMAIL]``.

    Spans that overlap share the tag of the first.
    """

    def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        masked = map(_masked, batch["text"].to_pylist(), spans_in(batch["text"]))
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(masked, pa.string())}
        )

    return map_texts(texts(docs), mask, "doc_id long, text string")


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span.start):
        if start >= done:
            parts += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join([*parts, text[done:]])
