"""Personal data in texts, also where it is written in disguise, at its place in the source.

Plain identifiers -- e-mail and IP addresses, card and phone numbers -- are
found in the text as it stands.  A text that looks disguised is also sent
through a chain of transducers: look-alike characters become plain ones,
spelled-out digits become digits, and "(at)" and "dot" become the signs they
stand for.  A bare "at" counts only before a domain whose dot is disguised too,
or behind a word such as "write" or "e-mail".  Every transducer keeps, for each character it puts out, the span
of source characters it came from, so an identifier found in the plain form is
reported at its place in the source.

Offsets count code points; an end is exclusive.

Odd input: a NULL text is empty and has no spans.  Repeated rows get equal
results.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import text_slices
from starloom.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match cannot start inside a run of digits: its longer form would have matched before.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and typographic characters that are drawn like a Latin letter, digit or sign.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "ο": "o", "α": "a", "ν": "v", "ρ": "p", "ι": "i", "κ": "k",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T",
    "Υ": "Y", "Χ": "X",
    # Letters that a search without regard to case takes for i, s and k.
    "ı": "i", "İ": "I", "ſ": "s", "\u212a": "K",
    "\u2024": ".", "\u3002": ".", "\u2010": "-", "\u2011": "-", "\u2013": "-",
    # Characters without width, and spaces that do not break.
    "\u200b": "", "\u200c": "", "\u200d": "", "\u2060": "", "\ufeff": "", "\u00ad": "", "\u00a0": " ", "\u202f": " ",
}
# The full-width forms of the printable ASCII characters lie at a fixed distance from them.
LOOKALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
# Mathematical letters and digits, and the digits of Arabic, Persian and Hindi.
LOOKALIKES |= {c: plain for c in map(chr, range(0x1D400, 0x1D800)) if (plain := unicodedata.normalize("NFKC", c)).isascii()}
LOOKALIKES |= {chr(zero + i): str(i) for zero in (0x660, 0x6F0, 0x966) for i in range(10)}
# Digits by name, in the order of their values.
DIGIT_NAMES = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

_DIGIT_NAME = f"(?:{'|'.join(DIGIT_NAMES)}|oh)"
_SPELLED = re.compile(rf"\b{_DIGIT_NAME}(?:[ ,-]+(?:{_DIGIT_NAME}|[0-9]))*\b", re.I)
_BRACKETED = r"\s*[\[({{<]\s*{}\s*[\])}}>]\s*"
_SEPARATED = r"(?<=[A-Za-z0-9])(?:_{0}_|\s*-{0}-\s*)(?=[A-Za-z0-9])"
# Endings of addresses that a bare "at" or a loose dot may lead to; in front of other words they are ordinary prose.
_ENDINGS = ("com org net edu gov mil int info biz io dev app eu uk de fr es nl it ch at be se no dk fi pl pt cz us ca mx br ar "
            "au nz jp cn in kr za")
_ENDING = rf"(?:{'|'.join(_ENDINGS.split())})(?![A-Za-z0-9_-])"
_SPELLED_DOT = rf"(?:{_BRACKETED.format('dot')}|\s+dot\s+|_dot_|\s*-dot-\s*|\s+\.\s*)"
_AT = re.compile(rf"{_BRACKETED.format('at')}|{_SEPARATED.format('at')}|(?<=[A-Za-z0-9])(?: at | @ ?|@ )(?=[A-Za-z0-9])", re.I)
# What must follow a bare "at": a domain with a dot in disguise, or a plain domain after a word that announces an address.
_SPELLED_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:(?:\.|{_SPELLED_DOT})[A-Za-z0-9-]+)*?{_SPELLED_DOT}{_ENDING}", re.I)
_PLAIN_DOMAIN = re.compile(rf"(?!www\.)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*?\.{_ENDING}(?!\.[A-Za-z0-9])", re.I)
_ANNOUNCED = re.compile(r"\b(?:e-?mail|mail|write|contact|reach|address|send|reply)\b[^\n.!?]{0,40}$", re.I)
_DOT = re.compile(rf"{_BRACKETED.format('dot')}|{_SEPARATED.format('dot')}|(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9])"
                  rf"|(?<=[A-Za-z0-9]) \. ?(?={_ENDING})", re.I)

# Whether a text can hold plain or disguised identifiers at all; both are searched by Arrow, a batch at a time.
# The second one must match wherever a transducer can reveal something; Arrow's \s and \b know ASCII only, so it has neither.
_PLAIN_HINT = r"[@0-9]"
_DISGUISE_HINT = (rf"[{''.join(re.escape(c) for c in LOOKALIKES)}]|(?i:[\[({{<][^a-z0-9]*(?:at|dot)[^a-z0-9]*[\])}}>]"
                  rf"| dot |[_-](?:at|dot)[_-]| @|@ | at [a-z0-9-]+\.[a-z0-9-]"
                  rf"|{_DIGIT_NAME}(?:[ ,-]+(?:{_DIGIT_NAME}|[0-9])){{2}})")


def _is_at_sign(found: re.Match) -> bool:
    """Whether what looks like a disguised at sign leads to a domain; in brackets it always counts."""
    if found.group().strip()[0] in "[({<":
        return True
    text, end = found.string, found.end()
    if _SPELLED_DOMAIN.match(text, end):
        return True
    if not _PLAIN_DOMAIN.match(text, end):
        return False
    return found.group() != " at " or _ANNOUNCED.search(text, max(0, found.start() - 80), found.start()) is not None


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits]
    doubled[-2::-2] = [2 * d - 9 * (d > 4) for d in doubled[-2::-2]]
    return sum(doubled) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Every at sign with a domain behind it, and as much of a local part as is left in front."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append((start, found.end()))
        free = found.end() if found else at + 1
        at = text.find("@", free)
    return spans


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of undisguised identifiers, by kind, from left to right."""
    digits = lambda found: re.sub("[^0-9]", "", found.group())
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and _passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15],
    }


@dataclass
class Traced:
    """A rewritten text; character ``i`` stands for the source characters ``starts[i]`` to ``ends[i]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def rewrite(self, spans: list[tuple[int, int, str]]) -> Traced:
        """Replace spans by other text, whose characters all stand for the whole span."""
        if not spans:
            return self
        texts, starts, ends, at = [], [], [], 0
        for start, end, new in spans:
            texts += [self.text[at:start], new]
            starts += [self.starts[at:start], np.full(len(new), self.starts[start])]
            ends += [self.ends[at:start], np.full(len(new), self.ends[end - 1])]
            at = end
        return Traced("".join([*texts, self.text[at:]]), np.concatenate([*starts, self.starts[at:]]),
                      np.concatenate([*ends, self.ends[at:]]))


def _digits_of(phrase: str) -> str:
    names = re.findall(r"[a-z]+|[0-9]", phrase.lower())
    return "".join(n if n.isdigit() else str(DIGIT_NAMES.index("zero" if n == "oh" else n)) for n in names)


def undisguise(text: str) -> Traced:
    """Send a text through all transducers."""
    traced = Traced(text, np.arange(len(text)), np.arange(1, len(text) + 1))
    traced = traced.rewrite([(i, i + 1, LOOKALIKES[c]) for i, c in enumerate(text) if c in LOOKALIKES])
    for pattern, new in ((_SPELLED, None), (_AT, "@"), (_DOT, ".")):
        traced = traced.rewrite([
            (*m.span(), _digits_of(m.group()) if new is None else new) for m in pattern.finditer(traced.text)
            # One or two numbers by name are ordinary words.
            if new == "@" and _is_at_sign(m) or new == "." or new is None and len(re.findall(r"[A-Za-z]+|[0-9]", m.group())) > 2])
    return traced


def disguised_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Spans that only the plain form of the text reveals.

    The plain search may have found a fragment of one of them; a span inside a plain span of its kind is left out.
    """
    traced = undisguise(text)
    found = {}
    for kind, spans in plain_spans(traced.text).items():
        source = [(int(traced.starts[a]), int(traced.ends[b - 1])) for a, b in spans]
        found[kind] = [(a, b) for a, b in source if not any(start <= a and b <= end for start, end in plain[kind])]
    return found


def _joined(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def _count(spans: list[tuple[int, int]]) -> int:
    """Number of identifiers: spans that overlap belong to one."""
    count, at = 0, 0
    for start, end in sorted(spans):
        count += start >= at
        at = max(at, end)
    return count


def _all_spans(texts: pa.Array):
    """For every text its plain and its further spans; None for a text that can hold neither."""
    texts = pc.fill_null(texts, "")
    plain = pc.match_substring_regex(texts, _PLAIN_HINT).to_numpy(zero_copy_only=False)
    disguised = pc.match_substring_regex(texts, _DISGUISE_HINT).to_numpy(zero_copy_only=False)
    for row in range(len(texts)):
        if not plain[row] and not disguised[row]:
            yield None, None
            continue
        text = texts[row].as_py()
        base = plain_spans(text)
        yield base, disguised_spans(text, base) if disguised[row] else {kind: [] for kind in KINDS}


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``plain`` and ``spans``, which lists all spans as ``kind:start:end``, and counts by kind.

    An address of which the plain search finds a fragment is listed with both spans and counted once.
    """

    def run(batches):
        none = {kind: [] for kind in KINDS}
        for piece in text_slices(batches):
            plain, spans, counts = [], [], []
            for base, more in _all_spans(piece.column("text")):
                base, more = base or none, more or none
                every = {kind: base[kind] + more[kind] for kind in KINDS}
                plain.append(_joined(base))
                spans.append(_joined(every))
                counts.append([_count(every[kind]) for kind in KINDS])
            counts = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(plain), pa.array(spans)],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "plain", "spans"])

    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, plain string, spans string")


def _masked(text: str, spans: dict[str, list[tuple[int, int]]]) -> str:
    """The text with every span replaced by its kind; of overlapping spans the first counts, and its end grows."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k in KINDS for s, e in spans[k]):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with identifiers in the text replaced by ``[EMAIL]``, ``[IP]`` and so on."""

    def run(batches):
        for piece in text_slices(batches, text_column):
            column = piece.column(text_column)
            texts = [text.as_py() if base is None else
                     _masked(text.as_py(), {k: base[k] + more[k] for k in KINDS})
                     for text, (base, more) in zip(column, _all_spans(column))]
            at = piece.schema.get_field_index(text_column)
            yield piece.set_column(at, text_column, pa.array(texts, pa.string()))

    return documents.mapInArrow(run, documents.schema)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and spans of personal data in all ``documents``."""
    found = find_personal_data(spark.read.parquet(table_path(source_dir, "documents")))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
