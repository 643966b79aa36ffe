"""Find personal data in texts, also where it is disguised, by offset-preserving rewriting.

Plain identifiers are found first. Then transducers rewrite the text: look-alike
letters and digits to ASCII, runs of spelled digits ("plus four nine ...") to
figures, and "(at)" and "dot" disguises to the characters they stand for. Each
keeps, for every character it writes, the place in the source that it came from,
so what is found in the rewritten text maps back to exact source spans.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.texts import map_column
from feedlake.session import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits matches from its first one or not at all, and matches end with a run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT, _NO_DIGIT = re.compile("[0-9]"), re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    floor = 0
    at = text.find("@")
    while at >= 0:
        name = text[floor:at]
        size = len(name) - len(name.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if size else None
        floor = at + 1
        if found:
            yield at - size, found.end()
            floor = found.end()
        at = text.find("@", floor)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(found: str) -> bool:
    digits = _NO_DIGIT.sub("", found)
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(found: str) -> bool:
    return all(len(p) <= 3 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in found.split(".")))


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans (code points, end exclusive) of undisguised identifiers by kind, leftmost first and without overlap in a kind."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if _is_ip(m[0])]
        found["card"] = [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(m[0])]
        if "+" in text:
            found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


# Cyrillic and Greek letters that look like the Latin letters below them.
_ALIKE = "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
_LATIN = "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"
_GLYPHS = {ord(a): b for a, b in zip(_ALIKE, _LATIN)}
_GLYPHS |= {c + 0xFEE0: chr(c) for c in range(0x21, 0x7F)}  # full-width forms
_GLYPHS |= {c: str(unicodedata.digit(chr(c))) for c in range(0x660, 0xFF1A) if unicodedata.category(chr(c)) == "Nd"}
_GLYPH = re.compile("[" + "".join(map(re.escape, map(chr, _GLYPHS))) + "]")

_SPELLED = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_SPELLED |= {"plus": "+", "dot": ".", "point": "."}
_WORD = "(?:" + "|".join(_SPELLED) + "|[0-9])"
#: Seven or more spelled or written digits in a row, two of them spelled at the start.
_DIGITS = re.compile(rf"(?i)(?<![a-z0-9])(?:plus[ -]+)?(?:{'|'.join(list(_SPELLED)[:10])})[ -]+(?:{_WORD}[ -]+){{5,}}{_WORD}(?![a-z0-9])")
_TOKEN = re.compile(rf"(?i){_WORD}")
_HINT = re.compile(r"(?i)[\[({<]\s?(?:at|dot)\s?[\])}>]|\sdot\s|(?:zero|one|two|three|four|five|six|seven|eight|nine)[ -](?:zero|one|two|three|four|five|six|seven|eight|nine|dot)[ -]")
_MARK = re.compile(r"(?i)\s{0,3}[\[({<]\s?(at|dot)\s?[\])}>]\s{0,3}")
_BRACKETED = r"\s{{0,3}}[\[({{<]\s?{}\s?[\])}}>]\s{{0,3}}"
_AT, _DOT = (f"(?:{_BRACKETED.format(word)}| {word} |{sign})" for word, sign in (("at", "@"), ("dot", r"\.")))
#: What may be the part of an address from its at on; each at and dot is a sign, a word or a word in brackets.
_HOST = re.compile(rf"(?i)({_AT})([a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++)")
_SPOKEN_DOT = re.compile("(?i) dot ")
#: The name before an at, as it stands in the reversed text.
_NAME_BACK = re.compile(rf"(?i)[{re.escape(_LOCAL)}]++(?:(?:\s{{0,3}}[\])}}>]\s?tod\s?[\[({{<]\s{{0,3}}| tod )[{re.escape(_LOCAL)}]++)*+")


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans, in order, by a character or nothing."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += self.text[at:start], new
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts.append(self.starts[start])
                ends.append(self.ends[end - 1])
            at = end
        self.text, self.starts, self.ends = "".join(text), starts, ends

    def source(self, span: Span) -> Span:
        return self.starts[span[0]], self.ends[span[1] - 1]


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in _DIGITS.finditer(text):
        at = run.start()
        for token in _TOKEN.finditer(text, *run.span()):
            if token.start() > at:
                edits.append((at, token.start(), ""))
            edits.append((*token.span(), _SPELLED.get(token[0].lower(), token[0])))
            at = token.end()
    return edits


def _at_and_dot(text: str) -> list[tuple[int, int, str]]:
    edits = {m.span(): "@" if m[1].lower() == "at" else "." for m in _MARK.finditer(text)}
    back, floor = text[::-1], 0
    for m in _HOST.finditer(text):
        spoken = m[1].lower() == " at "
        # "look at example.com" is no address: a spoken at needs a dot in words after it.
        if spoken and not (_SPOKEN_DOT.search(m[2]) or _MARK.search(m[2])):
            continue
        if name := _NAME_BACK.match(back, len(text) - m.start(), len(text) - floor):
            if spoken:
                edits[m.span(1)] = "@"
            edits |= {d.span(): "." for d in _SPOKEN_DOT.finditer(text, len(text) - name.end(), m.end())}
            floor = m.end()
    return [(*span, new) for span, new in sorted(edits.items())]


_TRANSDUCERS: tuple[Callable[[str], list[tuple[int, int, str]]], ...] = (_spelled_digits, _at_and_dot)


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Source spans of identifiers that show only in the rewritten text; none overlaps a plain one of its kind.

    Of an address that is plain in part ("jane dot doe@example.com"), the rest is given.
    """
    added: dict[str, list[Span]] = {k: [] for k in KINDS}
    glyphs = not text.isascii() and _GLYPH.search(text)
    rewritten = Rewritten(text.translate(_GLYPHS) if glyphs else text)  # one character for each
    if _HINT.search(rewritten.text):
        for transducer in _TRANSDUCERS:
            if edits := transducer(rewritten.text):
                rewritten.replace(edits)
    if rewritten.text == text:
        return added
    for kind, spans in find_plain(rewritten.text).items():
        known = iter([*plain[kind], (len(text) + 1, len(text) + 1)])
        base = next(known)
        for start, end in map(rewritten.source, spans):
            while base[1] <= start:
                base = next(known)
            while kind == "email" and base[0] < end:
                if start < base[0]:
                    added[kind].append((start, base[0]))
                start = base[1]
                if start >= end:
                    break
                base = next(known)
            if start < end <= base[0]:
                added[kind].append((start, end))
    return added


def find_personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by kind and start."""
    plain = find_plain(text or "")
    added = find_disguised(text or "", plain)
    return [(k, *span, hidden) for k in KINDS for *span, hidden in sorted([(*s, False) for s in plain[k]] + [(*s, True) for s in added[k]])]


def redact(text: str | None) -> str | None:
    """The text with each finding replaced by its kind, as ``[EMAIL]``; overlapping ones and parts of one address become one."""
    if not text:
        return text
    parts, at, last = [], 0, None
    for start, end, kind in sorted((s, -e, k) for k, s, e, _ in find_personal_data(text)):
        if start > at or start == at and not kind == last == "email":
            parts += text[at:start], f"[{kind.upper()}]"
        if -end > at:
            at, last = -end, kind
    return "".join([*parts, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``found``: an array of kind, start, end (code points, end exclusive) and disguised.

    Findings stand by kind (email, ip, card, phone), then start. Null and empty
    texts have none. All rows and other columns stay; a column named ``found`` is replaced.
    """

    def find(texts: list[str | None]) -> list[pa.Array]:
        names = ("kind", "start", "end", "disguised")
        return [pa.array([[dict(zip(names, s)) for s in find_personal_data(t)] for t in texts], _SPANS)]

    schema = "found array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return map_column(docs.drop(*({"found"} - {text})), text, find, schema)


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column replaced by placeholders."""
    return map_column(docs, text, lambda texts: [pa.array([redact(t) for t in texts], pa.string())], f"{text} string").select(docs.columns)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undisguised findings of each document by kind, their digest, and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    plain = F.filter("found", lambda s: ~s.disguised)
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
