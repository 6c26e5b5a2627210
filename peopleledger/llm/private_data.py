"""Find personal data in text, also where its writer has disguised it.

Plain identifiers are found in the text as it is. A second pass rewrites the
text: look-alike letters become ASCII, spelled digits become digits, and "at"
and "dot" become their signs. It keeps the source position of every character,
so what is found there is reported where it stands in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopleledger.llm.arrow_text import text_blocks

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin ones below them.
_LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧον",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXov",
))
_DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"(?<![A-Za-z]){_DIGIT}(?:[ ,.-]{{1,2}}(?:{_DIGIT}|[0-9]+)){{2,}}(?![A-Za-z])", re.IGNORECASE)
_NAME, _PART = r"[A-Za-z0-9_%+-]+", r"[A-Za-z0-9-]+"
_AT_SIGN, _DOT_SIGN = r"\s*[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*", r"\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*"
_AT, _DOT = rf"(?:{_AT_SIGN}|\s+at\s+|@|\s+@\s+)", rf"(?:{_DOT_SIGN}|\s+dot\s+)"
# Words alone ("at", "dot") disguise an address only if it ends in a country's two letters or one of these.
_ENDINGS = frozenset("com org net edu gov mil int info biz name pro app dev law tech cloud online site shop store blog art bank health news agency xyz".split())
# Words of two letters that no country has, or that follow a dot on a page too often.
_SHORT_WORDS = frozenset("am an as by do go he if is me my of on or so to up we".split())


def _may_end(ending: str) -> bool:
    return ending in _ENDINGS or (len(ending) == 2 and ending.isalpha() and ending not in _SHORT_WORDS)


_LOCAL_PART = re.compile(rf"(?<![A-Za-z0-9_%+-])(?<![A-Za-z0-9_%+-]\.){_NAME}+(?:(?P<dot>\.|{_DOT}){_NAME}+)*+", re.IGNORECASE)
# A bare "at" is a disguise only before a disguised dot; a bracketed one also before a plain dot.
_AT_HOST = re.compile(rf"(?:{_AT}{_PART}(?:\.{_PART})*{_DOT}{_PART}|{_AT_SIGN}{_PART}\.{_PART})(?:(?:\.|{_DOT}){_PART})*", re.IGNORECASE)
_SIGNS = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.IGNORECASE)
_DIGIT_DOT = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])", re.IGNORECASE)
_DISGUISE = re.compile(r"dot|[(\[{<]\s*[.@a]", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A local part of any length, an at sign and a host of two parts or more; linear in the text."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            floor = host.end()
        else:
            floor = at + 1
        at = text.find("@", floor)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IP addresses, card and phone numbers written openly, by kind and then start."""
    spans = [("email", *span) for span in _emails(text)]
    if any(d in text for d in "0123456789"):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(filter(str.isdigit, m[0])) if m.end() - m.start() >= least else ""
                if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                    spans.append((kind, *m.span()))
    return spans


@lru_cache(maxsize=1 << 16)
def _plain_char(char: str) -> str:
    """The ASCII form of a look-alike, wide or styled character; invisible ones vanish; others stay."""
    if unicodedata.category(char) == "Cf":
        return ""
    folded = _LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
    return folded if folded.isascii() and len(folded) == 1 and folded.isprintable() else char


class _Tape:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans, given in order, by other text."""
        if not edits:
            return
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += self.text[at:start], new
            starts += [*self.starts[at:start], *[self.starts[start]] * len(new)] if new else self.starts[at:start]
            ends += [*self.ends[at:start], *[self.ends[end - 1]] * len(new)] if new else self.ends[at:start]
            at = end
        self.text, self.starts, self.ends = "".join(text), starts, ends


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Names joined by dots, an "at" and a host, each plain or disguised.

    Names without an "at" behind them are passed over as a whole, so long
    chains of them are read once. Only their last "dot" may still be a name itself.
    """
    at = 0
    while name := _LOCAL_PART.search(text, at):
        if host := _AT_HOST.match(text, name.end()):
            yield name.start(), host.end()
            at = host.end()
        else:
            at = name.end() if name["dot"] in (None, ".") else name.start("dot") + 1


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that show only after rewriting, at their place in the source."""
    tape = _Tape(text)
    if not text.isascii():
        odd = {c: plain for c in set(text) if not c.isascii() and (plain := _plain_char(c)) != c}
        if odd:
            tape.rewrite([(m.start(), m.end(), odd[m[0]]) for m in re.finditer("[" + re.escape("".join(odd)) + "]", text)])
    tape.rewrite([(m.start(), m.end(), _digits(m[0])) for m in _SPELLED.finditer(tape.text)])
    if _DISGUISE.search(tape.text):
        edits = []
        for start, end in _addresses(tape.text):
            address = tape.text[start:end]
            if not re.search(r"[@(\[{<]", address) and not _may_end(re.split(r"[\s.]", address)[-1].lower()):
                continue
            edits += [(m.start(), m.end(), "@" if m["at"] else ".") for m in _SIGNS.finditer(tape.text, start, end)]
        tape.rewrite(edits)
        tape.rewrite([(m.start(), m.end(), ".") for m in _DIGIT_DOT.finditer(tape.text)])
    if tape.text is text:
        return []
    return [(kind, tape.starts[start], tape.ends[end - 1]) for kind, start, end in plain_spans(tape.text)]


def _digits(spelled: str) -> str:
    return re.sub("[A-Za-z]+", lambda m: _DIGIT_WORDS[m[0].lower()], re.sub("[ ,.-]+(?=[A-Za-z0-9])", "", re.sub(_DIGIT, lambda m: _DIGIT_WORDS[m[0].lower()], spelled, flags=re.IGNORECASE)))


def private_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and those with the disguised ones that reach beyond each of them; by kind, then start."""
    plain = plain_spans(text)
    starts = sorted(start for _, start, _ in plain)
    reach = [0, *accumulate((end for _, _, end in sorted(plain, key=lambda s: s[1])), max)]  # furthest end of the first spans
    added = [s for s in disguised_spans(text) if s[2] > reach[bisect_right(starts, s[1])]]
    return plain, sorted(plain + added, key=lambda s: (KINDS.index(s[0]), s[1])) if added else plain


def find_private_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every row's whole text.

    Returns `id_col`, `plain` and `spans`: arrays of kind, start and end in
    code points, end exclusive. `spans` has the plain and the disguised ones.
    A null or empty text has none; repeated rows each keep their own result.
    """
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def find(batches):
        for batch in batches:
            for block in text_blocks(batch):
                found = [private_spans(t or "") for t in block.column("text").to_pylist()]
                lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side], kind) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([block.column("key"), *lists], names=[id_col, "plain", "spans"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    rows = df.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, plain {spans}, spans {spans}")


def mask_private_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with each span of personal data in the text replaced by its kind in brackets; null stays null."""

    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for kind, start, end in sorted(private_spans(text)[1], key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += text[at:start], f"[{kind}]"
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def masked(batches):
        for batch in batches:
            for block in text_blocks(batch, text_col):
                at = block.schema.get_field_index(text_col)
                yield block.set_column(at, block.schema.field(at), pa.array(map(mask, block.column(at).to_pylist()), block.schema.field(at).type))

    return df.mapInArrow(masked, df.schema)
