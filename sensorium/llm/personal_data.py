"""Finding and masking personal data, disguised or not.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their plain form first. Each text that
shows a sign of disguise then passes through a chain of transducers, which undo look-alike letters, invisible
characters, spelled digits and written-out "at" and "dot". Every character of their output knows the span of source
characters that it stands for, so what is found in the normalised text is reported where it stands in the source.
"""

from __future__ import annotations

import hashlib
import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorium.llm.batches import column_of, read_documents, steps, texts_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9][0-9 .-]{5,}[0-9]")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Going from one @ to the next keeps this linear in long runs of letters."""
    end, at, floor = 0, text.find("@"), 0
    while at >= 0:
        floor = max(floor, end)
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        floor = at + 1
        at = text.find("@", max(floor, end))


def _octet(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _addresses(text: str, start: int, end: int) -> Iterator[Span]:
    """Four numbers joined by dots; of a longer chain, each four in turn."""
    for chain in _DOTTED.finditer(text, start, end):
        parts = chain[0].split(".")
        at = chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            length = sum(map(len, four)) + 3
            if all(map(_octet, four)):
                yield at, at + length
            at += length + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _cards(text: str, start: int, end: int) -> Iterator[Span]:
    for number in _NUMBER.finditer(text, start, end):
        if number.end() - number.start() <= 37:
            digits = _NO_DIGIT.sub("", number[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield number.span()


def _phones(text: str) -> Iterator[Span]:
    for number in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", number[0])) <= 15:
            yield number.span()


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Spans of undisguised personal data by kind, in order, ends exclusive."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    for run in _DIGITS.finditer(text):
        found["ip"] += _addresses(text, *run.span())
        found["card"] += _cards(text, *run.span())
    if "+" in text:
        found["phone"] = list(_phones(text))
    return found


class Traced:
    """A text whose every character knows the span of the source that it stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[re.Match], str]) -> Traced:
        """Put ``replacement(match)`` in place of each match. Its characters all stand for the whole of the match,
        unless there are as many as before; then each stands for its own."""
        out, starts, ends, last = [], [], [], 0
        for match in pattern.finditer(self.text):
            new, (start, end) = replacement(match), match.span()
            out += self.text[last:start], new
            starts += self.starts[last:start]
            ends += self.ends[last:start]
            if len(new) == end - start:
                starts += self.starts[start:end]
                ends += self.ends[start:end]
            else:
                starts += [self.starts[start]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            last = end
        if not last:
            return self
        done = Traced("".join(out) + self.text[last:])
        done.starts, done.ends = starts + [*self.starts[last:]], ends + [*self.ends[last:]]
        return done

    def source(self, span: Span) -> Span:
        """The source characters of a span of this text."""
        return self.starts[span[0]], self.ends[span[1] - 1]


#: Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
_LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα", "ABEKMHOPCTXaeopcyxijsdgABEZHIKMNOPTYXova"))
#: Full-width, circled and mathematical forms of ASCII characters, and the digits of other scripts.
for _character in map(chr, [*range(0x80, 0x10000), *range(0x1D400, 0x1D800)]):
    _form, _, _code = unicodedata.decomposition(_character).partition(" ")
    if unicodedata.category(_character) == "Nd":
        _LOOK_ALIKES[_character] = str(unicodedata.digit(_character))
    elif _form in ("<wide>", "<circle>", "<font>") and " " not in _code and int(_code, 16) < 0x80:
        _LOOK_ALIKES[_character] = chr(int(_code, 16))
#: Full stops, at signs, hyphens and spaces of other scripts and widths.
_LOOK_ALIKES |= {"\u3002": ".", "\u2024": ".", "\ufe52": ".", "\ufe6b": "@", "\u2010": "-", "\u2011": "-",
                 "\u2013": "-", "\u2212": "-", "\u00a0": " "}
#: Soft hyphen, zero-width characters, word joiner and byte-order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: Digits as they are read out in English, French, German and Spanish, also without accents.
_DIGIT_WORDS = {word: str(digit) for digit, words in enumerate([
    "zero oh zéro null cero", "one un une eins ein uno una", "two deux zwei zwo dos", "three trois drei tres",
    "four quatre vier cuatro", "five cinq fünf fuenf funf cinco", "six sechs seis", "seven sept sieben siete",
    "eight huit acht ocho", "nine neuf neun nueve"]) for word in words.split()}

#: The mathematical forms stand as one range: outside the first 65,536 characters, a set is searched one by one.
_ALIKE = re.compile(f"[{re.escape(''.join(c for c in _LOOK_ALIKES if c < chr(0x10000)))}\U0001d400-\U0001d7ff]")
_UNSEEN = re.compile(f"[{_INVISIBLE}]+")


def _any_case(words: Iterable[str]) -> str:
    """A pattern for any of some words, longest first. Sets of both cases are searched for faster than without case."""
    ordered = sorted(words, key=len, reverse=True)
    return f"(?-i:{'|'.join(''.join(f'[{x}{x.upper()}]' for x in word) for word in ordered)})"


_WORD, _PLUS = _any_case(_DIGIT_WORDS), _any_case(["plus", "más", "mas"])
#: Endings that tell an address written in plain words from a sentence with "at" and "dot" in it: those of all countries
#: and common others.
_ENDINGS = "|".join("""
    com org net edu gov mil info biz mobi app dev xyz tech blog email wiki coop aero museum arpa
    ac ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz ca cc cd cf cg ch ci ck cl cm
    cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq
    gr gs gt gu gw gy hk hm hn hr ht hu ie il im io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr
    ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe
    pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn sr ss st su sv sx sy sz tc
    td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split())
#: Endings that are English words too. After "point" they go on with a sentence, as in "at this point it".
_WORD_ENDINGS = ("ad|am|as|at|be|by|do|id|in|is|it|me|my|no|so|to|us|"
                 "club|cloud|live|name|news|online|pro|shop|site|store|top|world")
_MARKED_DOT = r"\s*[\[({<]\s*(?:dot|punkt|punto|point|\.)\s*[\])}>]\s*|_(?:dot|punkt|punto|point)_"
_PLAIN_DOT = rf"(?:{_MARKED_DOT}|\s+(?:dot|punkt|punto)\s+)"
_POINT = rf"(?:{_MARKED_DOT}|\s+(?:dot|punkt|punto|point)\s+)"
_HOST = rf"[A-Za-z0-9-]{{1,63}}(?:{_POINT}[A-Za-z0-9-]{{1,63}}){{0,3}}"
#: Four digit words or more in a row, as numbers are read out, with "plus" before them or "dot" among them.
_SPELLED = re.compile(rf"\b(?:{_PLUS}[\s-]+)?{_WORD}(?:(?:[\s,-]+|{_POINT}){_WORD}){{3,}}\b", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"(?P<plus>{_PLUS})|(?P<digit>{_WORD})|(?P<point>dot|punkt|punto|point)|.", re.IGNORECASE | re.DOTALL)
#: The @ sign as it is read out in English and German, Spanish, and French.
_AT = "at|arroba|arobase"
#: An address with "at" in brackets or between underscores, or with "at" and "dot" as words of their own.
_WRITTEN = re.compile(
    rf"(?<=[A-Za-z0-9_%+-])(?:(?:\s*[\[({{<]\s*(?:{_AT}|@)\s*[\])}}>]\s*|_(?:{_AT})_)"
    rf"(?=[A-Za-z0-9-]{{1,63}}(?:{_POINT}|\.)[A-Za-z0-9])"
    rf"|\s+(?P<word>{_AT})\s+(?={_HOST}{_POINT}(?:{_ENDINGS})\b|(?!(?:the|a|this|that|each|every|one)\s){_HOST}{_PLAIN_DOT}(?:{_WORD_ENDINGS})\b))",
    re.IGNORECASE)
#: Words before "at" that belong to a sentence and name no mailbox.
_NO_MAILBOX = frozenset("""am are be been being is was were i he her him it me she them they us we you
    arrived lived looked met sat stayed stood stopped worked""".split())
_LAST_WORD = re.compile(r"[A-Za-z0-9._%+-]+\Z")
#: Four numbers with dots between them, some of them written out or in brackets.
_WRITTEN_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{_POINT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE)
_ANY_POINT = re.compile(_POINT, re.IGNORECASE)
#: Characters written as HTML does: by number, or the names of those that addresses are made of.
_ENTITY = re.compile(r"&(?:#[0-9]{2,7}|#[xX][0-9a-fA-F]{2,6}|commat|period|lowbar|hyphen|plus);")
_DOT = re.compile(rf"(?<=[A-Za-z0-9]){_POINT}(?=[A-Za-z0-9])", re.IGNORECASE)
#: Stretches of an address around its @, in which written dots are undone.
_AROUND_AT = re.compile(rf"[A-Za-z0-9_%+-]{{1,64}}(?:(?:{_POINT}|\.)[A-Za-z0-9_%+-]{{1,64}}){{0,4}}@"
                        rf"[A-Za-z0-9-]{{1,63}}(?:(?:{_POINT}|\.)[A-Za-z0-9-]{{1,63}}){{1,5}}", re.IGNORECASE)


def _spoken(match: re.Match) -> str:
    """The digits, plus and dots of a number that is written as it is read out."""
    kinds = ((part.lastgroup, part[0]) for part in _SPELLED_PART.finditer(match[0]))
    return "".join({"plus": "+", "point": "."}.get(kind) or _DIGIT_WORDS[word.lower()] for kind, word in kinds if kind)


def _at_sign(match: re.Match) -> str:
    """An @ for a written-out "at", unless the word before it shows that it is part of a sentence."""
    if match["word"]:
        before = _LAST_WORD.search(match.string[max(0, match.start() - 16):match.start()])
        if before and before[0].lower() in _NO_MAILBOX:
            return match[0]
    return "@"


def normalised(text: str) -> Traced | None:
    """The text without disguises, or None if it shows none."""
    traced = Traced(text)
    if "&" in text:
        traced = traced.rewrite(_ENTITY, lambda m: html.unescape(m[0]))
    if not traced.text.isascii():
        traced = traced.rewrite(_ALIKE, lambda m: _LOOK_ALIKES.get(m[0], m[0])).rewrite(_UNSEEN, lambda m: "")
    traced = traced.rewrite(_SPELLED, _spoken).rewrite(_WRITTEN, _at_sign)
    traced = traced.rewrite(_WRITTEN_IP, lambda m: _ANY_POINT.sub(".", m[0]))
    if "@" in traced.text:
        around = [m.span() for m in _AROUND_AT.finditer(traced.text)]
        if any(_DOT.search(traced.text, *span) for span in around):
            inside = iter(around)
            current = next(inside)

            def dot(match: re.Match) -> str:
                nonlocal current
                while current[1] <= match.start():
                    current = next(inside, (len(text) * 2 + 1, len(text) * 2 + 2))
                return "." if current[0] < match.start() else match[0]

            traced = traced.rewrite(_DOT, dot)
    return None if traced.text == text else traced


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans of personal data that only shows, or only shows whole, once the text is normalised: those that don't lie
    within a plain span."""
    traced = normalised(text)
    if traced is None:
        return {kind: [] for kind in KINDS}
    taken = sorted(span for spans in plain.values() for span in spans)
    starts, ends = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    found = {}
    for kind, spans in plain_spans(traced.text).items():
        sources = (traced.source(span) for span in spans)
        found[kind] = [(a, b) for a, b in sources if b > ends[bisect_right(starts, a)]]
    return found


def _joined(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(found[kind]))


def with_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and what is found in each whole text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count plain finds, whose spans ``base_sha256`` identifies;
    ``n_disguised`` counts those found behind a disguise; ``spans`` lists all as ``kind:start:end``, in characters with
    the end exclusive. Null and empty texts hold nothing. Repeated rows are each reported.
    """

    def work(batches):
        for batch in steps(batches):
            rows = []
            for text in texts_of(batch):
                plain = plain_spans(text)
                hidden = disguised_spans(text, plain)
                rows.append((*(len(plain[kind]) for kind in KINDS), sum(map(len, hidden.values())),
                             hashlib.sha256(_joined(plain).encode()).hexdigest(),
                             _joined({kind: plain[kind] + hidden[kind] for kind in KINDS})))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [column_of(batch, "doc_id"), *(pa.array(x, pa.int64()) for x in columns[:5]),
                 *(pa.array(x, pa.string()) for x in columns[5:])],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "n_disguised", "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        work, f"doc_id bigint, {counts}, n_disguised bigint, base_sha256 string, spans string")


def mask(text: str) -> str:
    """The text with the name of its kind, such as ``[EMAIL]``, in place of each piece of personal data."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    out, last = [], 0
    for start, end, kind in sorted((*span, kind) for found in (plain, hidden) for kind in KINDS for span in found[kind]):
        if start >= last:
            out += text[last:start], f"[{kind.upper()}]"
        last = max(last, end)
    return "".join(out) + text[last:] if out else text


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``, and ``n_chars``, if there is one, set to the new length.

    Where two finds overlap, the whole stretch is masked under the name of the first. Null texts stay null.
    """

    def work(batches):
        for batch in steps(batches):
            names = batch.schema.names
            texts = [text and mask(text) for text in column_of(batch, "text").to_pylist()]
            batch = batch.set_column(names.index("text"), "text", pa.array(texts, pa.string()))
            if "n_chars" in names:
                kind = batch.schema.field("n_chars").type
                sizes = pa.array([None if text is None else len(text) for text in texts], kind)
                batch = batch.set_column(names.index("n_chars"), "n_chars", sizes)
            yield batch

    return documents.mapInArrow(work, documents.schema)


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return with_personal_data(read_documents(spark, folder))
