"""Finding and masking personal data, plainly written or disguised.

Plain forms are found in the text as it stands. Disguised ones (look-alike
letters, digits written as words, "(at)" and "dot") are found in a normalised
copy. Every rewriting step keeps, for each stretch of its output, where it
came from, so a match in the copy is reported by its place in the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.tasks import documents, identified_texts, map_texts

KINDS = ("email", "ip", "card", "phone")

#: kind, start and end in characters, the end exclusive.
Span = tuple[str, int, int]


_LOCAL_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> list[Span]:
    """From each @ outwards, which costs no more on long runs of letters without one."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _is_address(match: str) -> bool:
    parts = [p.lstrip("0") for p in match.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def plain_spans(text: str) -> list[Span]:
    """Plainly written personal data, ordered by start and kind; matches of one kind never overlap."""
    found = _emails(text)
    if _DIGIT.search(text):
        found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if _is_address(m[0])]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
        if "+" in text:
            found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


#: Letters of other scripts and full-width forms that pass for ASCII, one for one.
_LOOK_ALIKES = str.maketrans(
    dict(zip("авеѕіјкмнорстухАВЕЅІЈКМНОРСТУХαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abesijkmhopctyxABESIJKMHOPCTYXaeikvoptuxABEZHIKMNOPTYX", strict=True))
    | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
    | {chr(start + i): chr(0x30 + i) for start in (0x0660, 0x06F0, 0x0966) for i in range(10)}
)
_FOREIGN = re.compile(r"[Ͱ-ӿ٠-۹०-९！-～]")
_DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_ANY_DIGIT = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{_ANY_DIGIT}(?:[ ,-]+{_ANY_DIGIT})+\b", re.I)
_WORD = re.compile(r"[a-z]+", re.I)

#: White space around the signs is short, which also bounds the search on long runs of it.
_AT = r"\s{0,3}(?:[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>])\s{0,3}"
_DOT = r"\s{0,3}(?:[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>])\s{0,3}"
#: Without brackets, "at" and "dot" are common words: both must be there, before the ending of a country or a
#: well-known one, and not as in "look at the dot in the middle".
_ENDINGS = "|".join(
    """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg
    ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi
    gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw
    ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng
    ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn
    so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws
    ye yt za zm zw com org net edu gov mil int info biz name pro mobi aero asia cat coop jobs museum post tel travel arpa
    academy agency app art bank bar berlin bio blog cafe care center church city click cloud club codes community company
    consulting cool dental design dev digital earth email energy events expert family farm finance fitness foundation fun
    fund gallery games global gmbh group guide guru hamburg health help host hotel house inc institute international
    istanbul kitchen koeln law legal life link live llc london ltd media moscow network news ngo nyc one ong online page
    paris party photo photography photos press pub realty restaurant rocks school science services shop site social
    software solutions space store studio support swiss systems team tech technology tips today tokyo tools top tours
    training university vegas ventures video vip wales wang website wien wiki wine work works world wtf xyz yoga zone
    """.split()
)
_NO_HOST = r"(?!(?:the|a|an|this|that|each|every|any|no|one|another|my|your|his|her|its|our|their)\s)"
_NAME = r"[A-Za-z0-9-]+"
_DISGUISED = re.compile(
    rf"(?P<a>{_AT})(?P<host>{_NAME}(?:(?:\.|{_DOT}|\s{{1,3}}dot\s{{1,3}}){_NAME})+)"
    rf"|@(?P<host2>{_NAME}(?:\.{_NAME})*(?:{_DOT}|\s{{1,3}}dot\s{{1,3}}){_NAME}(?:(?:\.|{_DOT}|\s{{1,3}}dot\s{{1,3}}){_NAME})*)"
    rf"|(?P<b>\s{{1,3}}at\s{{1,3}}){_NO_HOST}(?P<host3>{_NAME}(?:(?:\.|{_DOT}|\s{{1,3}}dot\s{{1,3}}){_NAME})*(?:{_DOT}|\s{{1,3}}dot\s{{1,3}})(?:{_ENDINGS})\b)"
    rf"|(?P<ip>(?<![0-9])[0-9]++(?:(?:\.|{_DOT}|\s{{1,3}}dot\s{{1,3}})[0-9]++){{3}})",
    re.I,
)
_ANY_DOT = re.compile(rf"{_DOT}|\s{{1,3}}dot\s{{1,3}}", re.I)
_BRACKETED = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]", re.I)
#: A number spelled out is looked for where a text has one of these; runs of "one" and "oh" alone are no number.
_TELLING_DIGITS = tuple(w for w in _DIGIT_WORDS if w not in ("one", "oh"))


def _may_be_disguised(text: str) -> bool:
    lowered = text.lower()
    return (
        "dot" in lowered
        or (any(c in text for c in "[({<") and _BRACKETED.search(text) is not None)
        or (any(w in lowered for w in _TELLING_DIGITS) and _SPELLED.search(text) is not None)
    )


class _Rewritten:
    """A text put together from pieces of a source, which knows where each piece came from."""

    def __init__(self, source: str):
        self.source, self.parts, self.at, self.length = source, [], 0, 0
        self.starts: list[int] = []  # where each piece starts here,
        self.origins: list[tuple[int, int, bool]] = []  # and its source span, with whether it was rewritten

    def _put(self, text: str, start: int, end: int, changed: bool) -> None:
        if text:
            self.starts.append(self.length)
            self.origins.append((start, end, changed))
            self.parts.append(text)
            self.length += len(text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Copy the source up to ``start`` and put ``text`` for what follows up to ``end``."""
        self._put(self.source[self.at : start], self.at, start, False)
        self._put(text, start, end, True)
        self.at = end

    def finish(self) -> str:
        self._put(self.source[self.at :], self.at, len(self.source), False)
        return "".join(self.parts)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Source span of a span of the finished text."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, changed = self.origins[first]
        begin = a if changed else a + start - self.starts[first]
        b, stop, changed = self.origins[last]
        return begin, stop if changed else b + end - self.starts[last]


def _spell_out(text: str) -> _Rewritten:
    """Digits written as words become digits."""
    out = _Rewritten(text)
    for run in _SPELLED.finditer(text):
        for word in _WORD.finditer(text, run.start(), run.end()):
            w = word[0].lower()
            out.replace(word.start(), word.end(), "+" if w == "plus" else _DIGIT_WORDS[w])
            if word.end() < run.end():
                gap = _WORD.search(text, word.end(), run.end()).start()
                out.replace(word.end(), gap, "")
    return out


def _undisguise(text: str) -> _Rewritten:
    """Written-out @ and dots in what can be an e-mail or IP address become the characters."""
    out = _Rewritten(text)
    for m in _DISGUISED.finditer(text):
        sign = "a" if m["a"] else "b" if m["b"] else None
        host = "host" if m["a"] else "host3" if m["b"] else "ip" if m["ip"] else "host2"
        if sign:
            out.replace(m.start(sign), m.end(sign), "@")
        for dot in _ANY_DOT.finditer(text, m.start(host), m.end(host)):
            out.replace(dot.start(), dot.end(), ".")
    return out


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only after normalisation and does not overlap what was plain."""
    copy = text.translate(_LOOK_ALIKES) if not text.isascii() and _FOREIGN.search(text) else text
    steps = []
    if _may_be_disguised(copy):
        for rewrite in (_spell_out, _undisguise):
            step = rewrite(copy)
            copy = step.finish()
            steps.append(step)
    elif copy is text:
        return []
    found, taken = [], {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
    for kind, start, end in plain_spans(copy):
        for step in reversed(steps):
            start, end = step.origin(start, end)
        i = bisect_right(taken[kind], (start, len(text)))
        near = taken[kind][max(0, i - 1) : i + 1]
        if not any(a < end and start < b for a, b in near):
            found.append((kind, start, end))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find(texts: list[str | None]) -> dict[str, list]:
    columns: dict[str, list] = {f"n_{kind}": [] for kind in KINDS} | {"plain": [], "spans": []}
    for text in texts:
        plain = plain_spans(text or "")
        kinds = [kind for kind, _, _ in plain]
        for kind in KINDS:
            columns[f"n_{kind}"].append(kinds.count(kind))
        columns["plain"].append(_listed(plain))
        columns["spans"].append(_listed(sorted(plain + disguised_spans(text or "", plain), key=_order)))
    return columns


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Count and locate e-mail addresses, IP addresses, payment cards and phone numbers in whole texts.

    Replaces the text by ``n_<kind>`` (plainly written ones), ``plain`` and
    ``spans``: ``kind:start:end`` joined by commas, in characters, the end
    exclusive; ``spans`` also has the disguised ones. Null and empty texts have none.
    """
    schema = ", ".join(f"n_{kind} long" for kind in KINDS) + ", plain string, spans string"
    return map_texts(docs, _find, schema, text_column, dropped=(text_column,))


def mask(text: str | None) -> str | None:
    """The text with every piece of personal data replaced by its kind, such as ``[EMAIL]``."""
    if not text:
        return text
    plain = plain_spans(text)
    parts, at = [], 0
    for kind, start, end in sorted(plain + disguised_spans(text, plain), key=_order):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Mask personal data in every text and keep all other columns. Null texts stay null."""
    masked = map_texts(docs, lambda texts: {text_column: [mask(t) for t in texts]}, f"`{text_column}` string", text_column)
    return masked.select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of the plainly written spans."""
    found = find_personal_data(identified_texts(documents(spark, folder)))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("plain"), 256).alias("base_sha256"), "spans")
