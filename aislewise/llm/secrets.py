"""Secret scanning by patterns and by assignment.

Patterns find values next to telling words, access keys and long hexadecimal strings. What they
miss is found by reading the text as source code or configuration: names and the string literals
assigned to them, with concatenation and earlier constants resolved. A literal is reported if the
name it ends up in is sensitive and its value looks like a credential.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "literal"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

# Parts of names and how strongly each says that the value is secret; a name scores their sum.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.6, "secret": 1.0,
    "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.5, "auth": 0.5,
    "access": 0.3, "api": 0.4, "key": 0.4, "signing": 0.4, "encryption": 0.4, "bearer": 0.8,
    "cookie": 0.4, "session": 0.3, "salt": 0.5,
    "public": -0.6, "example": -0.6, "name": -0.4, "url": -0.4, "path": -0.4, "file": -0.4,
    "length": -0.6, "count": -0.6, "type": -0.4, "id": -0.2,
}
# Least sum of the name's and the value's score for a report.
MIN_SCORE = 1.6
# A value joined from more literals than this is no credential.
MAX_PIECES = 64
# An assignment operator; comparisons are none.
OPERATOR = r"(?::=|=>|(?<![=!<>])[:=](?![=:]))"
NAME = r"[A-Za-z_$][\w$]*+(?:[.\-][\w$]++)*+"
# What assignments are made of. A single quote after a letter is an apostrophe, and one after a backslash
# belongs to text quoted within text, where strings end at the next backslash.
LEXER = re.compile(rf"""
    (?:(?<!\w)[rbfuRBFU]{{1,2}})?(?<!\\)(?:\"\"\"(?P<long>(?:[^"\\]|\\.|"(?!""))*+)\"\"\"|"(?P<double>(?:[^"\\\n]|\\.)*+)")
    | (?<![\w\\])[rbfuRBFU]{{0,2}}(?:'''(?P<long1>(?:[^'\\]|\\.|'(?!''))*+)'''|'(?P<single>(?:[^'\\\n]|\\.)*+)')
    | `(?P<raw>[^`\n]*+)` | \\["'](?P<inner>[^"'\\\n]*+)\\["']
    | (?P<operator>{OPERATOR}) | (?P<name>{NAME}) | (?P<open>[(\[{{]) | (?P<close>[)\]}}])
    | (?P<blank>\n[ \t\r]*\n) | (?P<end>[\n,;])""", re.VERBOSE | re.DOTALL)
STRINGS = {"long", "double", "long1", "single", "raw", "inner"}
TO_OPERATOR = re.compile(rf"[ \t]*+{OPERATOR}")
TO_STRING = re.compile(r"""(?:\s|\\\n)*+[rbfuRBFU]{0,2}["'`]""")
REFERENCE = re.compile(r"[ \t]*+\$\{?(\w+)\}?")
BARE = re.compile(r"""[ \t]*+([^\s"'`,;(){}\[\]&|<>\\]++)""")
TARGET_INSIDE = re.compile(rf"({NAME}){OPERATOR}")
TARGET_AT_END = re.compile(rf"({NAME})[:=]")


@lru_cache(100_000)
def name_score(name: str) -> float:
    """How sensitive a variable or key name is, from the words it is made of."""
    words = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(NAME_WEIGHTS.get(w.lower(), 0.0) for w in words)


def value_score(value: str) -> float:
    """0 for prose, placeholders and short values, up to 1 for random-looking strings."""
    if len(value) < 8 or re.search(r"\s|[<>{}]|^(.)\1*$|^https?://", value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (1.0 if kinds > 1 else 0.5)


class _Reader:
    """Reads a text's assignments token by token and keeps what each name was last given.

    ``targets`` are the names that the next value goes to: the most sensitive and the latest of a
    chain such as ``a = b = ...`` or ``name: type = ...``. Arguments of a call and items of a list go
    to the names outside it, one by one; entries of a mapping have names of their own.
    """

    def __init__(self, text: str):
        self.text = text
        self.constants: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
        self.found: dict[tuple[int, int], tuple[str, str]] = {}
        self.targets: tuple[str, ...] = ()
        self.outside: list[tuple[str, ...]] = [()]
        self.value: str = ""
        self.places: tuple[tuple[int, int], ...] = ()

    def aim(self, name: str) -> None:
        """Take ``name`` as a target; after a value it begins another assignment."""
        if self.places:
            self.finish()
        self.targets = (max((*self.targets[:1], name), key=name_score), name)

    def add(self, value: str, *places: tuple[int, int]) -> None:
        if self.targets and len(self.places) < MAX_PIECES:
            self.value, self.places = self.value + value, self.places + places

    def finish(self) -> None:
        """Give the value read so far to its targets."""
        if self.places:
            for name in self.targets:
                self.constants[name] = (self.value, self.places)
            name = self.targets[0]
            if (looks := value_score(self.value)) and name_score(name) + looks >= MIN_SCORE:
                for place in self.places:
                    self.found.setdefault(place, (name, self.value))
        self.targets, self.value, self.places = self.outside[-1], "", ()

    def bare(self, at: int) -> int:
        """Read an unquoted value after an operator; returns where it ends."""
        if reference := REFERENCE.match(self.text, at):
            if reference[1] in self.constants:
                self.add(self.constants[reference[1]][0], *self.constants[reference[1]][1])
            return reference.end()
        if not (bare := BARE.match(self.text, at)):
            return at
        (start, end), word = bare.span(1), bare[1]
        more = self.text[end:end + 1]
        if more and more in "([":  # a call, an item or a type
            return end
        if TO_OPERATOR.match(self.text, end):
            self.aim(word)
            return end
        if more not in ("", "\n") and (last := TARGET_AT_END.fullmatch(word)):
            self.aim(last[1])
            return end - 1
        inside = [t for t in TARGET_INSIDE.finditer(self.text, start, end) if name_score(t[1]) >= MIN_SCORE - 1]
        if inside and name_score(self.targets[0] if self.targets else "") < MIN_SCORE - 1:
            for target, following in zip(inside, [*(t.start() for t in inside[1:]), end]):
                self.targets = (target[1],)
                self.add(self.text[target.end():following], (target.end(), following))
                self.finish()
        elif any(part in self.constants for part in word.split("+")):
            for part in word.split("+"):
                self.add(*self._known(part, start))
                start += len(part) + 1
        else:
            self.add(word, (start, end))
        return end

    def _known(self, word: str, start: int) -> tuple:
        if word in self.constants:
            value, places = self.constants[word]
            return value, *places
        return word, (start, start + len(word))

    def read(self) -> dict[tuple[int, int], tuple[str, str]]:
        """All reported literals: place to (name, value)."""
        at, text = 0, self.text
        while token := LEXER.search(text, at):
            kind, at = token.lastgroup, token.end()
            if kind in STRINGS:
                if TO_OPERATOR.match(text, at):
                    self.aim(token[kind])
                else:
                    self.add(token[kind], token.span(kind))
            elif kind == "name":
                if TO_OPERATOR.match(text, at):
                    self.aim(token[0])
                elif self.places and token[0] in self.constants:
                    self.add(*self._known(token[0], token.start()))
            elif kind == "operator":
                if not TO_STRING.match(text, at):
                    at = self.bare(at)
                elif "\n" in (gap := TO_STRING.match(text, at)[0]):
                    at += gap.rindex("\n") + 1  # the value is on a later line
            elif kind == "open":
                targets = self.targets
                self.finish()
                self.outside.append(() if token[0] == "{" else targets)
                self.targets = self.outside[-1]
            elif kind == "close":
                self.finish()
                if len(self.outside) > 1:
                    self.targets = self.outside.pop() or self.outside[-1]
            elif kind == "blank":
                self.finish()
                self.outside, self.targets = [()], ()
            elif token[0] != "\n" or len(self.outside) == 1:
                self.finish()
        self.finish()
        return self.found


def assigned_literals(text: str) -> list[tuple[int, int, str, str]]:
    """Literals whose assigned name is sensitive: (start, end, name, resolved value).

    Names keep the value last assigned to them. A value may join literals and earlier names or refer to
    one as ``$name``; the literals of an earlier name are reported where they stand, so a secret is
    found even if it was first stored under a harmless name.
    """
    found = _Reader(text).read()
    # A literal inside another reported one adds nothing.
    outer, last = [], 0
    for start, end in sorted(found, key=lambda place: (place[0], -place[1])):
        if end > max(start, last):
            outer.append((start, end, *found[start, end]))
            last = end
    return outer


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, end, index of kind) in order of start, then kind. Null counts as empty."""
    text = text or ""
    spans = [(*m.span(), 2) for m in HEX.finditer(text)]
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        spans += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if ("=" in text or ":" in text) and any(word in small for word in NAME_WEIGHTS if NAME_WEIGHTS[word] > 0):
        spans += [(start, end, 3) for start, end, *_ in assigned_literals(text)
                  if not any(a <= start and end <= b for a, b, _ in spans)]
    return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every document: its id and ``secrets``, an array of (kind, start, end, value).

    Kinds are ``assign``, ``access`` and ``hex`` for patterns and ``literal`` for what only the
    assignment reading finds. Offsets are code points with the end exclusive. Null and empty texts
    have an empty array; one row comes back for every input row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("value", pa.string())]))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                found.append([{"kind": KINDS[k], "start": a, "end": b, "value": text[a:b]}
                              for a, b, k in find_secrets(text)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {id_type}, secrets array<struct<kind:string,start:bigint,"
                                 "end:bigint,value:string>>").withColumnRenamed("id", id_col)


def secret_digest(found: DataFrame, secrets_col: str = "secrets") -> DataFrame:
    """Counts per pattern and a digest of the pattern spans, to compare scans without values."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind):
        return F.size(F.filter(secrets_col, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(secrets_col, lambda s: s["kind"] != "literal")
    return found.select(*[c for c in found.columns if c != secrets_col], *map(number_of, KINDS[:3]),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col(secrets_col)).alias("spans"))
