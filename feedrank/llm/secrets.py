"""Secret scan: credentials left in text.

Three patterns find the usual forms (an assignment to a credential name, a
cloud access key, a long hexadecimal string).  Beyond them, every long token
near a sensitive word is weighed by how little it compresses: with a dictionary
of common identifiers and the surrounding text at hand, Zstandard needs few
extra bytes for ordinary names and words, but for random key material about as
many as for any random text of the same length and kinds of characters.  Keys
that are wrapped over several lines are followed from line to line.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
RESULT = "array<struct<kind string, start int, stop int, novelty float>>"


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))
_ASSIGN = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that announce key material.
SENSITIVE = ("auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "private", "pwd", "secret",
             "signature", "token")
_CONTEXT = re.compile("|".join(map(_either_case, SENSITIVE)))
#: ``=`` only pads the end of a token; before it stands a name.
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_WORDLESS = re.compile(r"[^A-Za-z0-9]*")

#: Kinds of characters that tokens are made of.  A token of hexadecimal digits in one case uses no others.
_HEXADECIMAL = ("0123456789abcdef", "0123456789ABCDEF")
_LETTERS = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_=-")

#: Identifiers that code and configuration files are full of.
IDENTIFIERS = ("access_token", "account", "application", "authorization", "background", "certificate", "client_id",
               "client_secret", "collection", "config", "connection", "container", "content", "controller", "database",
               "description", "document", "environment", "function", "identifier", "implementation", "initialize",
               "interface", "localhost", "message", "name", "number", "object", "options", "parameter", "password",
               "private_key", "production", "properties", "public_key", "reference", "refresh_token", "repository",
               "request", "response", "secret_key", "service", "session", "settings", "signature", "string", "template",
               "test", "timestamp", "transaction", "undefined", "username", "validation", "value", "variable", "version")


def _is_name(token: str) -> bool:
    """Whether a token is joined from several words, of three characters on
    average, as names in source code are.  In random text, capitals, small
    letters and digits follow each other in much shorter runs."""
    parts = _PART.findall(token)
    return len(parts) > 1 and sum(map(len, parts)) >= 3 * len(parts)


class SecretScanner:
    """``reach``: characters of context on either side; ``novelty``: compressed
    bytes from which a token counts as key material, for each character or for
    each byte that random text in its place would add."""

    def __init__(self, reach: int = 64, novelty: float = 0.85):
        self.reach, self.novelty = reach, novelty
        known = zstandard.ZstdCompressionDict(" ".join(IDENTIFIERS).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._squeeze = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=False,
                                                 write_content_size=False).compress

    def added_bytes(self, text: str, start: int, end: int) -> float:
        """Bytes per character by which the token lengthens its compressed surroundings."""
        around = (text[max(0, start - self.reach):start] + text[end:end + self.reach]).encode()
        return (len(self._squeeze(around + text[start:end].encode())) - len(self._squeeze(around))) / (end - start)

    def _random_bytes(self, text: str, start: int, end: int) -> float:
        """Bytes per character that random text of the token's kinds of
        characters would add in its place, on average.  For long tokens this
        no longer depends on the length."""
        kinds, size = set(text[start:end]), min(end - start, 1000)
        letters = next((h for h in _HEXADECIMAL if kinds <= set(h) and not kinds <= set(string.digits)), None)
        letters = letters or "".join(kind for kind in _LETTERS[:3] if kinds & set(kind)) or _LETTERS[3]
        dice, around = random.Random(size), (text[max(0, start - self.reach):start], text[end:end + self.reach])
        tries = ["".join(dice.choices(letters, k=size)).join(around) for _ in range(4)]
        return sum(self.added_bytes(t, len(around[0]), len(around[0]) + size) for t in tries) / len(tries)

    def _is_key(self, text: str, start: int, end: int) -> bool:
        if _is_name(text[start:end]):
            return False
        added = self.added_bytes(text, start, end)
        return added >= self.novelty or added >= self.novelty * self._random_bytes(text, start, end)

    def _keys(self, text: str) -> list[tuple[int, int]]:
        """Long random tokens within reach of a sensitive word, and those next
        to another one of them with no word between."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        words = [m.span() for m in _CONTEXT.finditer(text)]
        starts, ends = [w[0] for w in words], [w[1] for w in words]
        found: dict[int, bool] = {}
        for k, (start, end) in enumerate(tokens):
            before, after = bisect_right(ends, start), bisect_left(starts, end)
            if (before and start - ends[before - 1] <= self.reach) or (after < len(words) and starts[after] - end <= self.reach):
                found[k] = self._is_key(text, start, end)
        for step in (1, -1):
            for k in sorted((k for k in found if found[k]), reverse=step < 0):
                while 0 <= k + step < len(tokens) and k + step not in found:
                    left, right = sorted((tokens[k], tokens[k + step]))
                    if right[0] - left[1] > self.reach or not _WORDLESS.fullmatch(text, left[1], right[0]):
                        break
                    k += step
                    found[k] = self._is_key(text, *tokens[k])
                    if not found[k]:
                        break
        return [tokens[k] for k in sorted(found) if found[k]]

    def scan(self, text: str) -> list[dict]:
        """All spans by start, then kind.  Spans of one kind never overlap."""
        lower, spans = text.lower(), [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        if any(word in lower for word in ("passw", "secret", "token", "api")):
            spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
        if "AKIA" in text:
            spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
        measured = {(start, kind): self.added_bytes(text, start, end) for start, kind, end in spans}
        if any(word in lower for word in SENSITIVE):
            taken = [(start, end) for start, _, end in spans]
            for start, end in self._keys(text):
                if not any(a < end and start < b for a, b in taken):
                    spans.append((start, 3, end))
                    measured[start, 3] = self.added_bytes(text, start, end)
        return [{"kind": KINDS[kind], "start": start, "stop": end, "novelty": measured[start, kind]}
                for start, kind, end in sorted(spans)]


def find_secrets(text: Column) -> Column:
    """The secrets of every text: kind, first character, end (exclusive, both
    in code points) and compressed bytes per character.  A null or empty text
    has none; equal texts have equal results."""

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner()
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("novelty", pa.float32())])
        return pa.array([scanner.scan(t.as_py() or "") for t in texts], pa.list_(kind))

    return scan(text)
