"""Find secrets in texts: one keyword pass, then patterns anchored at its hits.

An Aho-Corasick automaton finds every place where a secret can begin. Patterns
run only there, so most text is read once by the automaton alone. Hexadecimal
runs have no keyword; they are found as a keyword of 16 equal letters in a copy
of the text that has one letter for all hexadecimal digits. Access tokens that
carry a checksum count only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Tokens of 30 random base-62 digits and their CRC-32 in 6 more, after a prefix that names the service.
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
            "api_key": "assign", "akia": "access", "gho_": "checked", "ghp_": "checked", "ghs_": "checked",
            "ghu_": "checked", "ghr_": "checked", "npm_": "checked"}
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_HEX = bytes(ord("h") if chr(i) in "0123456789abcdef" else ord(".") for i in range(256))

_automaton: list = []


def _keywords():
    if not _automaton:
        found = ahocorasick.Automaton()
        for word, kind in KEYWORDS.items():
            found.add_word(word, (len(word), kind))
        found.make_automaton()
        _automaton.append(found)
    return _automaton[0]


def _checksum_holds(match: re.Match) -> bool:
    value, digits = zlib.crc32(match[1].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits == match[2]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, kind, end) of secrets, in code points, sorted by start and then kind.

    Spans of one kind do not overlap and are found from left to right: a value
    that is too short is passed over as a whole.
    """
    plain = text.encode("latin-1", "replace")  # one byte for each code point
    spans, behind = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _keywords().iter(plain.translate(_LOWER).decode("latin-1")):
        start = last + 1 - length
        if start < behind[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        behind[kind] = match.end()
        if {"assign": lambda: len(match[2]) >= MIN_ASSIGNED, "access": lambda: len(match[0]) >= MIN_ACCESS,
                "checked": lambda: _checksum_holds(match)}[kind]():
            spans.append((start, KINDS.index(kind), match.end()))
    digits, at = plain.translate(_HEX), 0
    while (at := digits.find(b"h" * MIN_HEX, at)) >= 0:
        end = HEX.match(text, at).end()
        spans.append((at, KINDS.index("hex"), end))
        at = end
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(spans)]


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of each document as an array of (start, end, kind).

    ``docs`` has doc_id and text; other columns are ignored. Null and empty
    texts have an empty array; repeated rows are reported each.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, secrets array<struct<start: bigint, end: bigint, kind: string>>")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents, columns and rows kept, with each secret in ``text`` replaced by ``mark``.

    Overlapping spans become one mark; null texts stay null.
    """
    def blank(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for text in column.to_pylist():
                parts, at = [], 0
                for start, end, _ in find_secrets(text) if text else ():
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                out.append("".join(parts) + text[at:] if parts else text)
            yield pa.array(out, pa.string())

    return docs.withColumn("text", F.arrow_udf(blank, "string")(F.col("text").cast("string")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of secrets in each document, their spans, and a digest of those that need no checksum."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"] != "checked")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
