"""Secret scan with multipart credential linking.

Some strings are secrets by themselves: assigned passwords, access key ids, long hex runs.
Others are weak candidates that mean little alone: a random-looking string, a login name, an
endpoint. Within one document the weak ones are joined by their intervals: a candidate is
reported only if a complementary part lies in its scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates: a login name, an endpoint and a long string of mixed characters.
LOGIN = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,64}""", re.I | re.A)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,9}://[^\s"'<>]{4,}""", re.A)
MIXED = re.compile(r"[A-Za-z0-9+/_]{20,}={0,2}")
#: Parts of paths and names: words with capitals only in front, then a number.
PLAIN, SIGNS = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]+)*[A-Za-z]?[0-9]*"), re.compile(r"[+/_=]")

KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
BASE = KINDS[:3]
#: What a part needs beside it: a secret needs an identifier or endpoint, and those need a secret.
COMPLEMENTS = {"key": ("access", "login", "endpoint"), "login": ("key", "assign", "hex"), "endpoint": ("key",)}
SCOPE = 200  # code points between two parts of one credential

SPAN = "array<struct<kind:string,start:int,end:int>>"


def _looks_random(word: str) -> bool:
    """Whether a string has letters of both cases and digits, and is more than a path of plain words."""
    return (any("0" <= c <= "9" for c in word) and any("a" <= c <= "z" for c in word) and any("A" <= c <= "Z" for c in word)
            and len(set(word)) >= 12 and not all(PLAIN.fullmatch(part) for part in SIGNS.split(word)))


def find_spans(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret by start, then kind; in code points, end exclusive."""
    found = {kind: [] for kind in KINDS}
    assigned = ":" in text or "=" in text
    if assigned:
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found["login"] = [m.span() for m in LOGIN.finditer(text)]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS.finditer(text)]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    if "://" in text:
        found["endpoint"] = [m.span() for m in ENDPOINT.finditer(text)]
    if found["access"] or found["login"] or found["endpoint"]:
        found["key"] = [m.span() for m in MIXED.finditer(text) if _looks_random(m[0]) and not m[0].startswith("AKIA")]
    spans = [(kind, *span) for kind in BASE for span in found[kind]]
    for kind, others in COMPLEMENTS.items():
        starts, ends = ({o: [span[side] for span in found[o]] for o in others} for side in (0, 1))
        for start, end in found[kind]:
            # A complement lies beside the candidate. Spans of one kind do not overlap, so both lists rise.
            for other in others:
                i = bisect_right(ends[other], start) - 1
                j = bisect_left(starts[other], end)
                if (i >= 0 and start - ends[other][i] <= scope) or (j < len(starts[other]) and starts[other][j] - end <= scope):
                    spans.append((kind, start, end))
                    break
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row ``key, spans`` for every row of ``docs``; ``spans`` is empty for clean, empty and
    null texts. Repeated rows and null keys stay, other columns are ignored."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t, scope)] if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["key", "spans"])

    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return keyed.mapInArrow(scan, f"key {keyed.schema['key'].dataType.simpleString()}, spans {SPAN}").withColumnRenamed("key", key)


def redact_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets, like ``[hex]``.

    Login names and endpoints stay, since they are harmless without the secret. Overlapping
    spans become one. All columns and rows stay, null texts remain null."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = [_redacted(t, scope) if t else t for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def _redacted(text: str, scope: int) -> str:
    out, done = [], 0
    for kind, start, end in find_spans(text, scope):
        if kind in ("login", "endpoint"):
            continue
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, where they are, and a digest of the
    spans that need no linking, so that two scans can be compared."""
    docs = read_table(spark, sf_dir, "documents")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return secret_spans(docs).select("doc_id", *[count(k) for k in BASE], F.sha2(_joined(base), 256).alias("base_sha256"),
                                     _joined(F.col("spans")).alias("spans"))
