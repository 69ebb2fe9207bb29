"""Secrets in documents, told apart by how widely the same value is copied.

A value that turns up with many owners is a published example, and so is one that a
few owners have in very many repositories. One that stays with one owner looks live,
however many repositories of theirs hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from seatline.llm.common import staged

#: From this many owners, or from this many repositories of at least two owners, a value counts as a published example.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 20
MASK = "[secret]"

BASE_KINDS = ["assign", "access", "hex"]
#: Kind, a text that every match contains (lower case), pattern, the group that holds the value, its least length.
PATTERNS = [
    ("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
     r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", ("akia",), r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", ("",), r"[0-9a-f]{16,}", 0, 16),
    ("github", ("ghp_", "gho_", "ghs_", "ghu_", "ghr_"), r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 40),
    ("slack", ("xox",), r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    ("jwt", ("eyj",), r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    ("private_key", ("-----begin",), r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,30}PRIVATE KEY-----", 0, 60),
]
KINDS = [p[0] for p in PATTERNS]
_COMPILED = [(k, hints, re.compile(p, re.A | re.I * (k == "assign")), g, n) for k, hints, p, g, n in PATTERNS]


def find_spans(text: str | None) -> Iterator[tuple[int, str, int, str]]:
    """(start, kind, end, value) of every secret in a text, kind by kind, leftmost and without overlap within a kind."""
    text = text or ""
    lower = text.lower()
    for kind, hints, pattern, group, least in _COMPILED:
        if any(h in lower for h in hints):
            for m in pattern.finditer(text):
                if len(m[group]) >= least:
                    yield m.start(), kind, m.end(), m[group]


FOUND = ArrayType(StructType([
    StructField("start", IntegerType()), StructField("rank", IntegerType()), StructField("kind", StringType()),
    StructField("end", IntegerType()), StructField("hash", LongType()),
]))


@F.arrow_udf(FOUND)
def secrets_in(texts: pa.Array) -> pa.Array:
    """Spans of each text in order of start, then kind, with a hash of the value; never null."""
    rows = []
    for t in texts:
        spans = sorted((start, KINDS.index(kind), kind, end, value) for start, kind, end, value in find_spans(t.as_py()))
        rows.append([
            {"start": s, "rank": r, "kind": k, "end": e,
             "hash": int.from_bytes(sha256(v.encode("utf-8", "surrogatepass")).digest()[:8], "little", signed=True)}
            for s, r, k, e, v in spans
        ])
    item = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("hash", pa.int64())])
    return pa.array(rows, pa.list_(item))


def examples(found: DataFrame, owners: int = EXAMPLE_OWNERS, repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Hashes of values that at least ``owners`` owners have, or at least two in ``repositories`` repositories together.

    ``found`` has owner, repository and found. Equal uses are counted once before
    anything is gathered by value, so a value copied everywhere stays small.
    """
    uses = found.select("owner", "repository", F.explode("found.hash").alias("hash")).distinct()
    return (
        uses.groupBy("hash", "owner").agg(F.count("repository").alias("repositories"))
        .groupBy("hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
        .where((F.col("owners") >= owners) | (F.col("owners") >= 2) & (F.col("repositories") >= repositories)).select("hash")
    )


def live_spans(found: DataFrame) -> DataFrame:
    """(rid, live): per row with secrets, the spans whose value is not a published example."""
    spans = found.select("rid", F.explode("found").alias("span"))
    live = spans.join(examples(found), F.col("span.hash") == F.col("hash"), "left_anti")
    return live.groupBy("rid").agg(F.array_sort(F.collect_list("span")).alias("live"))  # bounded by one text


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Per document: doc_id, counts and digest of the base kinds, all spans, and how many look live.

    One row per input row. Null texts count as empty; a null owner or repository
    counts as no owner or repository. Positions are code points, the end excluded.
    """
    found = staged(
        docs.select(
            "doc_id", owner.alias("owner"), repository.alias("repository"), F.monotonically_increasing_id().alias("rid"),
            secrets_in("text").alias("found"),
        ),
        "secret-spans",
    )
    some = found.where(F.size("found") > 0)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.join(live_spans(some), "rid", "left").select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"), F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"),
        _joined(F.coalesce("live", F.array().cast(FOUND))).alias("live_spans"),
    )


@F.arrow_udf(StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with the given spans, sorted by start, replaced; overlapping spans become one mask."""
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, at = [], 0
        for span in own or []:
            if span["start"] >= at:
                parts += [text[at : span["start"]], MASK]
            at = max(at, span["end"])
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """All documents and columns, with secrets that look live replaced in the texts.

    Only documents with a secret are staged and matched with the corpus-wide
    counts; all others pass straight through.
    """
    scanned = docs.select(
        F.struct("*").alias("row"), owner.alias("owner"), repository.alias("repository"),
        secrets_in.asNondeterministic()(docs["text"]).alias("found"),
    )
    some = staged(
        scanned.where(F.size("found") > 0).withColumn("rid", F.monotonically_increasing_id()), "documents-with-secrets"
    )
    cleaned = some.join(live_spans(some), "rid", "left").select(
        F.col("row").withField("text", masked("row.text", "live")).alias("row")
    )
    return scanned.where(F.size("found") == 0).select("row").unionByName(cleaned).select("row.*").select(docs.columns)
