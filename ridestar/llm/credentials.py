"""Finding credentials in texts, including those whose parts only mean something together.

Strong secrets stand alone: a named value such as ``password = ...``, an access
key id, a long hexadecimal string.  A short password or an unnamed random
string is weak evidence: most of them are harmless.  Such a candidate is
reported only where the other parts of a credential, an account identifier and
an endpoint, lie within the same scope of the text (an interval of
``SCOPE`` characters around it), or where an access key id does.

Everything is built from Spark's own string and array functions, and each text
is handled in its own row, so nothing is shuffled and no text is ever copied to
another task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "linked")

_NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = _NAMED + r"[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE, MIN_ACCESS = 12, 18

# A named value of 6 to 11 characters, or 40 characters of base64 without a name.
WEAK_MIN_VALUE = 6
UNNAMED = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
IDENTIFIER = r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""(?:[a-z][a-z0-9+.-]{1,20}://|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9.-]{3,}"""
SCOPE = 200

_SPANS = "array<struct<start:int,end:int,value:int,text:string>>"


def _located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point positions.

    The text between two matches comes from a split on the same pattern, so
    running lengths of gaps and matches give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    step = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("m"), g.alias("gap")))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["m"])
        value = F.length(F.regexp_replace(x["m"], "^" + _NAMED, ""))
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), x["m"].alias("text"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    located = F.aggregate(step, zero, add, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(_SPANS))


def _near(span: Column, parts: Column) -> Column:
    return F.exists(parts, lambda p: (p["start"] < span["end"] + SCOPE) & (p["end"] > span["start"] - SCOPE))


def find_credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``credentials``: array of (start, kind, end), sorted.

    ``kind`` indexes ``KINDS``; positions count code points and ``end`` is
    exclusive.  A null text counts as empty and gives an empty array.  Rows are
    kept as they are, repeated ones included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        "*",
        _located(text, ASSIGN).alias("_named"),
        _located(text, ACCESS).alias("_access"),
        _located(text, HEX).alias("_hex"),
        _located(text, IDENTIFIER).alias("_ids"),
        _located(text, ENDPOINT).alias("_ends"),
        _located(text, UNNAMED).alias("_unnamed"),
    )
    strong_access = F.filter("_access", lambda s: s["end"] - s["start"] >= MIN_ACCESS)

    def as_kind(spans: Column, kind: str) -> Column:
        no = F.lit(KINDS.index(kind))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), no.alias("kind"), s["end"].alias("end")))

    weak = F.concat(F.filter("_named", lambda s: s["value"].between(WEAK_MIN_VALUE, MIN_VALUE - 1)),
                    F.filter("_unnamed", lambda s: s["text"].rlike("[0-9]") & s["text"].rlike("[a-z]")
                             & s["text"].rlike("[A-Z]")))
    linked = F.filter(weak, lambda s: _near(s, strong_access)
                      | (_near(s, F.col("_ids")) & _near(s, F.col("_ends"))))
    every = F.concat(
        as_kind(F.filter("_named", lambda s: s["value"] >= MIN_VALUE), "assign"),
        as_kind(strong_access, "access"),
        as_kind(F.col("_hex"), "hex"),
        as_kind(linked, "linked"),
    )
    return parts.select(*[parts[c] for c in docs.columns], F.array_sort(every).alias("credentials"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of strong secrets, their digest and all spans as text."""
    found = find_credentials(docs.select("doc_id", "text")).select("doc_id", "credentials")
    spans = F.col("credentials")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    strong = F.filter(spans, lambda s: s["kind"] != KINDS.index("linked"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(spans).alias("spans"),
                        count("linked"))


def run_credential_report(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document of the corpus under ``root``."""
    return credential_report(spark.read.parquet(f"{root}/documents.parquet"))
