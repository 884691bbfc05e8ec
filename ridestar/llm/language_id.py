"""Language identification with one Kneser-Ney character model per language.

Each language has an interpolated Kneser-Ney model of order four over lower-case
letters, every run of other characters being one blank.  A text gets the language
whose model needs the fewest nats per character, and is rejected when even that
one needs clearly more than it does for any text of a calibration set.

Spark counts the character sequences of all labelled texts; only those that make
up at least ``LEAST_SHARE`` of their language reach the driver, which bounds the
model whatever the corpus.  The models of all languages share sorted arrays: a
sequence of four characters is one 64-bit number, and one search finds its row of
log probabilities, one column per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
LEAST_SHARE = 1e-6
BLANK = 32
UNKNOWN = "und"
CHUNK_CHARS = 2_000_000
# A text may need this much more than the worst calibration text, plus a margin that shrinks with its length.
SLACK, SHORT_TEXT_MARGIN, CALIBRATION_CHARS = 1.15, 12.0, 200


# -- characters ----------------------------------------------------------------------------------
@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """16-bit code of every letter; anything else is a blank."""
    return np.array([(i & 0xFFFF) if chr(i).isalpha() else BLANK for i in range(0x110000)], np.uint16)


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(packed last four characters at every position of all texts, first position of each text).

    Every text begins with a blank, so each has at least one position.
    """
    low = [(t or "").lower() for t in texts]
    joined = " " + " ".join(low)
    code = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    begins = np.cumsum([0] + [len(t) + 1 for t in low[:-1]])
    keep = code != BLANK
    keep[1:] |= keep[:-1]
    keep[begins] = True
    # A blank that ends a text stays beside the one that begins the next; both are harmless.
    begins = np.cumsum(keep)[begins] - 1
    code = code[keep].astype(np.uint64)
    packed = code.copy()
    for back in range(1, ORDER):
        before = np.full(len(code), BLANK, np.uint64)
        before[back:] = code[:-back]
        # Characters of the text before do not count.
        for at in range(back):
            edge = begins + at
            before[edge[edge < len(code)]] = BLANK
        packed |= before << np.uint64(16 * back)
    return packed, begins


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of texts that hold some million characters together."""
    first, held = 0, 0
    for n, t in enumerate(texts):
        held += len(t or "")
        if held >= CHUNK_CHARS:
            yield slice(first, n + 1)
            first, held = n + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


# -- model ---------------------------------------------------------------------------------------
@dataclass
class Model:
    """Sorted character sequences of each length with log probabilities, and their contexts with back-off weights."""

    languages: list[str]
    keys: list[np.ndarray]
    log_prob: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back: list[np.ndarray]
    limits: dict[str, float]

    def score(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each last character after those before it, one column per language."""
        if order == 0:
            return np.full((len(packed), len(self.languages)), -16 * np.log(2), np.float32)
        at = np.minimum(np.searchsorted(self.keys[order], packed), len(self.keys[order]) - 1)
        out = self.log_prob[order][at]
        missing = np.flatnonzero(self.keys[order][at] != packed)
        if len(missing):
            rest = packed[missing]
            context = rest >> np.uint64(16)
            c = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            seen = (self.contexts[order][c] == context)[:, None]
            shorter = rest & np.uint64((1 << 16 * (order - 1)) - 1)
            out[missing] = self.score(shorter, order - 1) + np.where(seen, self.log_back[order][c], 0)
        return out


def fit_model(counts: pd.DataFrame) -> Model:
    """Interpolated Kneser-Ney models from rows of (lang, packed, n)."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return Model([], [], [], [], [], {})
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    packed = counts["packed"].to_numpy().astype(np.int64).view(np.uint64)
    keys: list[np.ndarray] = [np.zeros(0, np.uint64)] * (ORDER + 1)
    seen: list[np.ndarray] = [np.zeros((0, len(languages)))] * (ORDER + 1)
    keys[ORDER], row = np.unique(packed, return_inverse=True)
    seen[ORDER] = np.zeros((len(keys[ORDER]), len(languages)))
    np.add.at(seen[ORDER], (row, column), counts["n"].to_numpy())
    for order in range(ORDER - 1, 0, -1):
        # Shorter sequences count the different characters that come before them.
        keys[order], row = np.unique(keys[order + 1] & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        seen[order] = np.zeros((len(keys[order]), len(languages)))
        np.add.at(seen[order], row, seen[order + 1] > 0)
    prob = [np.full((1, len(languages)), 2.0 ** -16)]
    contexts, back = [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)))]
    for order in range(1, ORDER + 1):
        context, row = np.unique(keys[order] >> np.uint64(16), return_inverse=True)
        total, followers = np.zeros((2, len(context), len(languages)))
        np.add.at(total, row, seen[order])
        np.add.at(followers, row, seen[order] > 0)
        weight = np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0)
        shorter = np.searchsorted(keys[order - 1], keys[order] & np.uint64((1 << 16 * (order - 1)) - 1)) if order > 1 else 0
        prob.append(np.maximum(seen[order] - DISCOUNT, 0) / np.maximum(total[row], 1) + weight[row] * prob[-1][shorter])
        contexts.append(context)
        back.append(weight)
    return Model(languages, keys, [np.log(p).astype(np.float32) for p in prob], contexts,
                 [np.log(b).astype(np.float32) for b in back], {})


# -- corpus --------------------------------------------------------------------------------------
def count_sequences(labelled: DataFrame) -> DataFrame:
    """(lang, packed, n) over all texts of (lang, text), without sequences too rare to matter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for lang, part in rows.groupby("lang"):
                texts = part["text"].tolist()
                for chunk in _chunks(texts):
                    packed, begins = sequences(texts[chunk])
                    packed[begins] = BLANK
                    found, n = np.unique(packed, return_counts=True)
                    plain = found != BLANK
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * int(plain.sum()), pa.string()),
                        "packed": pa.array(found[plain].view(np.int64)), "n": pa.array(n[plain])})

    counts = (labelled.select("lang", "text").mapInArrow(count, "lang string, packed bigint, n bigint")
              .groupBy("lang", "packed").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "packed", "n")


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``language``: lang, score (0 to 1), nats per character and whether it is accepted.

    A text that is null or has no letter gets ``und``, score 0, and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "language"]
    result = "lang string, score double, nats double, accepted boolean"

    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            rows = batch.tolist()
            parts = [_classify(m, rows[chunk]) for chunk in _chunks(rows)]
            yield pd.concat(parts, ignore_index=True) if parts else _classify(m, [])

    made = F.pandas_udf(classify, result)
    return docs.select(*[docs[c] for c in names], made(F.col(text_col)).alias("language"))


def _classify(model: Model, texts: list[str | None]) -> pd.DataFrame:
    if not texts or not model.languages:
        return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "nats": np.nan, "accepted": False})
    packed, begins = sequences(texts)
    n = np.diff(np.append(begins, len(packed)))
    letters = np.add.reduceat((packed & np.uint64(0xFFFF)) != BLANK, begins, dtype=np.int64)
    scores = model.score(packed)
    scores[begins] = 0
    nats = -np.add.reduceat(scores, begins, axis=0, dtype=np.float64) / np.maximum(n - 1, 1)[:, None]
    best = nats.argmin(axis=1)
    least = nats[np.arange(len(texts)), best]
    score = 1 / np.exp((least[:, None] - nats) * np.minimum(n, 50)[:, None]).sum(axis=1)
    limit = np.array([model.limits.get(lang, np.inf) for lang in model.languages])[best]
    known = letters > 0
    return pd.DataFrame({
        "lang": np.where(known, np.array(model.languages, object)[best], UNKNOWN), "score": np.where(known, score, 0.0),
        "nats": least, "accepted": known & (least <= limit + SHORT_TEXT_MARGIN / np.sqrt(n))})


def train(labelled: DataFrame) -> Model:
    """A calibrated model from (doc_id, lang, text); rows without a language or text are left out.

    One text in ten is kept from the counts and sets the limits for rejection.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    calibration = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(10)) == 0
    counts = count_sequences(labelled.where(~calibration)).toPandas()
    if counts.empty:
        counts = count_sequences(labelled).toPandas()
    model = fit_model(counts)
    if not model.languages:
        return model
    seen = predict(labelled.where(calibration & (F.length("text") >= CALIBRATION_CHARS)).select("text"), model)
    worst = seen.where(F.col("language.lang") != UNKNOWN).groupBy("language.lang").agg(F.max("language.nats").alias("nats"))
    # One row per language of the model.
    model.limits = {r["lang"]: SLACK * r["nats"] for r in worst.collect()}
    return model


def held_out() -> Column:
    """Every third document by checksum of its id is kept from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def language_report(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, accepted) of every document, from a model of those not held out."""
    model = train(docs.where(~held_out()))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted")))


def run_language_report(spark: SparkSession, root: str) -> DataFrame:
    """Languages of every document of the corpus under ``root``."""
    return language_report(spark.read.parquet(f"{root}/documents.parquet"))
