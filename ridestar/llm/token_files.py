"""Token ids of a corpus in grammar-compressed files with random access.

Documents are encoded with a given tokenizer, an end id follows each document,
and ids are stored in ascending document order.  The files are Parquet, so any
store that Spark writes to will do and a lost task never leaves half a file.
One row is a shard of some million ids:

``shard, block``   position of the row in the order of all ids
``doc_ids``        documents of the shard in order
``lengths``        ids of each document, end id included
``first_rule``     symbols from this number on are rules of the grammar
``rules``          the two symbols of each rule, little-endian uint32
``expansions``     how many ids each rule stands for, little-endian uint32
``symbols``        the compressed ids, little-endian uint16 or uint32
``width``          bytes of one symbol

The grammar is Re-Pair: frequent neighbouring symbols become a rule, and the
shortened sequence is searched again.  Each turn replaces many frequent pairs at
once instead of one, which vectorises and costs little compression.  Expansion
lengths tell where a symbol's ids lie, so ``decode`` opens only the symbols that
cover the wanted range.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ridestar.llm.scratch import Scratch, step_settings
from ridestar.llm.shingles import chunks, text_bytes

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SHARD_IDS = 1_000_000
PART_BYTES = 2_000_000
TURNS = 4
RULES_PER_TURN = 4000
LEAST_PAIRS = 24
CACHED_WORDS = 250_000
_SLOT_BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)

FILE_SCHEMA = ("shard int, block int, doc_ids array<bigint>, lengths array<bigint>, first_rule int, "
               "rules binary, expansions binary, symbols binary, width int")


# -- grammar -------------------------------------------------------------------------------------
def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, expansions) of a sequence of ids below ``first_rule``."""
    seq = ids.astype(np.uint64)
    rules: list[np.ndarray] = []
    expansions = np.zeros(0, np.uint32)
    n_rules = 0
    for _ in range(TURNS):
        if len(seq) < 2:
            break
        pairs = (seq[:-1] << np.uint64(32)) | seq[1:]
        found, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts >= LEAST_PAIRS)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")][:RULES_PER_TURN]
        # Pairs of like frequency come in random order: in frequent phrases more of them are then taken in one turn.
        mixed = found[often] * _MIX
        often = often[np.lexsort((mixed, -np.log2(counts[often]).astype(int)))]
        # A slot holds one pair; a pair that meets another one there waits for the next turn.
        slots = ((found[often] * _MIX) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        _, first = np.unique(slots, return_index=True)
        first.sort()
        chosen, slots = found[often][first], slots[first]
        rank_of = np.full(1 << _SLOT_BITS, len(chosen), np.int32)
        rank_of[slots] = np.arange(len(chosen), dtype=np.int32)
        rank = rank_of[(pairs * _MIX) >> np.uint64(64 - _SLOT_BITS)]
        rank[np.append(chosen, np.uint64(0))[rank] != pairs] = len(chosen)
        # Of overlapping pairs the more frequent one wins; in a run of one symbol every other pair is taken.
        take = rank < len(chosen)
        same = np.flatnonzero((rank[1:] == rank[:-1]) & take[1:]) + 1
        take[1:] &= rank[1:] < rank[:-1]
        take[:-1] &= rank[:-1] <= rank[1:]
        if len(same):
            run = np.cumsum(np.append(True, np.diff(same) > 1)) - 1
            offset = same - same[np.searchsorted(run, run)] + 1
            even = same[offset & 1 == 0]
            take[even] = (rank[even] <= np.append(rank, len(chosen))[even + 1])
        at = np.flatnonzero(take)
        seq[at] = rank[at].astype(np.uint64) + np.uint64(first_rule + n_rules)
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        both = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules.append(both)
        expansions = np.append(expansions, _lengths(both, first_rule, expansions).sum(axis=1).astype(np.uint32))
        n_rules += len(chosen)
    return seq.astype(np.uint32), np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), expansions


def _lengths(symbols: np.ndarray, first_rule: int, expansions: np.ndarray) -> np.ndarray:
    """Ids that each symbol stands for."""
    rule = symbols >= first_rule
    out = np.ones(symbols.shape, np.int64)
    out[rule] = expansions[symbols[rule] - first_rule]
    return out


def decode(symbols: np.ndarray, rules: np.ndarray, expansions: np.ndarray, first_rule: int,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a compressed sequence; opens only the symbols that cover them."""
    # Where each symbol's ids lie in a pool that holds every plain id once, then what each rule stands for.
    n_of = np.append(np.ones(first_rule, np.int64), expansions)
    begin_of = np.cumsum(n_of) - n_of
    n = n_of[symbols]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    lo, hi = np.searchsorted(ends, [start, stop - 1], side="right")
    skipped = int(ends[lo - 1]) if lo else 0
    pool = np.append(np.arange(first_rule, dtype=np.uint32), _expanded(rules, first_rule))
    n, ends = n[lo:hi + 1], ends[lo:hi + 1] - skipped
    ids = pool[np.arange(int(ends[-1])) + np.repeat(begin_of[symbols[lo:hi + 1]] - (ends - n), n)]
    return ids[start - skipped:stop - skipped]


def _expanded(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids of all rules, one rule after another."""
    seq = np.arange(first_rule, first_rule + len(rules), dtype=np.uint32)
    while (rule := seq >= first_rule).any():
        at = np.arange(len(seq)) + np.cumsum(rule) - rule
        out = np.empty(len(seq) + int(rule.sum()), np.uint32)
        out[at[~rule]] = seq[~rule]
        pair = rules[seq[rule] - first_rule]
        out[at[rule]], out[at[rule] + 1] = pair[:, 0], pair[:, 1]
        seq = out
    return seq


# -- encoding ------------------------------------------------------------------------------------
def _byte_kinds() -> np.ndarray:
    """For every byte: 0 white space, 1 ASCII letter, 2 other ASCII, 3 apostrophe, 4 part of a longer character."""
    kinds = np.full(256, 4, np.uint8)
    kinds[:128] = 2
    kinds[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    kinds[65:91] = kinds[97:123] = 1
    kinds[ord("'")] = 3
    return kinds


_KINDS = _byte_kinds()


def split_words(texts: pa.Array, special: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """(words and marks of all texts, edges of each text among them) of an array without nulls.

    A to Z become lower case, except before characters that may combine with the
    letter.  An apostrophe stays with the letters after it.  Where one of the ``special``
    tokens occurs, only white space separates words and case is kept.
    """
    data, edges = text_bytes(texts)
    raw = data.tobytes().lower()
    kinds = _KINDS[data]
    solid = kinds != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    if not any(s in raw for s in special):
        after = np.append(data[1:], 0)[:len(data)]
        data = np.where((after < 0x80) | (after == 0xC3), np.frombuffer(raw, np.uint8), data)
        # U+00C0 to U+00FF are letters too, but for the signs of multiplication and division.
        letter = kinds == 1
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        mark = (kinds == 2) | (kinds == 3)
        begins[1:] |= (letter[:-1] & mark[1:]) | ((kinds[:-1] == 2) & (kinds[1:] == 1))
    first = edges[:-1][edges[:-1] < len(data)]
    begins[first] = solid[first]
    at = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(solid)[at] - 1, np.count_nonzero(solid)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[solid]))
    return words, np.searchsorted(at, edges)


class WordEncoder:
    """Encodes batches of texts by encoding each distinct word once.

    The vocabulary drops white space, ignores case and never joins letters with
    punctuation, so a text's ids are those of its words and marks in order.  Words
    seen before are kept, up to ``CACHED_WORDS`` of them.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.size = self.tokenizer.get_vocab_size()
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = pa.array([], pa.string())
        self.lengths, self.pool = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all their ids)."""
        lengths, pool = [np.zeros(0, np.int32)], [np.zeros(0, np.uint32)]
        for at in range(0, len(words), 5000):
            made = [e.ids for e in self.tokenizer.encode_batch_fast(words[at:at + 5000], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, made), np.int32, len(made)))
            pool.append(np.fromiter(chain.from_iterable(made), np.uint32))
        return np.concatenate(lengths), np.concatenate(pool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text)."""
        words, edges = split_words(pc.fill_null(texts, ""), self.special)
        coded = words.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(place.is_null())
        known = len(self.words)
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = known + np.arange(len(new))
        more_lengths, more_ids = self._encode_words(new.to_pylist())
        lengths, pool = np.append(self.lengths, more_lengths), np.append(self.pool, more_ids)
        if known + len(new) <= CACHED_WORDS:
            self.words, self.lengths, self.pool = pa.concat_arrays([self.words, new]), lengths, pool
        begins = np.cumsum(lengths, dtype=np.int64) - lengths
        index = place[coded.indices.to_numpy(zero_copy_only=False)]
        n = lengths[index].astype(np.int64)
        upto = np.append(0, np.cumsum(n))
        ids = pool[np.arange(upto[-1]) + np.repeat(begins[index] - upto[:-1], n)]
        return ids, np.diff(upto[edges])


_encoders: dict[int, WordEncoder] = {}


def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def _shard_row(block: int, docs: list[np.ndarray], lengths: list[np.ndarray], ids: list[np.ndarray],
               first_rule: int) -> pa.RecordBatch:
    symbols, rules, expansions = compress(np.concatenate(ids), first_rule)
    width = 2 if first_rule + len(rules) <= 1 << 16 else 4
    row = {
        "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "block": pa.array([block], pa.int32()),
        "doc_ids": pa.array([[x for d in docs for x in d.to_pylist()]], pa.list_(pa.int64())),
        "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
        "first_rule": pa.array([first_rule], pa.int32()), "rules": pa.array([rules.astype("<u4").tobytes()], pa.binary()),
        "expansions": pa.array([expansions.astype("<u4").tobytes()], pa.binary()),
        "symbols": pa.array([symbols.astype(f"<u{width}").tobytes()], pa.binary()), "width": pa.array([width], pa.int32()),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids under ``path``.

    A null or empty text gives the end id alone.  Documents that share an id
    follow one another in the order of their texts; a null id comes first.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        first_rule = max(encoder.size, end_id + 1)
        held, names, lengths, ids, block = 0, [], [], [], 0
        for batch in batches:
            done = 0
            for part in chunks(batch.column(1), PART_BYTES):
                flat, n = encoder.encode(part)
                with_end = np.insert(flat, np.cumsum(n), end_id)
                names.append(batch.column(0).slice(done, len(part)))
                done += len(part)
                lengths.append(n + 1)
                ids.append(with_end)
                held += len(with_end)
                if held >= SHARD_IDS:
                    yield _shard_row(block, names, lengths, ids, first_rule)
                    held, names, lengths, ids, block = 0, [], [], [], block + 1
        if names:
            yield _shard_row(block, names, lengths, ids, first_rule)

    with step_settings(docs.sparkSession):
        (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
         .sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA)
         .write.mode("errorifexists").parquet(path))


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    return (np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.uint32),
            np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["expansions"], "<u4"), row["first_rule"])


def _blocks(files: DataFrame) -> DataFrame:
    """(shard, block, first): ids before each row of the files, from totals of shards and then of their rows."""
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    blocks = files.select("shard", "block", size.alias("n"))
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    within = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    return (blocks.withColumn("within", within).join(shards.select("shard", before.alias("before")), "shard")
            .select("shard", "block", (F.col("before") + F.col("within")).alias("first")))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every document in the files under ``path``."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = decode(*_opened(row))
                n = np.array(row["lengths"], np.int64)
                ends = np.cumsum(n)
                parts = np.split(ids, ends[:-1])
                out = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["first"] + ends - n),
                       "n_tokens": pa.array(n), "ids_crc32": pa.array([zlib.crc32(p.astype("<u4")) for p in parts], pa.int64())}
                if with_ids:
                    out["ids"] = pa.array([p.astype(np.int64) for p in parts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(out)

    return files.join(_blocks(files), ["shard", "block"]).mapInArrow(open_rows, schema)


def token_report(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and describe each document from them."""
    scratch = Scratch(docs.sparkSession, "token_files")
    path = f"{scratch.root}/ids"
    write_token_files(docs, path, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(docs.sparkSession, path)


def run_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Token files over every document of the corpus under ``root``."""
    return token_report(spark.read.parquet(f"{root}/documents.parquet"))
