"""Finding benchmark items in a corpus, also where some of their letters were changed.

An item is in a text where some part of the text is at most ``MOST_EDITS`` of the
item's length in edits away.  None is missed: an item that may have k edits is cut
into k // 2 + 1 blocks, and k edits cannot put two into every one of them.  So each
occurrence has a block with one edit at most, and texts are searched for those.

One edit leaves all but one character of a block alone.  A key is taken from every
sample of a block that leaves one character out, and from the same samples at every
character of every text.  Where keys agree, the blocks around are compared too: up
to ``TILE`` neighbours make a tile, and at least one tile has less than two edits a
block.  The exact edit distance of the whole item decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.shingles import chunks

MOST_EDITS = 0.2
TILE = 4
ITEM_BYTES = 4 << 20
_AT_ONCE = 1 << 16
_HITS = 1 << 12
_BUCKETS = 64
_SPARSE = 32
_BASE = 0x9E3779B1
_POWERS = [np.uint32(pow(_BASE, i + 1, 1 << 32)) for i in range(16)]


def plain_characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(characters of all texts, the blank before each text and the one behind the last).

    A to Z are small, and each run of white space is one blank; neighbours share theirs.
    """
    every = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32).copy()
    every[(every >= 65) & (every <= 90)] += 32
    blank = (every == 32) | ((every >= 9) & (every <= 13))
    every[blank] = 32
    stays = ~blank
    stays[0] = True
    stays[1:] |= ~blank[:-1]
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return every[stays], np.cumsum(stays)[edges] - 1


def _string(characters: np.ndarray) -> str:
    return characters.astype(np.uint32).tobytes().decode("utf-32-le")


def samples(text: np.ndarray, size: int, n: int) -> Iterator[tuple[object, np.ndarray]]:
    """(kind, key at each of the first n characters) of what one edit may have left of a block of ``size``.

    ``text`` has ``size`` more characters than n.
    """
    terms = [text[i:i + n] * _POWERS[i] for i in range(size)]
    shorter = sum(terms[1:-1], terms[0])
    whole = shorter + terms[-1] if size > 1 else shorter
    for i in range(size):
        yield i, whole - terms[i]
    if size > 2:
        yield "lost", shorter
    for i in range(size - 1, 0, -1):
        whole = whole + (text[i + 1:i + 1 + n] * _POWERS[i] - terms[i])
        yield "whole", whole


def block_keys(block: np.ndarray) -> Iterator[tuple[object, np.uint32]]:
    """(kind, key) of one block, to be met by ``samples`` of a text that has it with one edit at most."""
    size = len(block)
    terms = block * np.array(_POWERS[:size])
    whole = terms.sum(dtype=np.uint32)
    yield from enumerate(whole - terms)
    yield "whole", whole
    for i in range(1, size - 1):
        yield "lost", (np.delete(block, i) * np.array(_POWERS[:size - 1])).sum(dtype=np.uint32)


def edits_within(item: str, text: str) -> tuple[int, int]:
    """(fewest edits that turn ``item`` into some part of ``text``, where that part ends).

    Myers' bit-parallel method: one number holds a whole column of the edit table.
    """
    if (at := text.find(item)) >= 0:
        return 0, at + len(item)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for i, c in enumerate(text):
        same = where.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (full & ~(across | up)), up & across
        edits += bool(more & top) - bool(fewer & top)
        more, fewer = more << 1 & full, fewer << 1 & full
        up, down = fewer | (full & ~(vertical | more)), more & vertical
        if edits < best:
            best, end = edits, i + 1
    return best, end


class ItemIndex:
    """Keys of all blocks of all items, and the tiles that their blocks belong to."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[tuple[int, str, int, int]] = []
        blocks, tiles = [], []
        keys: dict[int, dict[object, list[tuple[np.uint32, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            letters = plain_characters([text])[0]
            inner = letters[1:-1] if len(letters) > 1 else letters[:0]
            most = int(MOST_EDITS * len(inner) + 1e-9)
            if not len(inner):
                continue
            # Where no edit is allowed, the blanks around belong to the item: it has to stand as whole words.
            letters = inner if most else letters
            count = most // 2 + 1
            size = len(letters) // count
            edges = [len(letters) * i // count for i in range(count + 1)]
            for b in range(count):
                if b % TILE == 0:
                    last = min(b + TILE, count)
                    tiles.append((letters[edges[b]:edges[last]], min(2 * (last - b) - 1, most)))
                for kind, key in block_keys(letters[edges[b]:edges[b] + size]):
                    if most or kind == 0:
                        keys[size][kind].append((key, len(blocks)))
                blocks.append((len(self.items), edges[b], len(tiles) - 1, edges[b] - edges[b // TILE * TILE]))
            self.items.append((item_id, _string(letters), most, len(inner)))
        self.blocks = np.array(blocks, np.int64).reshape(-1, 4)
        self.length, self.most = (np.array(x, np.int64) for x in ([len(t) for t, _ in tiles], [k for _, k in tiles]))
        # Bit 63 is the last character of a tile; the bits below its first one are always met.
        self.same = np.zeros((len(tiles), _BUCKETS), np.uint64)
        for t, (letters, _) in enumerate(tiles):
            first = 64 - len(letters)
            self.same[t] = (1 << first) - 1
            np.bitwise_or.at(self.same[t], (letters % _BUCKETS).astype(np.int64), np.uint64(1) << np.arange(first, 64, dtype=np.uint64))
        self.tables = {size: self._table(kinds) for size, kinds in keys.items()}

    @staticmethod
    def _table(kinds: dict[object, list[tuple[np.uint32, int]]]) -> tuple[dict[object, tuple[np.ndarray, np.uint32, np.uint32]], np.ndarray, np.ndarray]:
        """(by kind: which first bits of a key occur, their shift, what is added to its keys; all keys in order; their blocks)."""
        near, every, blocks = {}, [], []
        for n, (kind, some) in enumerate(kinds.items()):
            key, salt = np.array([k for k, _ in some], np.uint32), np.uint32(n * _BASE % (1 << 32))
            bits = min(30, max(10, (_SPARSE * len(key)).bit_length()))
            seen = np.zeros(1 << bits, bool)
            seen[key >> np.uint32(32 - bits)] = True
            near[kind] = seen, np.uint32(32 - bits), salt
            every.append(key + salt)
            blocks.append(np.array([b for _, b in some], np.int64))
        key = np.concatenate(every)
        order = np.argsort(key, kind="stable")
        return near, key[order], np.concatenate(blocks)[order]

    def meetings(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place in ``text``, block) wherever keys agree, each once."""
        padded = np.append(text, np.zeros(80, text.dtype))
        for size, (near, key, block) in self.tables.items():
            for begin in range(0, len(text), _AT_ONCE):
                n = min(_AT_ONCE, len(text) - begin)
                places, wanted = [], []
                for kind, keys in samples(padded[begin:begin + n + size + 1], size, n):
                    if kind in near:
                        seen, shift, salt = near[kind]
                        places.append(np.flatnonzero(seen[keys >> shift]))
                        wanted.append(keys[places[-1]] + salt)
                at, keys = np.concatenate(places), np.concatenate(wanted)
                first = np.searchsorted(key, keys)
                hit = np.flatnonzero(key.take(first, mode="clip") == keys)
                at, first = at[hit], first[hit]
                many = np.searchsorted(key, keys[hit], side="right") - first
                which = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
                at, met = np.divmod(np.unique(np.repeat(at, many) * len(self.blocks) + block[which]), len(self.blocks))
                yield at + begin, met

    def alike(self, buckets: np.ndarray, at: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Whether the tile of each block has few enough edits there; ``buckets`` has 80 more characters at both ends.

        Characters of one bucket pass for equal, which can only lower the number of edits.
        """
        tile = self.blocks[block, 2]
        length, most = self.length[tile], self.most[tile]
        place = at - self.blocks[block, 3] - most - 1 + 80
        row = tile * _BUCKETS
        same_of = self.same.reshape(-1)
        up = ~np.uint64(0) << (64 - length).astype(np.uint64)
        down, edits = np.zeros(len(at), np.uint64), length.copy()
        best = edits.copy()
        one = np.uint64(1)
        for step in range(int((length + 2 * most + 2).max(initial=0))):
            same = same_of.take(row + buckets.take(place + step, mode="clip"))
            vertical = same | down
            across = (((same & up) + up) ^ up) | same
            more, fewer = down | ~(across | up), up & across
            edits += (fewer.view(np.int64) >> 63) - (more.view(np.int64) >> 63)
            more, fewer = more << one, fewer << one
            up, down = fewer | ~(vertical | more), more & vertical
            np.minimum(best, edits, out=best)
        return best <= most

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(number of the text, item_id, edits, length of the item, first word) of the best place of each item in each text."""
        letters, edges = plain_characters(texts)
        buckets = np.pad((letters % _BUCKETS).astype(np.int64), 80)
        guesses: dict[tuple[int, int], list[int]] = defaultdict(list)
        met = [*self.meetings(letters)]
        at, block = (np.concatenate(x) for x in zip(*met, strict=True)) if met else (np.zeros(0, np.int64),) * 2
        for i in range(0, len(at), _HITS):
            a, b = at[i:i + _HITS], block[i:i + _HITS]
            fit = self.alike(buckets, a, b)
            a, b = a[fit], b[fit]
            text = np.searchsorted(edges, a, side="right") - 1
            for t, n, start in zip(text.tolist(), self.blocks[b, 0].tolist(), (a - self.blocks[b, 1]).tolist(), strict=True):
                guesses[t, n].append(start)
        for (t, n), starts in guesses.items():
            if t < len(texts) and (best := self._best(letters[edges[t]:edges[t + 1] + 1], n, sorted({s - int(edges[t]) for s in starts}))):
                yield t, self.items[n][0], best[0], self.items[n][3], best[1]

    def _best(self, letters: np.ndarray, n: int, starts: list[int]) -> tuple[int, int] | None:
        """(edits, first word) of the best place of an item near one of ``starts``, if it is good enough."""
        _, item, most, _ = self.items[n]
        best = None
        while starts and (best is None or best[0]):
            # Places that overlap are looked at together.
            last = next((i for i in range(1, len(starts)) if starts[i] > starts[i - 1] + len(item)), len(starts))
            begin = max(0, starts[0] - most - 1)
            part = _string(letters[begin:max(0, starts[last - 1] + len(item) + most + 1)])
            starts = starts[last:]
            edits, end = edits_within(item, part)
            if edits <= most and (best is None or edits < best[0]):
                _, back = edits_within(item[::-1], part[:end][::-1])
                best = edits, begin + end - back
        if best is None:
            return None
        blanks = letters[:best[1] + 1] == 32
        return best[0], max(0, int(np.count_nonzero(blanks)) - 1)


def _search(index: ItemIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, done = [], 0
        for part in chunks(batch.column(1)):
            found += [(done + t, *x) for t, *x in index.search(part.to_pylist())]
            done += len(part)
        row, item, edits, length, word = (np.array(x, np.int64) for x in (zip(*found, strict=True) if found else [[]] * 5))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).take(pa.array(row)), "item_id": pa.array(item), "edits": pa.array(edits),
                                          "item_length": pa.array(length), "first_word": pa.array(word)})


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, item_length, first_word) for every item found in a document.

    An item (item_id, text) is found where some part of the text is at most
    ``MOST_EDITS`` of the item's length in edits away; its best place is
    reported.  Case of A to Z and the kind and length of white space do not
    count.  Items too short for a single edit must occur as whole words.  Null and empty texts have and hold
    nothing, items without an id are skipped, and repeated rows are searched as
    they are.  Items go to all tasks in portions of bounded size, with one pass
    over the documents for each portion.
    """
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + total // ITEM_BYTES
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id bigint, item_id bigint, edits bigint, item_length bigint, first_word bigint"
    found = None
    for portion in range(portions):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in sorted(rows)]))
        part = docs.mapInArrow(lambda batches, index=index: _search(index.value, batches), schema)
        found = part if found is None else found.union(part)
    return found


def run_find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in every document of the corpus under ``root``."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
