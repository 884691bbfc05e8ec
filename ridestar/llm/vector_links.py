"""Linking embeddings of one label whose cosine is at least a threshold, without missing any.

Unit vectors with a cosine of ``c`` lie ``2 - 2c`` apart in squared distance.
After a rotation that spreads the variance, each vector is cut into ``BLOCKS``
short blocks; by the pigeonhole principle, two linked vectors are within an equal
share of that distance in at least one block.  Each block is joined by range: a
vector sits in one cell of a grid over the block's first coordinates, and meets
those whose reach covers the cell.  Pairs near enough in the block are verified
on the whole vectors in double precision, and count in the first block that
finds them.

Equal vectors are one vector with a weight.  Cells with many vectors are dealt
into tiles of bounded size, and a tile returns link counts and a spanning forest
of its links, so a large group of near-copies never becomes a list of pairs.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.components import connected_components
from ridestar.llm.scratch import Scratch

COSINE = 0.98
BLOCKS = 4
GRID_COORDINATES = 2
TILE_ROWS = 3000
_SLACK = 1e-9


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _rotated(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(unit vectors, their rotated blocks) in double precision."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit, np.array_split(unit @ _rotation(unit.shape[1]), min(BLOCKS, unit.shape[1]), axis=1)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, label, vector) to (vec_id, label, vector, content, homes, reach); unusable vectors have no content.

    ``homes`` has the cell of the vector in each block, ``reach`` all cells
    within range, block by block, as hashes that include block and size.
    """
    reach_by = np.sqrt((2 - 2 * COSINE) / BLOCKS) + _SLACK
    for batch in batches:
        content, homes, reach = [], [], []
        for item in batch.column(2):
            vector = np.array(item.as_py() or [], dtype=np.float64)
            with np.errstate(over="ignore"):
                usable = len(vector) and np.isfinite(vector).all() and 0 < np.linalg.norm(vector) < np.inf
            if not usable:
                content.append(None)
                homes.append(None)
                reach.append(None)
                continue
            own, near = [], []
            for block, part in enumerate(_rotated(vector[None])[1]):
                at = part[0, :GRID_COORDINATES]
                # Coordinates lie between -1 and 1; counting cells from below keeps their numbers positive.
                low, middle, high = (np.floor((at + d + 2) / (2 * reach_by)).astype(int) for d in (-reach_by, 0, reach_by))
                own.append(hash((len(vector), block, *middle.tolist())))
                near += [hash((len(vector), block, *cell)) for cell in itertools.product(
                    *[range(a, b + 1) for a, b in zip(low.tolist(), high.tolist(), strict=True)])]
            content.append(hashlib.blake2b((vector + 0.0).tobytes(), digest_size=16).digest())
            homes.append(own)
            reach.append(near)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(content, pa.binary()), pa.array(homes, pa.list_(pa.int64())), pa.array(reach, pa.list_(pa.int64()))],
            ["vec_id", "label", "vector", "content", "homes", "reach"])


def _links_of(tile: pd.DataFrame) -> pd.DataFrame:
    """(id, n_links, top) of the vectors of one tile that have links there."""
    home, near = tile[tile["home"]], tile[~tile["home"]]
    if home.empty or near.empty:
        return pd.DataFrame({"id": [], "n_links": [], "top": []}, dtype="int64")
    block = int(tile["block"].iloc[0])
    unit, parts = _rotated(np.stack(near["vector"].to_numpy()).astype(np.float64))
    ids, weight = near["id"].to_numpy(), near["copies"].to_numpy()
    share = (2 - 2 * COSINE) / len(parts) + _SLACK
    a, b, n_links = [], [], []
    for at in range(0, len(home), 500):
        some = home.iloc[at:at + 500]
        own, own_parts = _rotated(np.stack(some["vector"].to_numpy()).astype(np.float64))

        def within(k: int) -> np.ndarray:
            x, y = own_parts[k], parts[k]
            return (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T) <= share

        found = within(block) & (some["id"].to_numpy()[:, None] != ids)
        rows = np.flatnonzero(found.any(axis=1))
        found[rows] &= own[rows] @ unit.T >= COSINE
        for earlier in range(block if found.any() else 0):
            found &= ~within(earlier)
        n_links.append(found @ weight)
        x, y = np.nonzero(found)
        a.append(x + at)
        b.append(y)
    # Smallest id within reach of each vector inside the tile.
    a, b = np.concatenate(a), np.concatenate(b)
    top_home, top_near = home["id"].to_numpy().copy(), ids.copy()
    while len(a):
        before = top_home.sum(dtype=float) + top_near.sum(dtype=float)
        np.minimum.at(top_home, a, top_near[b])
        np.minimum.at(top_near, b, top_home[a])
        if before == top_home.sum(dtype=float) + top_near.sum(dtype=float):
            break
    x, y = np.unique(a), np.unique(b)
    return pd.DataFrame({"id": np.concatenate([home["id"].to_numpy()[x], ids[y]]),
                         "n_links": np.concatenate([np.concatenate(n_links)[x], np.zeros(len(y), np.int64)]),
                         "top": np.concatenate([top_home[x], top_near[y]])})


def link_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, label, vector).

    Rows without a label, and vectors that are null, empty, zero or not finite
    throughout, link with nothing; so do vectors of different length.  Rows that
    share a vec_id count as one node with the links of all.
    """
    scratch = Scratch(vectors.sparkSession, "vector_links")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col(vector_col).alias("vector"))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    placed = scratch.keep(rows.mapInArrow(_place, f"vec_id bigint, label {kind['label']}, vector {kind['vector']}, "
                                                  "content binary, homes array<bigint>, reach array<bigint>"), "placed")
    usable = placed.where(F.col("content").isNotNull() & F.col("label").isNotNull())
    groups = scratch.keep(usable.groupBy("label", "content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "groups")
    one = usable.join(groups, ["label", "content"]).where("vec_id = id").dropDuplicates(["id", "label", "content"])

    # Only the vectors at home in a cell name its block.
    homes = one.select("id", "copies", "label", "vector", F.lit(True).alias("home"), F.posexplode("homes").alias("block", "cell"))
    reach = one.select("id", "copies", "label", "vector", F.lit(False).alias("home"), F.lit(-1).alias("block"),
                       F.explode("reach").alias("cell"))
    cells = homes.unionByName(reach)
    size = cells.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / TILE_ROWS).alias("home_parts"), F.ceil(F.count_if(~F.col("home")) / TILE_ROWS).alias("near_parts"),
        F.max("block").alias("of_block")).where("home_parts > 0")
    spread = F.xxhash64("id")
    mine, other = F.when(F.col("home"), F.col("home_parts")).otherwise(F.col("near_parts")), \
        F.when(F.col("home"), F.col("near_parts")).otherwise(F.col("home_parts"))
    tiles = (cells.drop("block").join(size, ["label", "cell"])
             .select("id", "copies", "label", "vector", "home", "cell", F.col("of_block").alias("block"),
                     F.pmod(spread, mine).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), other - 1)).alias("against")))
    tiles = tiles.withColumns({"x": F.when(F.col("home"), F.col("part")).otherwise(F.col("against")),
                               "y": F.when(F.col("home"), F.col("against")).otherwise(F.col("part"))}).drop("part", "against")
    links = scratch.keep(tiles.groupBy("label", "cell", "x", "y").applyInPandas(_links_of, "id bigint, n_links bigint, top bigint"), "links")

    counts = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    joined = connected_components(links.select(F.col("id").alias("a"), F.col("top").alias("b")), scratch)
    named = groups.join(counts, "id", "left").join(joined, "id", "left").select(
        "label", "content", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    out = placed.select("vec_id", "label", "content").join(named, ["label", "content"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      (F.col("vec_id") == component).alias("kept"))


def run_link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all embeddings under ``root``."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
