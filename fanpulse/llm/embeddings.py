"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Vectors are scaled to length one and rotated onto the principal axes of the
table, which keeps cosines and moves most of each vector into its leading
dimensions.  Two vectors with cosine c lie sqrt(2 - 2c) apart, so along the
first axis a vector can only link into its own and the next interval of that
width; intervals are cut into tiles of bounded size and tiles are compared in
tasks.  A tile comparison adds up leading dimensions first, bounds the rest by
the norms of the remaining parts, and stops once no pair can reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.components import connected_components
from fanpulse.session import materialize

# Dimensions added per step of a tile comparison.
STEP_DIMS = 16
TILE_ROWS = 4096
CHUNK_ROWS = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes by vector length, strongest first, from second moments summed across tasks."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, part in batch.groupby(batch["embedding"].map(len)):
                unit = _unit(part["embedding"])
                sums[dims] = sums.get(dims, 0) + unit.T @ unit
        for dims, total in sums.items():
            yield pd.DataFrame({"dims": dims, "cell": np.arange(total.size), "value": total.ravel()})

    rows = (vectors.select("embedding").mapInPandas(moments, "dims int, cell int, value double")
            .groupBy("dims", "cell").agg(F.sum("value").alias("value")).toPandas())
    axes = {}
    for dims, part in rows.groupby("dims"):
        square = np.zeros(dims * dims)
        square[part["cell"]] = part["value"]
        square = square.reshape(dims, dims)
        axes[int(dims)] = np.linalg.eigh((square + square.T) / 2)[1][:, ::-1].copy()
    return axes


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` reach the cosine with which rows of ``right`` (unit rows, rotated)."""
    linked = np.zeros((len(left), len(right)), bool)
    rows, cols = np.arange(len(left)), np.arange(len(right))
    total = np.zeros(linked.shape)
    for first in range(0, left.shape[1], STEP_DIMS):
        last = first + STEP_DIMS
        total += left[rows, first:last] @ right[cols, first:last].T
        rest_left = np.sqrt((left[rows, last:] ** 2).sum(axis=1))
        rest_right = np.sqrt((right[cols, last:] ** 2).sum(axis=1))
        open_pairs = total + np.outer(rest_left, rest_right) >= threshold - 1e-9
        keep_rows, keep_cols = open_pairs.any(axis=1), open_pairs.any(axis=0)
        if not keep_rows.any():
            return linked
        rows, cols, total = rows[keep_rows], cols[keep_cols], total[np.ix_(keep_rows, keep_cols)]
    linked[np.ix_(rows, cols)] = total >= threshold
    # Sums in another order differ in the last digits: pairs at the very edge are decided exactly.
    for i, j in zip(*np.nonzero(np.abs(total - threshold) < 1e-12)):
        linked[rows[i], cols[j]] = round(float(left[rows[i]] @ right[cols[j]]), 14) >= threshold
    return linked


def _block_components(linked: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray):
    """Smallest id reachable inside one block of links, for its rows and columns."""
    left, right = left_ids.copy(), right_ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, top).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare_tiles(threshold: float, axes: dict[int, np.ndarray]):
    """The task that compares two tiles: links per vector and one link towards its component."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"id": [], "links": [], "low": []}, dtype=np.int64)]
        rotated = _unit(rows["embedding"]) @ axes[len(rows["embedding"].iloc[0])]
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        second = rows["second"].to_numpy()
        same = not second.any()
        right = np.arange(len(rows)) if same else np.flatnonzero(second)
        left_all = right if same else np.flatnonzero(~second)
        for first in range(0, len(left_all), CHUNK_ROWS):
            left = left_all[first:first + CHUNK_ROWS]
            linked = linked_pairs(rotated[left], rotated[right], threshold)
            if same:
                linked[np.arange(len(left)), left] = False
            if not linked.any():
                continue
            low_left, low_right = _block_components(linked, ids[left], ids[right])
            hit = linked.any(axis=1)
            out.append(pd.DataFrame({"id": ids[left][hit], "links": (linked @ copies[right])[hit],
                                     "low": low_left[hit]}))
            hit = linked.any(axis=0)
            # Inside one tile each vector is a row once, so columns only carry components.
            links = np.zeros(len(right), np.int64) if same else copies[left] @ linked
            out.append(pd.DataFrame({"id": ids[right][hit], "links": links[hit], "low": low_right[hit]}))
        return pd.concat(out, ignore_index=True)
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, label and embedding.  Returns one row per row of
    ``vectors``: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links, itself included) and kept.  Vectors
    without a label, and vectors that are NULL, empty, zero or hold a NULL or
    non-finite component, link with nothing.  Only vectors of equal length are
    compared.  Rows that repeat a vec_id count as separate vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are compared once, as a class named after its smallest id.
    classes = materialize(vectors.where(usable).groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    axes = principal_axes(classes)
    width = float(np.sqrt(max(2 - 2 * threshold, 0.0))) * (1 + 1e-9) + 1e-9

    @F.pandas_udf("int")
    def interval(embedding: pd.Series) -> pd.Series:
        out = np.zeros(len(embedding), np.int32)
        lengths = embedding.map(len)
        for dims in lengths.unique():
            at = (lengths == dims).to_numpy()
            out[at] = np.floor(_unit(embedding[at]) @ axes[int(dims)][:, 0] / width)
        return pd.Series(out)

    placed = classes.withColumn("dims", F.size("embedding")).withColumn("interval", interval("embedding"))
    placed = materialize(placed)
    group = ["label", "dims", "interval"]
    tiles = placed.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    beside = lambda step, name: tiles.select("label", "dims", (F.col("interval") + step).alias("interval"),
                                             F.col("tiles").alias(name))
    layout = (tiles.join(beside(-1, "above"), group, "left").join(beside(1, "below"), group, "left")
              .fillna(0, ["above", "below"]))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")

    def partners(count: Column, pair) -> Column:
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), pair)
                      ).otherwise(F.array().cast("array<struct<base:int,one:int,next:int,two:int,second:boolean>>"))

    def key(base, one, nxt, two, second) -> Column:
        return F.struct(base.alias("base"), one.cast("int").alias("one"), nxt.alias("next"),
                        two.cast("int").alias("two"), second.alias("second"))

    here, mine = F.col("interval"), F.col("tile")
    pairs = F.concat(
        partners(F.col("tiles"), lambda t: key(here, F.least(mine, t), here, F.greatest(mine, t), mine > t)),
        partners(F.col("above"), lambda t: key(here, mine, here + 1, t, F.lit(False))),
        partners(F.col("below"), lambda t: key(here - 1, t, here, mine, F.lit(True))))
    dealt = (placed.join(layout, group).withColumn("tile", tile)
             .select("id", "copies", "embedding", "label", "dims", F.explode(pairs).alias("pair"))
             .select("id", "copies", "embedding", "label", "dims", "pair.*"))
    found = materialize(dealt.groupBy("label", "dims", "base", "one", "next", "two")
                        .applyInPandas(_compare_tiles(threshold, axes), "id long, links long, low long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    summary = (classes.join(links, "id", "left")
               .join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    return (vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), "embedding")
            .join(summary, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
