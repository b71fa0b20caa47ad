"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Every anchor has to be held against every row, but most scores need not be computed. Anchors of one label
are joined into spanning trees of short edges. The score of a child anchor differs from that of its
parent by at most the length of the edge times the norm of the row, so bounds for all rows are passed
down the tree, and only rows whose bounds reach into the wanted range are scored again.

Rows are dealt out to blocks by a hash of their id. Packed trees visit the blocks one after the other, so a
task holds one block and one tree, and each anchor keeps a few rows per block. No label, however
frequent, has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import materialise

# Most rows in a block and about the most anchors in a tree, which bound a task's memory.
BLOCK_ROWS, TREE_ANCHORS = 100_000, 256
POSITIVES = "array<struct<id:long,score:double>>"


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int = 256) -> DataFrame:
    """(id, label, vector) with components ``floor(scale * x)``, of rows with an id, a label and finite components.

    Of rows that share an id, the one with the smallest label and vector counts. Shorter vectors are
    filled up with zeros.
    """
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    found = usable.select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), parts.alias("vector")).alias("row"))
    return found.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree: (vectors in an order with parents first, place of each parent, length of each edge)."""
    order, parent, length = [0], np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    nearest, source = np.linalg.norm(vectors - vectors[0], axis=1), np.zeros(len(vectors), np.int64)
    outside = np.ones(len(vectors), bool)
    outside[0] = False
    for place in range(1, len(vectors)):
        new = int(np.argmin(np.where(outside, nearest, np.inf)))
        order.append(new)
        outside[new], parent[place], length[place] = False, source[new], nearest[new]
        distance = np.linalg.norm(vectors - vectors[new], axis=1)
        closer = distance < nearest
        nearest[closer], source[closer] = distance[closer], place
    return np.array(order), parent, length


class Bounds:
    """Bounds of the scores between the anchors of a tree and some rows, made exact where they matter."""

    def __init__(self, anchors: np.ndarray, parent: np.ndarray, length: np.ndarray, rows: np.ndarray):
        self.anchors, self.parent, self.rows = anchors, parent, rows
        # The last digits of a distance are not exact, so bounds are a little wider.
        self.reach = length * (1 + 1e-9)
        self.norms = np.linalg.norm(rows, axis=1)
        self.low = np.empty((len(anchors), len(rows)))
        self.high = np.empty_like(self.low)

    def inherit(self, i: int) -> None:
        """Bounds of anchor ``i`` from those of its parent; the root is scored in full."""
        if i == 0:
            self.low[0] = self.high[0] = self.rows @ self.anchors[0]
        else:
            reach = self.reach[i] * self.norms + 1
            np.subtract(self.low[self.parent[i]], reach, out=self.low[i])
            np.add(self.high[self.parent[i]], reach, out=self.high[i])

    def score(self, i: int, which: np.ndarray) -> np.ndarray:
        """Exact scores of the rows marked in ``which``: (their places, their scores)."""
        places = np.flatnonzero(which)
        scores = (self.rows @ self.anchors[i])[places] if 3 * len(places) > len(which) else self.rows[places] @ self.anchors[i]
        self.low[i, places] = self.high[i, places] = scores
        return places, scores


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > 4 * most:
        kept = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:most]]
    return np.lexsort((ids, -scores))[:most]


def nearest_in_block(tree: dict, ids: np.ndarray, rows: np.ndarray, most: int) -> Iterator[tuple]:
    """The best rows of an anchor's own label: (anchor, anchor, 0, row, score)."""
    bounds = Bounds(tree["vectors"], tree["parent"], tree["length"], rows)
    for i, anchor in enumerate(tree["ids"]):
        bounds.inherit(i)
        # The anchor may be among the rows, so one more is looked at.
        least = np.partition(bounds.low[i], -most - 1)[-most - 1] if len(rows) > most else -np.inf
        places, scores = bounds.score(i, bounds.high[i] >= least)
        others = ids[places] != anchor
        places, scores = places[others], scores[others]
        for at in best(ids[places], scores, most):
            yield anchor, anchor, 0.0, ids[places[at]], scores[at]


def negatives_in_block(tree: dict, ids: np.ndarray, rows: np.ndarray, most: int, window: tuple[int, int]) -> Iterator[tuple]:
    """The best rows in the window of each positive: (anchor, positive, its score, row, score)."""
    bounds = Bounds(tree["vectors"], tree["parent"], tree["length"], rows)
    for i, (anchor, positives) in enumerate(zip(tree["ids"], tree["positives"])):
        bounds.inherit(i)
        open_ = [(p, s) for p, s in positives if s >= 0]
        if not open_:
            continue
        lowest, highest = (f(s for _, s in open_) * part / 100 for f, part in zip((min, max), window))
        places, scores = bounds.score(i, (bounds.high[i] >= lowest - 1) & (bounds.low[i] <= highest + 1))
        for positive, score in open_:
            inside = np.flatnonzero((100 * scores >= window[0] * score) & (100 * scores <= window[1] * score))
            for at in inside[best(ids[places[inside]], scores[inside], most)]:
                yield anchor, positive, score, ids[places[at]], scores[at]


def search(rows: DataFrame, anchors: DataFrame, blocks: int, most: int, window: tuple[int, int] | None) -> DataFrame:
    """(anchor_id, positive_id, positive_score, row_id, score): the best ``most`` rows of every block.

    Without a window these are rows of the anchor's label; with one, rows of other labels whose score is
    so many percent of a positive's. ``anchors`` then has their positives.
    """
    label = rows.schema["label"].dataType.simpleString()
    trees = pack_trees(anchors, label).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "is_tree": F.lit(False)})
    names = ["block", "is_tree", "label", "id", "vector", "ids", "vectors", "parent", "length", "positives"]
    both = dealt.unionByName(trees, allowMissingColumns=True).select(names)
    lined_up = both.repartition(blocks, "block").sortWithinPartitions("block", "is_tree")

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, block = [], None
        for batch in batches:
            for number, part in batch.groupby("block", sort=False):
                if number != block:
                    held, block = [], number
                new = part[~part["is_tree"]]
                if len(new):
                    held.append((new["label"].to_numpy(), new["id"].to_numpy("int64"), np.stack(new["vector"])))
                visiting = part[part["is_tree"]]
                if not len(visiting) or not held:
                    continue
                if len(held) > 1:
                    held = [tuple(map(np.concatenate, zip(*held)))]
                labels, ids, vectors = held[0]
                for packed in visiting.to_dict("records"):
                    tree = unpacked(packed, vectors.shape[1])
                    chosen = np.flatnonzero((labels == packed["label"]) == (window is None))
                    found = []
                    # Bounds are held for a tree and a slice of the block.
                    for begin in range(0, len(chosen), 16_384):
                        some = chosen[begin : begin + 16_384]
                        args = tree, ids[some], vectors[some], most
                        found += nearest_in_block(*args) if window is None else negatives_in_block(*args, window)
                    yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    return lined_up.mapInPandas(searched, "anchor_id long, positive_id long, positive_score double, row_id long, score double")


def pack_trees(anchors: DataFrame, label: str) -> DataFrame:
    """One row per spanning tree of anchors that share a label: (is_tree, id, label, ids, vectors, parent, length, positives)."""
    parts = anchors.count() // TREE_ANCHORS + 1
    with_positives = anchors if "positives" in anchors.columns else anchors.withColumn("positives", F.lit(None).cast(POSITIVES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        vectors = np.stack(group["vector"])
        order, parent, length = spanning_tree(vectors)
        return pd.DataFrame({
            "is_tree": [True], "id": [group["id"].iloc[0]], "label": [group["label"].iloc[0]], "ids": [group["id"].to_numpy()[order]],
            "vectors": [vectors[order].ravel()], "parent": [parent], "length": [length],
            "positives": [[x if x is not None else [] for x in group["positives"].iloc[order]]],
        })

    schema = (f"is_tree boolean, id long, label {label}, ids array<long>, vectors array<double>, parent array<long>, length array<double>, "
              f"positives array<{POSITIVES}>")
    return with_positives.groupBy("label", F.pmod(F.xxhash64("id"), F.lit(parts))).applyInPandas(pack, schema)


def unpacked(tree: dict, width: int) -> dict:
    pairs = [[(x["id"], x["score"]) for x in of] for of in tree["positives"]]
    return tree | {"vectors": np.reshape(tree["vectors"], (-1, width)), "positives": pairs}


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The best rows over all blocks, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For the best positives of each anchor, the best rows of other labels within a window below them.

    A score is the inner product of two vectors with components ``floor(256 * x)``; higher is better and ties
    go to the smaller id. An anchor's positives are its best other rows of the same label; a negative
    scores between ``window`` percent of its positive. Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score), with fewer rows where fewer qualify.

    ``is_anchor`` is a condition on the id. Rows without id or label and rows with a missing vector, or
    a missing or infinite component take no part; rows that repeat an id (a whole number) count once. Scores are exact
    up to 2**53. Other columns are not read.
    """
    vectors = materialise(whole_vectors(rows, id_col, vector_col, label_col))
    size, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width or 0) - F.size("vector")))
    vectors = vectors.withColumn("vector", filled)
    blocks = max(size // BLOCK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism)
    anchors = vectors.withColumnRenamed("id", id_col).filter(is_anchor).withColumnRenamed(id_col, "id")
    near = ranked(search(vectors, anchors, blocks, positives, None), positives)
    pairs = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("row_id").alias("id"), "score")).alias("positives"))
    found = ranked(search(vectors, materialise(anchors.join(pairs, "id")), blocks, negatives, window), negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )
