"""Isolation-forest anomaly scores (Liu, Ting and Zhou, 2008) for every row, and the most
anomalous rows.

Training never needs the whole table in one place: a pool of at most
``trees x sample_size`` distinct rows is chosen by a hash of the row id (all copies of a
row are in or out together, and copies collapse map-side), each tree takes the
``sample_size`` rows of the pool with the smallest per-tree hash, and trees are grown one
per ``applyInPandas`` group. The forest (a few hundred nodes per tree) is collected and
broadcast; every row is then scored in Arrow batches by a vectorised NumPy traversal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.quantiles import exact_quantiles

EULER_GAMMA = 0.5772156649015329


def average_path(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long"


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, feature, threshold, left, right, size) rows.

    Leaves have feature -1 and keep the number of training points that reached them.
    """
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(len(idx))])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node_id
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        left_mask = sub[:, f] < thr
        left = build(idx[left_mask], depth + 1)
        right = build(idx[~left_mask], depth + 1)
        nodes[node_id][1:5] = [f, thr, left, right]
        return node_id

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    n_trees: int = 200,
    sample_size: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
    min_rows: int = 20,
) -> DataFrame:
    """(id, anomaly_score, is_anomaly) for every distinct ``id_col``.

    Missing feature values take the column median. Lower scores are more anomalous; rows
    strictly below the ``contamination`` quantile of the scores are flagged. With fewer than
    2 non-constant features or ``min_rows`` rows nothing is flagged.
    """
    from tablescope.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    feats = list(features)
    med_rows = exact_quantiles(df, feats, [0.5]).select("column_name", "value").collect()
    medians = {r["column_name"]: r["value"] for r in med_rows}
    filled_cols = [F.coalesce(q(c).cast("double"), F.lit(medians.get(c))).alias(f"f{i}") for i, c in enumerate(feats)]
    rows = df.select(q(id_col).alias("_id"), *filled_cols).dropDuplicates(["_id"])
    fnames = [f"f{i}" for i in range(len(feats))]

    stats = rows.agg(F.count(F.lit(1)).alias("n"), *[(F.min(c) < F.max(c)).alias(f"v{i}") for i, c in enumerate(fnames)]).first()
    n = int(stats["n"])
    varying = sum(1 for i in range(len(fnames)) if stats[f"v{i}"])
    if n < min_rows or varying < 2:
        return rows.select(F.col("_id").alias(id_col), F.lit(None).cast("double").alias("anomaly_score"),
                           F.lit(False).alias("is_anomaly"))

    # Hash-selected pool of distinct rows, bounded by trees x sample size. Tree t takes the
    # sample_size consecutive pool ranks starting at t x sample_size (wrapping round a small
    # pool), so every tree gets a uniformly random sample without sorting per tree.
    pool_max = n_trees * sample_size
    pool_n = min(pool_max, n)
    h = F.xxhash64(F.lit(seed), F.col("_id"))
    pool = rows.withColumn("_h", h).orderBy("_h", "_id").limit(pool_max)
    # The pool is at most trees x sample size rows, so numbering it in one window is bounded.
    ranked = pool.withColumn("_rank", F.row_number().over(Window.orderBy("_h", "_id")) - 1)
    psize = min(sample_size, n)
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    in_tree = F.pmod(F.col("_rank") - F.col("tree") * sample_size, F.lit(pool_n)) < psize
    samples = ranked.select("_id", *fnames, "_rank", tree_ids).where(in_tree).drop("_rank")
    max_depth = int(math.ceil(math.log2(max(psize, 2))))
    k = len(fnames)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("_id")
        x = pdf[[f"f{i}" for i in range(k)]].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, t])
        nodes = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", t)
        return out

    from tablescope.session import python_parallelism

    spread = samples.repartition(python_parallelism(spark), "tree")
    forest_rows = spread.groupBy("tree").applyInPandas(fit, NODE_SCHEMA).orderBy("tree", "node").collect()
    forest = {
        "tree": np.array([r["tree"] for r in forest_rows], dtype=np.int64),
        "feature": np.array([r["feature"] for r in forest_rows], dtype=np.int64),
        "threshold": np.array([r["threshold"] for r in forest_rows], dtype=float),
        "left": np.array([r["left"] for r in forest_rows], dtype=np.int64),
        "right": np.array([r["right"] for r in forest_rows], dtype=np.int64),
        "size": np.array([r["size"] for r in forest_rows], dtype=float),
    }
    # Node ids are local to each tree; shift them to positions in the flat arrays.
    starts = {}
    for i, t in enumerate(forest["tree"]):
        starts.setdefault(int(t), i)
    offs = np.array([starts[int(t)] for t in forest["tree"]])
    forest["left"] = np.where(forest["left"] >= 0, forest["left"] + offs, -1)
    forest["right"] = np.where(forest["right"] >= 0, forest["right"] + offs, -1)
    bc = spark.sparkContext.broadcast(forest)
    norm = float(average_path(np.array([psize]))[0])

    def score(batches):
        fr = bc.value
        for pdf in batches:
            x = pdf[[f"f{i}" for i in range(k)]].to_numpy(dtype=float)
            plen = _flat_path_lengths(x, fr)
            yield pd.DataFrame({"_id": pdf["_id"], "anomaly_score": -np.power(2.0, -plen / norm)})

    scored = rows.mapInPandas(score, f"_id {rows.schema['_id'].dataType.simpleString()}, anomaly_score double")
    from tablescope.functions.staging import stage

    scored = stage(scored, "scores", sampled=False)
    cut = exact_quantiles(scored, ["anomaly_score"], [contamination]).select("value").first()["value"]
    return scored.select(F.col("_id").alias(id_col), "anomaly_score", (F.col("anomaly_score") < F.lit(cut)).alias("is_anomaly"))


def _flat_path_lengths(x: np.ndarray, fr: dict[str, np.ndarray]) -> np.ndarray:
    """Mean adjusted path length over all trees, nodes addressed in the flat arrays."""
    roots = np.flatnonzero(np.r_[True, fr["tree"][1:] != fr["tree"][:-1]])
    total = np.zeros(len(x))
    feat, thr, left, right, size = fr["feature"], fr["threshold"], fr["left"], fr["right"], fr["size"]
    rows = np.arange(len(x))
    for root in roots:
        node = np.full(len(x), root, dtype=np.int64)
        depth = np.zeros(len(x))
        active = feat[node] >= 0
        while active.any():
            idx = rows[active]
            nd = node[idx]
            go_left = x[idx, feat[nd]] < thr[nd]
            node[idx] = np.where(go_left, left[nd], right[nd])
            depth[idx] += 1
            active = feat[node] >= 0
        total += depth + average_path(size[node])
    return total / len(roots)


def top_anomalies(scores: DataFrame, df: DataFrame, features: Sequence[str], id_col: str, k: int = 20) -> DataFrame:
    """The ``k`` lowest-scoring flagged rows with their original (unfilled) values (4 dp), plus the
    anomaly count and percent of scored rows on every row."""
    flagged = scores.where("is_anomaly")
    # Two numbers, collected once and used as literals.
    count, n = scores.agg(F.count_if(F.col("is_anomaly")), F.count(F.lit(1))).first()
    order = [F.col("anomaly_score").asc(), q(id_col).asc()]
    top = flagged.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    originals = df.select(q(id_col), *[q(c) for c in features]).dropDuplicates([id_col])
    j = top.join(originals, id_col, "left")
    pct = round(100.0 * count / n, 2) if n else 0.0
    return j.select("rank", q(id_col), "anomaly_score", *[F.round(q(c).cast("double"), 4).alias(c) for c in features],
                    F.lit(int(count)).cast("long").alias("anomaly_count"), F.lit(pct).cast("double").alias("anomaly_pct"))
