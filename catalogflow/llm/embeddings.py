"""Near copies of embeddings, found with binary codes of rotated vectors.

A random rotation turns each unit vector, and its signs are a code of one bit per
dimension. The code's own cosine to the vector is stored as a correction factor.
With it, the product of one vector's code and another vector is an unbiased
estimate of their cosine, and the factor also bounds the estimate's error. Pairs
whose bound stays below the threshold are settled by the codes; all others are
computed exactly, in double precision.

Codes are the index as well: vectors meet where they agree in one of several
bands of bits. Width and number of the bands follow from the size of the largest
label, so that a bucket keeps its size as the corpus grows, and from the recall
wanted at the threshold itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.components import connected_components

MIN_COSINE = 0.93
RECALL = 0.9995  # of pairs exactly at the threshold; closer ones are found more surely
BUCKET = 256  # vectors that a bucket should hold
BLOCK = 1024  # vectors of one bucket that a task compares with as many others
SIGMAS = 5.0  # width of the confidence bound
SEED = 11


def bands(largest: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits per band and number of bands for a label of ``largest`` vectors."""
    width = max(4, ceil(log2(max(1, largest) / BUCKET)))
    agree = (1 - acos(min_cosine) / pi) ** width
    return width, ceil(log(1 - recall) / log(1 - agree))


@lru_cache(maxsize=64)
def rotation(dims: int, number: int, seed: int = SEED) -> np.ndarray:
    """A random rotation, the same wherever it is drawn."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims, number]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, whatever their magnitude."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def codes(units: np.ndarray, n_bits: int) -> np.ndarray:
    """Sign bits under as many rotations as it takes for ``n_bits``."""
    dims = units.shape[1]
    return np.hstack([units @ rotation(dims, i).T > 0 for i in range(ceil(n_bits / dims))])[:, :n_bits]


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float, sigmas: float = SIGMAS) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs of rows of ``a`` and ``b`` at or above a cosine, and how many were computed exactly."""
    dims = a.shape[1]
    turned = rotation(dims, 0)
    signs = np.where(a @ turned.T > 0, 1.0, -1.0) / np.sqrt(dims)
    factor = (signs * (a @ turned.T)).sum(axis=1)
    estimate = (signs.astype(np.float32) @ (b @ turned.T).T.astype(np.float32)) / factor[:, None]
    error = sigmas * np.sqrt((1 - factor**2).clip(0) / factor**2 / max(1, dims - 1))
    i, j = np.nonzero(estimate + error[:, None] + 1e-5 >= min_cosine)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[exact >= min_cosine], j[exact >= min_cosine], len(i)


def _bands(batches: Iterator[pa.RecordBatch], width: int, n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        size = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        starts = np.cumsum(size) - size
        out = [None] * len(size)
        for dims in np.unique(size):
            rows = np.flatnonzero(size == dims)
            bits = codes(unit(values[starts[rows][:, None] + np.arange(dims)]), width * n).reshape(len(rows), n, width)
            for row, keys in zip(rows, bits @ (1 << np.arange(width, dtype=np.int64))):
                out[row] = keys
        yield pa.record_batch([*[batch.column(c) for c in ("id", "label", "n", "vector")], pa.array(out, pa.list_(pa.int64()))], ["id", "label", "n", "vector", "keys"])


def _compared(block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of one block: how many copies each vector gains, and links that connect them.

    A pair that agrees in several bands counts in the first of them alone.
    """
    band, first, second = (int(block[c].iloc[0]) for c in ("band", "first", "second"))
    ids, n = block.id.to_numpy(), block.n.to_numpy()
    keys = np.stack(block["keys"])[:, :band]
    units = unit(np.stack(block.vector).astype(float))
    one, two = (np.flatnonzero(block.part == p) for p in (first, second))
    i, j, _ = close_pairs(units[one], units[two], min_cosine)
    i, j = one[i], two[j]
    new = ids[i] < ids[j] if first == second else np.ones(len(i), bool)
    i, j = i[new], j[new]
    fresh = np.concatenate([~(keys[i[k : k + 65536]] == keys[j[k : k + 65536]]).any(axis=1) for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    gained = np.bincount(i[fresh], n[j[fresh]], len(ids)) + np.bincount(j[fresh], n[i[fresh]], len(ids))
    root = np.arange(len(ids))
    while True:  # the least vector that each one reaches inside the block
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            break
        root = least
    told = (gained > 0) | (root != np.arange(len(ids)))
    return pd.DataFrame({"id": ids[told], "root": ids[root[told]], "gained": gained[told].astype(np.int64)})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """For every row: how many others of its label are near, and the group they form.

    Returns ``id_col``, n_links, component_id (the smallest id that links reach)
    and kept (whether that is the row's own). Vectors that are null, empty, zero
    or hold null or non-finite components link with nothing, nor do those without
    a label or of another length. Repeated rows count as vectors of their own.
    Rows whose id is null are answered, and link with nothing.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    limit = F.lit(float("inf"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < limit) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    same = F.when(usable, F.xxhash64("label", "vector"))
    rows = rows.withColumn("same", same)
    # Equal vectors become one, with their number, so that a very common vector is compared once.
    distinct = materialize(rows.where("same is not null").groupBy("label", "vector", "same").agg(F.min("id").alias("least_id"), F.count("*").alias("n")))
    width, count = bands(distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1, min_cosine)

    nodes = distinct.select(F.col("same").alias("id"), "label", "n", "vector")
    schema = nodes.withColumn("keys", F.lit(None).cast("array<long>")).schema
    keyed = materialize(nodes.mapInArrow(partial(_bands, width=width, n=count), schema))
    bucket = ["label", "dims", "band", "key"]
    posted = keyed.withColumn("dims", F.size("vector")).select("*", F.posexplode("keys").alias("band", "key"))
    # A bucket above the block size is cut into parts, and every two parts are compared in a task of their own.
    parts = posted.groupBy(bucket).agg(F.count("*").alias("held")).where("held > 1").withColumn("parts", F.ceil(F.col("held") / BLOCK).cast("int"))
    cut = posted.join(parts.drop("held"), bucket).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    blocks = cut.select("*", other).withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    compare = partial(_compared, min_cosine=min_cosine)
    found = materialize(blocks.groupBy(*bucket, "first", "second").applyInPandas(lambda block: compare(block), "id long, root long, gained long"))

    gained = found.groupBy("id").agg(F.sum("gained").alias("gained")).withColumnRenamed("id", "same")
    roots = connected_components(found.select("id", "root")).toDF("same", "root")
    answers = distinct.join(gained, "same", "left").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    least = answers.groupBy("root").agg(F.min("least_id").alias("component_id"))
    answers = answers.join(least, "root").select("same", F.col("vector").alias("of"), (F.col("n") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"), "component_id")
    joined = rows.join(answers, (rows.same == answers.same) & (rows.vector == answers.of), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
