"""Sampling a corpus to target shares of source, language and topic at once.

Tokens are summed per cell (a source, language and topic that occur together),
and the cells are raked: iterative proportional fitting scales them to each
margin's target in turn until all margins hold. What raking did to a cell is how
much likelier its documents must be drawn, and dividing by the largest such
factor gives probabilities. Everything is built-in Spark expressions. Documents
are read for the sums and for the draw; the steps between work on the cells.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize
from catalogflow.llm.rows import free_name

log = logging.getLogger(__name__)

FLATTEN = 0.7
TOLERANCE = 0.001
SWEEPS = 50
SEED = 17


def text_topic(text: Column) -> Column:
    """A coarse topic from what a text holds: table, licence, contact or prose."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("Licen"), "licence")
        .when(text.contains("@"), "contact")
        .otherwise("prose")
    )


def flattened_shares(cells: DataFrame, margin: str, flatten: float = FLATTEN) -> DataFrame:
    """Target shares (margin, share) in proportion to ``tokens ** flatten``.

    1 keeps the corpus's own shares and 0 makes all values equal. The usual 0.7 gives a
    value with a hundredth of the tokens about four times its share beside one large value.
    """
    sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("size"))
    return sizes.crossJoin(F.broadcast(sizes.agg(F.sum("size").alias("total")))).select(margin, (F.col("size") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE, sweeps: int = SWEEPS) -> DataFrame:
    """Weights of cells whose sums match the target share of every margin.

    ``cells`` has one column per margin and ``tokens``; each target has a value
    of the margin and its ``share``; cells with a value that has none are left out.
    Returns the cells with ``weight``. Stops when no margin is off by more than
    ``tolerance`` of its target. Targets that the occurring cells can't meet never
    settle: after ``sweeps`` the last weights stand, and a warning says how far off
    they are.
    """
    for margin, shares in targets.items():
        cells = cells.join(shares.select(margin, F.col("share").alias(f"{margin}_share")), margin)
    cells = materialize(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(sweeps):
        off = 0.0
        for margin in targets:
            # a few numbers per value, combined before the shuffle; written, so that plans stay short
            sums = materialize(cells.groupBy(margin).agg((F.first(f"{margin}_share") / F.sum("weight")).alias("factor")))
            off = max(off, sums.agg(F.max(F.abs(F.col("factor") - 1))).first()[0] or 0.0)
            cells = cells.join(sums, margin).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        cells = materialize(cells)
        if off <= tolerance:
            return cells
    log.warning("target shares are not met: a margin is still off by %.1f%% after %d sweeps", 100 * off, sweeps)
    return cells


def _cells(docs: DataFrame, text_col: str, margins: Mapping[str, Column]) -> DataFrame:
    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long")
    named = [F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in margins.items()]
    return docs.select(*named, tokens.alias("tokens"))


def sampling_rates(docs: DataFrame, margins: Mapping[str, Column], text_col: str = "text", targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The probability with which to draw the documents of each cell.

    Returns one column per margin, ``tokens``, ``weight``, ``probability`` and
    ``epochs``: how often to take each document, on average, for a sample with as many
    tokens as the documents that can be drawn.
    Margins without given targets get :func:`flattened_shares`. A null value of
    a margin is the value "". A value without a target, or with a share of 0, is never
    drawn. Cells without tokens don't count for any share and get the smallest
    probability in use.
    """
    cells = materialize(_cells(docs, text_col, margins).groupBy(*margins).agg(F.sum("tokens").alias("tokens")))
    full = cells.where("tokens > 0")
    goals = {m: (targets or {}).get(m) or materialize(flattened_shares(full, m)) for m in margins}
    raked = rake(full, goals).withColumn("factor", F.col("weight") / F.col("tokens"))
    raked = materialize(raked.select(*margins, "tokens", "weight", "factor"))
    ends = raked.agg(F.max("factor").alias("most"), F.min("factor").alias("fewest"), F.sum(F.when(F.col("factor") > 0, F.col("tokens"))).alias("all_tokens"), F.sum("weight").alias("all_weight"))
    joined = cells.join(raked.drop("tokens"), list(margins), "left").crossJoin(F.broadcast(ends))
    factor = F.when(F.col("tokens") == 0, F.col("fewest")).otherwise(F.coalesce("factor", F.lit(0.0)))
    rate = F.coalesce(factor / F.nullif("most", F.lit(0.0)), F.lit(1.0))
    epochs = F.coalesce(factor * F.col("all_tokens") / F.nullif("all_weight", F.lit(0.0)), F.lit(1.0))
    return materialize(joined.select(*margins, "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), rate.alias("probability"), epochs.alias("epochs")))


def with_draws(docs: DataFrame, margins: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``docs`` with a struct column ``draw``: the margins, probability, ``sampled`` and ``copies``.

    Where ``docs`` has a column of that name, :func:`free_name` says what the new one is called.

    A document's draw depends on its id and the seed alone, so that a repeated
    row, a repeated run and a repeated task all decide alike. No rows give no rows.
    ``copies`` says how often to take it where scarce documents may repeat.
    """
    rates = sampling_rates(docs, margins, text_col, targets)
    names = {m: free_name(docs, f"of_{m}") for m in margins}
    rate, epochs = free_name(docs, "rate"), free_name(docs, "epochs")
    rates = rates.select(*[F.col(m).alias(n) for m, n in names.items()], F.col("probability").alias(rate), F.col("epochs").alias(epochs))
    keyed = docs.select("*", *[F.coalesce(value.cast("string"), F.lit("")).alias(names[m]) for m, value in margins.items()])
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return keyed.join(rates, list(names.values())).select(
        *[F.col(c) for c in docs.columns],
        F.struct(
            *[F.col(n).alias(m) for m, n in names.items()], F.col(rate).alias("probability"),
            (draw < F.col(rate)).alias("sampled"), F.ceil(F.col(epochs) - draw).cast("int").alias("copies"),
        ).alias(free_name(docs, "draw")),
    )


def sample_to_targets(docs: DataFrame, margins: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """The documents that the draw keeps, with the columns of ``docs``."""
    draw = free_name(docs, "draw")
    return with_draws(docs, margins, id_col, text_col, seed).where(F.col(draw)["sampled"]).drop(draw)


def repeat_to_targets(docs: DataFrame, margins: Mapping[str, Column], id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """A sample at the target shares that has about as many tokens as ``docs``.

    Documents of scarce kinds come several times; only plentiful kinds lose documents.
    """
    draw, copy = free_name(docs, "draw"), free_name(docs, "copy")
    drawn = with_draws(docs, margins, id_col, text_col, seed)
    return drawn.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col(draw)["copies"]))).select(docs.columns)
