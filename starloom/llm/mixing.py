"""Mixing sources to target weights by iterative proportional fitting.

Token totals per cell (source, language, topic) are scaled to each dimension's target
shares in turn, again and again, until all three hold at once. A document is then kept with
a probability in proportion to its cell's weight per token, drawn from a hash of its id.
The sample has a stated share of all tokens; cells too small for their part are kept whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import free_name
from starloom.session import Scratch

DIMENSIONS = ("source", "lang", "topic")
#: Rounds between two looks at the shares, and looks before targets can be found out of reach.
ROUNDS, PATIENCE = 4, 4


def text_topic(text: str = "text") -> Column:
    """What kind of text a document holds, from cues in its wording and layout."""
    body = F.col(text)
    return (
        F.when(body.rlike("(?i)licen[sc]e|copyright|rights reserved"), "legal")
        .when(body.contains(" | "), "table")
        .when(body.rlike("@|https?://|\\+\\d"), "contact")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """(dimension, target): shares raised to `exponent`, which lifts small groups over large ones."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(exponent)).alias("part"))
    whole = totals.agg(F.sum("part")).first()[0] or 1.0
    return totals.select(dimension, (F.col("part") / whole).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4) -> DataFrame:
    """`cells` with `weight`, whose sums over each dimension match its target shares.

    `targets` maps a dimension to (dimension, target); cells without a target weigh nothing.
    Rounds go on until no share is off by more than `tolerance` of its target. Targets that no
    weights can meet at once are told from slow ones by doubling the rounds: if that brings the
    shares no closer, a warning says how far off they stay."""
    scratch = Scratch(cells.sparkSession, "cell-weights")
    for name, table in targets.items():
        cells = cells.join(table.withColumnRenamed("target", f"{name}_target"), name)
    cells = scratch.write(cells.withColumn("weight", F.col("tokens").cast("double")))
    found = []
    while True:
        for _ in range(ROUNDS):
            for name in targets:
                cells = cells.withColumn("weight", F.col("weight") * F.col(f"{name}_target") / _share("weight", name))
        # The last dimension is met exactly; the others show what is left to do.
        misses = [F.abs(1 - _share("weight", name) / F.col(f"{name}_target")) for name in targets]
        cells = scratch.write(cells.withColumn("off", F.greatest(*misses) if len(misses) > 1 else misses[0]))
        scratch.drop_all_but(1)
        found.append(cells.agg(F.max("off")).first()[0] or 0.0)
        half = len(found) // 2
        stuck = half >= PATIENCE and min(found[half:]) > 0.9 * min(found[:half])
        if found[-1] <= tolerance or stuck:
            if stuck:
                logging.getLogger(__name__).warning("no weights meet all target shares: one stays off by %.1f%%", 100 * found[-1])
            return cells.select(*targets, "tokens", "weight")
        cells = cells.drop("off")


def _share(weight: str, dimension: str) -> Column:
    return F.sum(weight).over(Window.partitionBy(dimension))


def sample_scale(cells: DataFrame, share: float) -> float:
    """The tokens per unit of weight at which `cells`, none giving more than it has, give `share` of all tokens."""
    goal = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    scale, whole = 0.0, -1
    while True:
        # What cells that are kept whole cannot give is spread over the others, which may use up more of them.
        full = F.col("tokens") <= F.col("weight") * scale
        found = cells.agg(F.count_if(full), F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        if found[0] == whole or not found[2]:
            return scale
        whole, scale = found[0], (goal - (found[1] or 0)) / found[2]


def mixture(docs: DataFrame, exponent: float = 0.7, share: float = 0.5, text: str = "text") -> DataFrame:
    """(source, lang, topic, tokens, weight, probability): how much of each cell of `docs` is sampled."""
    sized = docs.select(*_groups(), text_topic(text).alias("topic"), _tokens(text).alias("n_tokens")).where("n_tokens > 0")
    cells = Scratch(docs.sparkSession, "cells").write(sized.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")))
    weights = rake(cells, {name: tempered_targets(cells, name, exponent) for name in DIMENSIONS})
    scale = sample_scale(weights, share)
    return weights.withColumn("probability", F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * scale))


def shares_reached(cells: DataFrame, exponent: float = 0.7) -> DataFrame:
    """(dimension, name, target, reached): token shares aimed at, and those expected of a sample by `mixture`.

    They differ where cells are kept whole and still give less than their part."""
    given = F.col("tokens") * F.col("probability")
    total = cells.agg(F.sum(given)).first()[0] or 1.0
    found = None
    for name in DIMENSIONS:
        reached = cells.groupBy(name).agg((F.sum(given) / total).alias("reached")).join(tempered_targets(cells, name, exponent), name)
        reached = reached.select(F.lit(name).alias("dimension"), F.col(name).alias("name"), "target", "reached")
        found = found.unionByName(reached) if found is not None else reached
    return found


def _groups() -> list[Column]:
    return [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("source", "lang")]


def _tokens(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("\\S+")).cast("long")


def mix_sources(docs: DataFrame, exponent: float = 0.7, share: float = 0.5, text: str = "text") -> DataFrame:
    """The sampled rows of `docs` with their topic, n_tokens, weight and probability.

    Targets are each dimension's tempered token shares. The sample holds about `share` of all
    tokens and repeats no document: a cell with less than its part is kept whole, and the others
    make up for it in proportion; `shares_reached` tells what that gives. Null sources and
    languages form a group of their own; texts without words are never sampled; rows that
    share a doc_id share their fate. Columns of `docs` with the added names are replaced."""
    docs = docs.drop("topic", "n_tokens", "weight", "probability")
    cells = mixture(docs, exponent, share, text)
    names = {name: free_name(f"cell_{name}", docs.columns) for name in DIMENSIONS}
    rates = cells.select(*(F.col(name).alias(other) for name, other in names.items()), "weight", "probability")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    marked = docs.withColumns({"topic": text_topic(text), "n_tokens": _tokens(text)})
    source, lang = _groups()
    same = (source == F.col(names["source"])) & (lang == F.col(names["lang"])) & (F.col("topic") == F.col(names["topic"]))
    kept = marked.where("n_tokens > 0").join(rates, same).where(drawn < F.col("probability"))
    return kept.select(*docs.columns, "topic", "n_tokens", "weight", "probability")
