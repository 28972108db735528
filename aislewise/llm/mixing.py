"""Mixing sources towards target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources equal)
and 1 (as they are). The exponent is found by bisection, and the weights become numbers of copies:
whole passes over a source, plus a part of one more pass in a fixed random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aislewise.llm.staging import unused, written

BLOCKS = 4096
MAX_PASSES = 2.0
GRID = 16
ROUNDS = 5


def token_estimate(text: Column) -> Column:
    """Number of words, by runs of letters and digits or other visible characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, source_col: str = "source", tokens_col: str = "n_tokens") -> DataFrame:
    """Tokens per source and its share of all; sources without tokens are left out."""
    sizes = written(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(tokens_col).alias("tokens"))
                    .where("tokens > 0"), "source-sizes")
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    return sizes.withColumn("share", F.col("tokens") / F.lit(max(total, 1)))


def find_exponent(sizes: DataFrame, target_entropy: float | None = None,
                  max_passes: float | None = MAX_PASSES) -> float:
    """The exponent that meets the target.

    With ``target_entropy`` (in nats) the weights' entropy comes as near to it as exponents from 0
    to 1 allow. With ``max_passes`` sources are as equal as can be while, at one pass over the
    least repeated source, none is repeated more often than that. With both, the larger exponent
    holds. Every round measures ``GRID`` exponents at once over all sources and keeps the interval
    where the target lies, so only as many numbers reach the driver.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        raised = sizes.select("share", F.posexplode(F.array(*map(F.lit, tried)))).withColumn(
            "raised", F.pow("share", "col"))
        # Entropy of w = r / R is log R - sum(r log r) / R; passes are w / share up to a factor.
        measured = {r.pos: r for r in raised.groupBy("pos").agg(
            F.sum("raised").alias("all"), F.sum(F.col("raised") * F.log("raised")).alias("logs"),
            (F.max(F.col("raised") / F.col("share")) / F.min(F.col("raised") / F.col("share"))).alias("spread")
        ).collect()}
        if not measured:
            return 1.0

        def too_flat(k: int) -> bool:
            row = measured[k]
            entropy = math.log(row["all"]) - row["logs"] / row["all"]
            return (target_entropy is not None and entropy > target_entropy
                    or max_passes is not None and row["spread"] > max_passes)

        fits = next((k for k in range(GRID + 1) if not too_flat(k)), GRID)
        low, high = tried[max(fits - 1, 0)], tried[fits]
    return high


def _draw(id_col: str, seed: int) -> Column:
    """A fixed random place of a document in its source's order, from 0 to 2^63 - 1."""
    return F.xxhash64(F.lit(seed), id_col).bitwiseAND(F.lit((1 << 63) - 1))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                tokens_col: str = "n_tokens", budget: int | None = None,
                target_entropy: float | None = None, max_passes: float | None = MAX_PASSES,
                seed: int = 0) -> DataFrame:
    """One row per source: ``source``, ``weight``, whole ``passes``, and ``cut``, the last place
    in the source's random order that gets one copy more.

    Places fall into ``BLOCKS`` blocks. Block totals show in which block a source's quota ends, and
    only that block's documents are summed one by one, so a source may be of any size.
    """
    rows = written(docs.select(F.col(source_col).alias("source"), F.col(tokens_col).alias("tokens"),
                               _draw(id_col, seed).alias("draw")), "mix-rows")
    width = (1 << 63) // BLOCKS
    rows = rows.withColumn("block", F.floor(F.col("draw") / F.lit(float(width))).cast("long"))
    sizes = source_sizes(rows, "source", "tokens")
    raised = sizes.withColumn("raised", F.pow("share", F.lit(find_exponent(sizes, target_entropy, max_passes))))
    sums = raised.agg(F.sum("raised").alias("all"), F.max(F.col("tokens") / F.col("raised")).alias("keep_all")).first()
    if sums["all"] is None:
        scale = 0.0
    else:
        scale = sums["keep_all"] if budget is None else budget / sums["all"]
    # The small addition keeps whole passes whole when the division falls just short.
    passes = F.col("raised") * F.lit(scale) / F.col("tokens") + 1e-9
    plan = written(raised.select(
        "source", (F.col("raised") / F.lit(sums["all"] or 1.0)).alias("weight"),
        F.floor(passes).cast("int").alias("passes"),
        ((passes - F.floor(passes)) * F.col("tokens")).alias("rest")), "mix-plan")

    upto = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, 0)
    ends = (rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
            .withColumn("upto", F.sum("tokens").over(upto)).alias("b")
            .join(plan.alias("p"), F.expr("b.source <=> p.source and rest < upto and rest >= upto - tokens"))
            .select(F.col("b.source").alias("source"), "block", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    inside = W.partitionBy("r.source").orderBy("draw").rangeBetween(W.unboundedPreceding, 0)
    cuts = (rows.alias("r").join(ends.alias("e"), F.expr("r.source <=> e.source and r.block = e.block"))
            .withColumn("sum", F.sum("tokens").over(inside))
            .groupBy(F.col("r.source").alias("source"))
            .agg(F.max(F.expr("if(sum - tokens / 2 < left, draw, null)")).alias("last"),
                 F.min(F.col("r.block") * F.lit(width) - 1).alias("block_start")))
    cut = F.coalesce("last", "block_start", F.lit(-1)).alias("cut")
    # Written, so its true size decides how documents are joined with it.
    return written(plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left")
                   .select("p.source", "weight", "passes", cut), "mix-cuts")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                tokens_col: str = "n_tokens", budget: int | None = None, seed: int = 0,
                **target) -> DataFrame:
    """Add ``weight``, that of the document's source, and ``copies``, how often the document enters
    the mixture, to all rows.

    A source with weight w gets w times ``budget`` tokens: each document once per whole pass, and
    once more if its place in the source's random order, fixed by ``seed``, comes before the quota
    ends. Without a budget the mixture is the smallest that keeps every document. ``target`` takes
    ``target_entropy`` and ``max_passes`` as in ``find_exponent``. Null is a source of its own; rows
    that share an id get as many copies each; a source without any tokens has weight null and is
    kept once if there is no budget, else left out. Columns of ``docs`` named like the new ones stay, and
    the new ones then end in an underscore.
    """
    found = unused(docs, "plan")
    plan = mixing_plan(docs, id_col, source_col, tokens_col, budget, seed=seed, **target)
    plan = plan.select(F.struct(*plan.columns).alias(found))
    copies = plan[found]["passes"] + (_draw(id_col, seed) <= plan[found]["cut"]).cast("int")
    return (docs.join(plan, docs[source_col].eqNullSafe(plan[found]["source"]), "left")
            .select(*(docs[c] for c in docs.columns), plan[found]["weight"].alias(unused(docs, "weight")),
                    F.coalesce(copies, F.lit(1 if budget is None else 0)).alias(unused(docs, "copies"))))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixture itself: whole rows, each as often as its source's weight asks for."""
    kept = docs.select(F.struct(*docs.columns).alias("_row"), F.col(id_col).alias("_id"),
                       F.col(options.pop("source_col", "source")).alias("_from"),
                       token_estimate(F.col(text_col)).alias("_tokens"))
    copies = mix_sources(kept, "_id", "_from", "_tokens", **options)
    return copies.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
