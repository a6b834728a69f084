"""Mixing sources to target weights by temperature.

Source token shares are raised to an exponent and normalised. The exponent is
the one that meets a target entropy, or the smallest (flattest) that keeps
repetition within a limit. Each source then fills its token budget with whole
permutations of its documents, one block after another, and the start of one more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.sources.warehouse import stage

SECTIONS, SEARCHES = 16, 8  # exponents tried in one pass, and passes: exact to 2 ** -32


def word_count(text: str = "text") -> Column:
    """Visible words of a text, the default measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _search(low: float, high: float, too_low: Callable[[list[float]], list[bool]]) -> float:
    """The smallest exponent in [low, high] that isn't too low, trying several per pass."""
    if not too_low([low])[0]:
        return low
    for _ in range(SEARCHES):
        step = (high - low) / SECTIONS
        tried = [low + step * (i + 1) for i in range(SECTIONS)]
        first = next((i for i, low_yet in enumerate(too_low(tried)) if not low_yet), SECTIONS - 1)
        low, high = tried[first] - step, tried[first]
    return high


def temperature(sources: DataFrame, repeat_limit: float | None = None, entropy: float | None = None) -> float:
    """The exponent for ``sources`` (one row each, with ``share`` above 0).

    With ``repeat_limit``: no source is repeated more than that many times as
    often as the largest. With ``entropy`` (nats): the weights have that entropy,
    or the nearest that exponents from 0 to 8 reach.
    """
    def measure(exponents: list[float], of: Callable[[float], Column]) -> list[float]:
        return [x or 0.0 for x in sources.agg(*[of(e).alias(f"m{i}") for i, e in enumerate(exponents)]).first()]

    if entropy is None:
        limit = repeat_limit or 1.0
        repeats = lambda e: F.pow(F.max("share") / F.min("share"), F.lit(1 - e))
        return _search(0.0, 1.0, lambda tried: [m > limit * (1 + 1e-12) for m in measure(tried, repeats)])

    def disorder(e: float) -> Column:
        power, log = F.pow("share", F.lit(e)), F.log("share")
        return F.log(F.sum(power)) - e * F.sum(power * log) / F.sum(power)

    return _search(0.0, 8.0, lambda tried: [m > entropy for m in measure(tried, disorder)])


def mix_sources(docs: DataFrame, repeat_limit: float = 2.0, entropy: float | None = None, budget: int | None = None,
                tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """The documents of the mixture, with ``mix_block`` and ``mix_order``.

    Ordering by ``mix_order`` (0 to 1) spreads every source evenly over the
    mixture; block b of a source is its b-th permutation. ``budget`` is the total
    of ``tokens`` to draw; by default the least that uses every document at least
    once. A budget ends between documents, at most one short of its size. Rows
    with a null source form a source of their own; rows without tokens appear
    once per whole block. Rows that repeat a doc_id are drawn together.
    """
    size = word_count() if tokens is None else tokens
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id"), F.lit(-1)))
    light = stage(docs.select(named.alias("_source"), draw.alias("_draw"), size.alias("_tokens")), "sizes")

    sources = light.groupBy("_source").agg(F.sum("_tokens").alias("_size"), F.count("*").alias("_rows"))
    total = light.agg(F.sum("_tokens")).first()[0] or 1
    sources = stage(sources.withColumn("share", F.col("_size") / F.lit(float(total))), "sources")
    filled = sources.where("share > 0")
    exponent = temperature(filled, repeat_limit, entropy)
    power = F.pow("share", F.lit(exponent))
    scale = filled.agg(F.sum(power), F.max(F.col("_size") / power)).first()
    # Tokens per unit of weight: the budget's, or what the least repeated source needs for one whole block.
    unit = (budget / scale[0] if budget is not None else scale[1]) if scale[0] else 0.0
    quota = F.when(F.col("share") > 0, F.lit(unit) * power / F.col("_size")).otherwise(F.lit(1.0))
    sources = sources.withColumn("_repeats", F.round(quota, 9)).withColumn("_whole", F.floor("_repeats").cast("int"))

    cuts = _last_draws(light, sources)
    # Written down, its size is known, so Spark need not shuffle the documents by source when there are few sources.
    plan = stage(sources.join(cuts, "_source", "left").select("_source", "_repeats", "_whole", "_cut"), "plan")
    columns = [c for c in docs.columns if c not in ("mix_block", "mix_order")]
    rows = docs.select(*columns, named.alias("_source"), draw.alias("_draw")).join(plan, "_source")
    blocks = F.col("_whole") + F.when(F.col("_draw") <= F.col("_cut"), 1).otherwise(0)
    rows = rows.withColumn("_blocks", blocks).where("_blocks > 0").withColumn(
        "mix_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    # The last block is cut by _draw; whole blocks are each shuffled anew.
    place = F.when(F.col("mix_block") < F.col("_whole"), F.pmod(F.xxhash64("_draw", "mix_block"), F.lit(1 << 52)) / F.lit(float(1 << 52))).otherwise(
        (F.col("_draw") / F.lit(2.0 ** 64) + 0.5) * (F.col("_repeats") - F.col("_whole")))
    return rows.withColumn("mix_order", (F.col("mix_block") + place) / F.greatest("_repeats", F.lit(1e-9))).select(*columns, "mix_block", "mix_order")


def _last_draws(light: DataFrame, sources: DataFrame) -> DataFrame:
    """(_source, _cut): the largest draw that still fits into the source's last, partial block.

    Tokens are summed over slots of the draw first, and over single documents
    only in the slot where the budget ends; a source has about as many slots as a
    slot has documents.
    """
    part = sources.withColumn("_left", (F.col("_repeats") - F.col("_whole")) * F.col("_size")).where("_left > 0").select(
        "_source", "_left", F.ceil(F.sqrt("_rows")).alias("_slots"))
    slot = F.floor((F.col("_draw") / F.lit(2.0 ** 64) + 0.5) * F.col("_slots"))
    placed = light.join(part, "_source").withColumn("_slot", slot)
    order = Window.partitionBy("_source").orderBy("_slot")
    sums = placed.groupBy("_source", "_slot").agg(F.sum("_tokens").alias("_sum"), F.max("_draw").alias("_last")).withColumn(
        "_upto", F.sum("_sum").over(order))
    sums = stage(sums.join(part.select("_source", "_left"), "_source"), "slots")
    whole = sums.where("_upto <= _left").groupBy("_source").agg(F.max("_last").alias("_cut"))
    edge = sums.where("_upto > _left and _upto - _sum <= _left").select("_source", "_slot", (F.col("_upto") - F.col("_sum")).alias("_before"))
    within = Window.partitionBy("_source", "_slot").orderBy("_draw")
    last = placed.join(edge, ["_source", "_slot"]).withColumn("_upto", F.col("_before") + F.sum("_tokens").over(within)).where(
        "_upto <= _left").groupBy("_source").agg(F.max("_draw").alias("_cut"))
    return whole.unionByName(last).groupBy("_source").agg(F.max("_cut").alias("_cut"))
