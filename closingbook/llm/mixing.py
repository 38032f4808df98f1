"""Mixing sources: token weights raked to target shares, and documents sampled by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from closingbook.llm.shared import stored

MARGINS = ("source", "lang", "topic")
MISSING = "(none)"


def text_topic(text: str = "text") -> Column:
    """A coarse topic from marks in the text: listings, legal notices, contact data (also redacted) or prose."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (F.when(body.contains(" | "), "listing").when(body.contains("icense"), "notice")
            .when(body.contains("@") | body.contains("[EMAIL]"), "contact").otherwise("prose"))


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """``margin, target``: each value's share of all tokens, raised to ``power`` and summing to 1 again."""
    own = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    total = own.agg(F.sum("target")).first()[0] or 1.0
    return own.select(margin, (F.col("target") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, max_rounds: int = 50) -> DataFrame:
    """Fit ``weight`` so that its sums over every margin of ``cells`` have the target shares.

    Iterative proportional fitting: each margin in turn scales the weights to its target, until the shares
    are within ``tolerance`` of all targets. Targets that contradict each other end after ``max_rounds``. Each scaling
    is a sum per value and a join, so the table of cells stays on the executors. Values without a target
    get weight 0.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    targets = {margin: stored(target) for margin, target in targets.items()}
    for _ in range(max_rounds):
        worst = []
        for margin, target in targets.items():
            sums = fitted.groupBy(margin).agg(F.sum("weight").alias("now"))
            scale = target.join(sums, margin).select(
                margin, F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0).alias("scale"))
            fitted = fitted.join(scale, margin, "left").withColumn("weight", F.col("weight") * F.coalesce("scale", F.lit(0.0)))
            worst.append(f"{margin}_scale")
            fitted = fitted.withColumnRenamed("scale", worst[-1])
        fitted = stored(fitted)
        off = fitted.agg(*(F.max(F.abs(F.col(c) - 1)) for c in worst)).first()
        fitted = fitted.drop(*worst)
        if max((x or 0.0) for x in off) <= tolerance:
            break
    return fitted


def _rate(cells: DataFrame, budget: float) -> float:
    """The factor that turns weights per token, cut at 1, into probabilities that keep ``budget`` of all tokens."""
    per_token, tokens = F.col("weight") / F.col("tokens"), F.sum("tokens")
    low, high = cells.filter("weight > 0").agg(F.min(1 / per_token), F.max(1 / per_token)).first()
    if low is None:
        return 0.0
    low *= budget
    for _ in range(3):
        tries = [low * (high / low) ** (i / 32) for i in range(33)]
        kept = cells.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), per_token * t)) / tokens for t in tries)).first()
        at = next((i for i, share in enumerate(kept) if share >= budget), 32)
        low, high = tries[max(at - 1, 0)], tries[at]
    return high


def mix(docs: DataFrame, topic: Column, power: float = 0.7, budget: float = 0.6, seed: int = 11,
        targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sample documents so that source, language and topic approach their target shares of tokens.

    Returns for every row of ``docs(doc_id, text, source, lang)``: ``doc_id``, the three values, ``tokens`` (words between
    spaces, at least 1), ``probability``, ``sampled`` and ``weight``, by which a sampled document counts so that the
    weighted shares meet the targets even where a group has too few documents. Without ``targets``
    (``value, target`` per margin) shares are flattened by ``power``. The draw depends on doc_id and ``seed`` alone.
    Missing values form a group of their own, and null texts count one token.
    """
    words = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    known = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in ("source", "lang")]
    slim = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *known, topic.alias("topic"),
                              F.coalesce(words, F.lit(1)).cast("long").alias("tokens")))
    cells = stored(slim.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    fitted = rake(cells, targets or {m: tempered_targets(cells, m, power) for m in MARGINS})
    ratio = F.col("weight") / F.col("tokens")
    chances = stored(fitted.select(*MARGINS, ratio.alias("ratio"),
                                   F.least(F.lit(1.0), ratio * _rate(fitted, budget)).alias("probability")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chance = F.col("probability")
    return slim.join(chances, list(MARGINS)).select(
        "doc_id", *MARGINS, "tokens", chance.alias("probability"), (draw < chance).alias("sampled"),
        F.when(chance > 0, F.col("ratio") / chance).otherwise(0.0).alias("weight"))
