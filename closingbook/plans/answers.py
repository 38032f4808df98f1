"""Answer jobs: blending, cross-sectional adjustment, template repair, submission, scoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbook.functions.arith import draw_integer, seeded_uniform
from closingbook.operators import postprocess, splits
from closingbook.operators.quantiles import grouped_medians, medians
from closingbook.plans.common import KEY, panel
from closingbook.session import job_path
from closingbook.sources.tables import (
    feed_rows, first_answer_per_row, parse_answer, read_table, template_answers,
)
from closingbook.spec import AUCTION

C = F.col


def ensemble_blend(spark: SparkSession, root: str) -> DataFrame:
    """Halving-weight blend of six stand-in predictions: the j-row wap returns in the session."""
    w = AUCTION.session_window()
    preds = {}
    for j in range(1, 7):
        prev = F.lag(C("wap"), j).over(w)
        ok = C("wap").isNotNull() & prev.isNotNull() & (prev != 0)
        preds[f"p{j}"] = F.when(ok, (F.try_divide(C("wap"), prev) - 1) * 10000).otherwise(F.lit(0.0))
    df = panel(spark, root).withColumns(preds)
    names = [f"p{j}" for j in range(1, 7)]
    return df.select(*KEY, *names, postprocess.blend(names).alias("blend"))


def demean_clip(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in prediction flag·imbalance/1e5, demeaned per tick and clipped to ±64."""
    df = panel(spark, root).withColumn(
        "p", C("imbalance_buy_sell_flag") * C("imbalance_size") / 100000)
    return postprocess.demean_clip(df, "p", "out").select(*KEY, "p", "out")


def clean_template(spark: SparkSession, root: str) -> DataFrame:
    """One parsed answer per template row_id (missing answers read as the default 1)."""
    return first_answer_per_row(template_answers(read_table(spark, root, "prediction_template"), 1.0))


def zero_sum_adjust(spark: SparkSession, root: str) -> DataFrame:
    answers = clean_template(spark, root)
    feed = feed_rows(read_table(spark, root, "feed_ticks")).select(
        "row_id", "date_id", "seconds_in_bucket", (C("bid_size") + C("ask_size")).alias("v"))
    rows = answers.join(feed, "row_id").filter(C("v").isNotNull())
    return postprocess.zero_sum(rows, "target", C("v")).select(
        "row_id", "date_id", "seconds_in_bucket", "adjusted")


def revealed_labels(spark: SparkSession, root: str) -> DataFrame:
    """One non-null revealed label per key, with its row_id."""
    labels = read_table(spark, root, "revealed_targets").filter(C("revealed_target").isNotNull())
    one = labels.groupBy("stock_id", "date_id", "seconds_in_bucket").agg(
        F.min("revealed_target").alias("label"))
    return one.withColumn("row_id", F.concat_ws("_", C("date_id").cast("string"),
                                                C("seconds_in_bucket").cast("string"),
                                                C("stock_id").cast("string")))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE, R² and pinball losses of the submitted answers per labelled day and overall."""
    pairs = clean_template(spark, root).join(revealed_labels(spark, root), "row_id") \
        .withColumn("e", C("label") - C("target"))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(C("e") * C("e")).alias("mse"),
        F.sum(C("e") * C("e")).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    ]
    for q in (0.1, 0.5, 0.9):
        aggs.append(F.avg(F.greatest(C("e") * q, C("e") * (q - 1))).alias(f"pinball_{int(q * 100)}"))
    out = pairs.rollup("date_id").agg(*aggs)
    r2 = F.when(C("_sst") == 0, F.lit(None).cast("double")).otherwise(1 - C("_sse") / C("_sst"))
    return out.select("date_id", "n", "mae", "mse", r2.alias("r2"),
                      "pinball_10", "pinball_50", "pinball_90")


def submission_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned answers as a headed CSV folder, read it back and check it."""
    answers = clean_template(spark, root).select("row_id", "target")
    path = job_path(spark, "submission_file", fresh=True)
    answers.write.option("header", True).csv(path)
    back = spark.read.schema("row_id string, target double").option("header", True).csv(path)
    fingerprint = [F.count(F.lit(1)), F.sum(F.xxhash64("row_id", "target").bitwiseAND(F.lit(0xFFFFFFF)))]
    if answers.agg(*fingerprint).first() != back.agg(*fingerprint).first():
        raise RuntimeError(f"submission read back from {path} differs from what was written")
    return back


def answer_stats(values: DataFrame, group: str) -> DataFrame:
    """Per group: count, median and sample std of parsed answers."""
    return values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.median("target").alias("m"),
                                     F.stddev_samp("target").alias("s"))


def earlier_answers(parsed: DataFrame, asked: DataFrame) -> DataFrame:
    """``batch_id, pn, pm, ps``: count, median and sample std of all ``parsed`` answers before each ``asked`` batch.

    Answers are counted by value in a segment tree over the batches: a node of level l covers 2^l of them. All
    batches before one are the nodes that the binary digits of its position name, one for each digit 1.
    """
    first, last = parsed.agg(F.min("batch_id"), F.max("batch_id")).first()
    first = first or 0
    levels = max((last or 0) - first + 1, 1).bit_length()
    place = C("batch_id") - first
    each = F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    nodes = parsed.groupBy("batch_id", "target").agg(F.count(F.lit(1)).alias("n")) \
        .select("target", "n", place.alias("place"), each.alias("level")) \
        .groupBy("level", F.expr("shiftright(place, level)").alias("node"), C("target").alias("value")).agg(F.sum("n").alias("n"))
    end = F.least(place, F.lit((last or 0) - first + 1))
    digits = asked.filter(place > 0).select("batch_id", end.alias("end"), each.alias("level")) \
        .filter("shiftright(end, level) % 2 = 1").selectExpr("batch_id", "level", "shiftright(end, level) - 1 as node")
    before = digits.join(nodes, ["level", "node"]).groupBy("batch_id", "value").agg(F.sum("n").alias("n"))
    moments = before.groupBy("batch_id").agg(
        F.sum("n").alias("pn"), F.sum(C("n") * C("value")).alias("s1"), F.sum(C("n") * C("value") * C("value")).alias("s2"))
    variance = (C("s2") - C("s1") * C("s1") / C("pn")) / (C("pn") - 1)
    middle = grouped_medians(before, ["batch_id"]).select("batch_id", C("median").alias("pm"))
    return moments.join(middle, "batch_id").select(
        "batch_id", "pn", "pm", F.when(C("pn") >= 2, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("ps"))


def repair_predictions(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fill unparseable answers with a seeded draw near the batch median.

    Statistics come from the row's batch when it has two parsed answers, else from
    all earlier batches, else from the panel's label.
    """
    raw = read_table(spark, root, "prediction_template").filter(C("row_id") != F.lit("row_id"))
    rows = raw.select("row_id", "batch_id", parse_answer(C("target")).alias("target"))
    parsed = rows.filter(C("target").isNotNull())
    own = answer_stats(parsed, "batch_id")
    # Only batches with fewer than two answers need those of the batches before.
    batches = rows.select("batch_id").distinct().join(own, "batch_id", "left")
    prior = earlier_answers(parsed, batches.filter(F.coalesce(C("n"), F.lit(0)) < 2).select("batch_id"))
    labels = panel(spark, root).select("target")
    label_mid, label_std = medians(labels, ["target"])["target"], labels.agg(F.stddev_samp("target")).first()[0]
    stats = batches.join(prior, "batch_id", "left").select(
        "batch_id",
        F.when(C("n") >= 2, C("m")).when(C("pn") >= 2, C("pm")).otherwise(F.lit(label_mid)).alias("m"),
        F.when(C("n") >= 2, C("s")).when(C("pn") >= 2, C("ps")).otherwise(F.lit(label_std)).alias("s"))
    out = rows.join(stats, "batch_id", "left")
    k = F.coalesce(draw_integer(F.ceil(C("m") - C("s")), F.floor(C("m") + C("s")),
                                seeded_uniform(seed, "row_id", salt=1)), F.lit(0))
    u = 1.1 + 0.8 * seeded_uniform(seed, "row_id", salt=2)
    return out.select("row_id", "batch_id", F.coalesce(C("target"), k + u).alias("target"),
                      C("target").isNull().alias("repaired"))


def baseline_constant(spark: SparkSession, root: str) -> DataFrame:
    """MAE of predicting 0 and the template default 1 on an 80/20 time split of labelled rows."""
    labelled = panel(spark, root).filter(C("target").isNotNull()).select(*KEY, "target")
    split = splits.split_by_ratio(labelled)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("target")).alias("mae_zero"),
        F.avg(F.abs(C("target") - 1)).alias("mae_one"))
