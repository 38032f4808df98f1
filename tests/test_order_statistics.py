"""Medians by group, statistics of earlier batches and fitted exponents against plain versions."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest

from closingbook.operators.quantiles import medians_by
from closingbook.plans.answers import earlier_answers


def test_medians_by_group_skip_nulls(spark):
    draw = random.Random(5)
    # One group has most rows, with many equal values.
    rows = [(draw.choice([1, 1, 1, 2, 3]), float(draw.randint(0, 9)), draw.choice([None, draw.random()])) for _ in range(500)]
    rows += [(4, None, None), (5, 2.0, None)]
    got = {r.k: (r.a, r.b) for r in medians_by(spark.createDataFrame(rows, "k long, a double, b double").repartition(7), "k", ["a", "b"]).collect()}
    want = {}
    for k in (1, 2, 3, 5):
        columns = [[r[i] for r in rows if r[0] == k and r[i] is not None] for i in (1, 2)]
        want[k] = tuple(statistics.median(c) if c else None for c in columns)
    assert got == want


def test_earlier_batches(spark):
    draw = random.Random(6)
    answers = [(b, float(draw.randint(0, 20))) for b in range(3, 40) if b % 5 for _ in range(draw.randint(1, 4))]
    asked = [3, 4, 5, 10, 19, 36, 39, 40, 77]
    parsed = spark.createDataFrame(answers, "batch_id long, target double")
    got = {r.batch_id: r for r in earlier_answers(parsed, spark.createDataFrame([(b,) for b in asked], "batch_id long")).collect()}
    for b in asked:
        before = [v for at, v in answers if at < b]
        if not before:
            assert b not in got
            continue
        assert (got[b].pn, got[b].pm) == (len(before), statistics.median(before))
        assert got[b].ps == (pytest.approx(statistics.stdev(before)) if len(before) > 1 else None)
