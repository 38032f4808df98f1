"""Sequence scores equal a step-by-step computation with plain numbers."""

from __future__ import annotations

import json
import math
import random

import pytest

from closingbook.ml.recurrent import Network
from closingbook.plans.sequences import sequence_model_score


def made_up_network(units: int, inputs: int) -> dict:
    draw = random.Random(3)

    def table(*sizes):
        return [table(*sizes[1:]) for _ in range(sizes[0])] if sizes else draw.uniform(-1, 1)

    return {"input_weights": table(3, units, inputs), "state_weights": table(3, units, units), "biases": table(3, units), "readout": table(units)}


def plain_score(net: dict, steps: list[list[float]]) -> float:
    units = range(len(net["readout"]))
    h = [0.0 for _ in units]
    for x in steps:
        def part(g, i, scale=1.0):
            own = sum(w * v for w, v in zip(net["input_weights"][g][i], x)) + net["biases"][g][i]
            return own + scale * sum(u * v for u, v in zip(net["state_weights"][g][i], h))
        z = [1 / (1 + math.exp(-part(0, i))) for i in units]
        r = [1 / (1 + math.exp(-part(1, i))) for i in units]
        c = [math.tanh(part(2, i, r[i])) for i in units]
        h = [z[i] * h[i] + (1 - z[i]) * c[i] for i in units]
    return sum(v * w for v, w in zip(h, net["readout"]))


def test_every_feed_row_is_scored_on_its_day_so_far(spark, sf0001, tmp_path):
    net = made_up_network(2, 3)
    (tmp_path / "network.json").write_text(json.dumps(net))
    got = {r.row_id: r.prediction for r in sequence_model_score(spark, sf0001, str(tmp_path / "network.json")).collect()}
    first = {}
    for r in spark.read.parquet(f"{sf0001}/feed_ticks.parquet").orderBy("arrived_at").collect():
        first.setdefault(r.row_id, r)
    assert got.keys() == first.keys()

    def number(v):
        return v if v is not None and math.isfinite(v) else 0.0

    days = {}
    for r in sorted(first.values(), key=lambda r: (r.seconds_in_bucket, r.row_id)):
        seen = days.setdefault((r.stock_id, r.date_id), [])
        seen.append([number(r.imbalance_buy_sell_flag), *(number(None if v is None else 1000 * (v - 1)) for v in (r.wap, r.reference_price))])
        steps = [[0.0] * 3] * (60 - len(seen)) + seen[-60:]
        assert got[r.row_id] == pytest.approx(plain_score(net, steps), rel=1e-9, abs=1e-12)


def test_a_network_with_missing_or_unequal_parts_is_refused():
    net = made_up_network(2, 3)
    with pytest.raises(ValueError, match="lacks readout"):
        Network(json.dumps({k: v for k, v in net.items() if k != "readout"}))
    with pytest.raises(ValueError, match="number of units"):
        Network(json.dumps(net | {"readout": [1.0]}))
