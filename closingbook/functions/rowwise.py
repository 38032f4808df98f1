"""Row-wise feature families as named column expressions.

Each builder returns an ordered ``{name: Column}`` mapping so callers can add
many families in one projection (one ``withColumns``, one generated code span)
instead of a loop of ``withColumn`` calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbook.functions.arith import (
    null_double,
    median_of_three,
    moments_from_central,
    pairs,
    safe_div,
    triples,
)
from closingbook.sources.schemas import PRICE_COLUMNS

C = F.col


def log_features(cols: list[str], floor: float = 1e-5) -> dict[str, Column]:
    """{c}_log = ln(1 + max(c, floor)); null stays null."""
    return {f"{c}_log": F.when(C(c).isNotNull(), F.log1p(F.greatest(C(c), F.lit(floor))))
            for c in cols}


def product_features(groups: list[list[str]]) -> dict[str, Column]:
    """Product of each group's non-null values, 1 when all are null; named a_b_c."""
    out = {}
    for g in groups:
        prod = F.lit(1.0)
        for c in g:
            prod = prod * F.coalesce(C(c).cast("double"), F.lit(1.0))
        out["_".join(g)] = prod
    return out


def subtract_features(pairs_: list[tuple[str, str]]) -> dict[str, Column]:
    return {f"{a}_minus_{b}": (C(a) - C(b)).cast("double") for a, b in pairs_}


def book_features() -> dict[str, Column]:
    bid, ask = C("bid_size"), C("ask_size")
    harmonic = (
        F.when(bid.isNull() | ask.isNull(), null_double())
        .when((bid == 0) | (ask == 0), F.lit(0.0))
        .otherwise(safe_div(F.lit(2.0), safe_div(F.lit(1.0), bid) + safe_div(F.lit(1.0), ask)))
    )
    return {
        "volume": ask + bid,
        "mid_price": (C("ask_price") + C("bid_price")) / 2,
        "liquidity_imbalance": safe_div(bid - ask, bid + ask),
        "matched_imbalance": safe_div(C("imbalance_size") - C("matched_size"),
                                      C("matched_size") + C("imbalance_size")),
        "size_imbalance": safe_div(bid, ask),
        "harmonic_imbalance": harmonic,
    }


def spread_features() -> dict[str, Column]:
    bid, ask = C("bid_size"), C("ask_size")
    spread = C("ask_price") - C("bid_price")
    liq = safe_div(bid - ask, bid + ask)
    return {
        "price_spread": spread,
        "price_pressure": C("imbalance_size") * spread,
        "market_urgency": spread * liq,
        "depth_pressure": (ask - bid) * (C("far_price") - C("near_price")),
        "spread_depth_ratio": safe_div(spread, bid + ask),
        "relative_spread": safe_div(spread, C("wap")),
    }


def micro_price() -> Column:
    """Each best price weighted by the opposite size; null when sizes sum to 0."""
    den = C("bid_size") + C("ask_size")
    num = C("bid_price") * C("ask_size") + C("ask_price") * C("bid_size")
    return F.when(den == 0, null_double()).otherwise(F.try_divide(num, den))


def notional_features() -> dict[str, Column]:
    bid, ask = C("bid_size"), C("ask_size")
    ask_x = C("ask_price") * ask
    bid_x = C("bid_price") * bid
    return {
        "ask_x_size": ask_x,
        "bid_x_size": bid_x,
        "ask_minus_bid": ask_x - bid_x,
        "mix_diff_price": safe_div(ask_x - bid_x, ask + bid),
        "wwap": safe_div(bid * C("bid_price") + ask * C("ask_price"), ask + bid),
        "imbalance_ratio": safe_div(C("imbalance_size"), C("matched_size")),
        "bid_size_over_ask_size": safe_div(bid, ask),
        "bid_price_over_ask_price": safe_div(C("bid_price"), C("ask_price")),
        "imb_s1": safe_div(bid - ask, bid + ask),
        "imb_s2": safe_div(C("imbalance_size") - C("matched_size"),
                           C("matched_size") + C("imbalance_size")),
    }


def pairwise_features(cols: list[str] = PRICE_COLUMNS) -> dict[str, Column]:
    """Per pair in list order: a−b and a·b as float, (a−b)/(a+b) as double."""
    out = {}
    for a, b in pairs(cols):
        out[f"{a}_minus_{b}"] = (C(a) - C(b)).cast("float")
        out[f"{a}_times_{b}"] = (C(a) * C(b)).cast("float")
        out[f"{a}_{b}_imb"] = safe_div(C(a) - C(b), C(a) + C(b))
    return out


def triplet_imbalance(cols: list[str]) -> dict[str, Column]:
    """(max − mid)/(mid − min) per three columns, mid chosen by comparison.

    Null when any input is null or when mid equals min.
    """
    out = {}
    for a, b, c in triples(cols):
        mx = F.greatest(C(a), C(b), C(c))
        mn = F.least(C(a), C(b), C(c))
        mid = median_of_three(C(a), C(b), C(c))
        any_null = C(a).isNull() | C(b).isNull() | C(c).isNull()
        out[f"{a}_{b}_{c}_imb2"] = (
            F.when(any_null | (mid == mn), null_double())
            .otherwise(F.try_divide(mx - mid, mid - mn))
        )
    return out


def triplet_imbalance_skipna(cols: list[str] = PRICE_COLUMNS) -> dict[str, Column]:
    """Null-skipping triple ratio: md = sum − min − max over the non-null values.

    With one null md is 0, so the ratio is −max/min; all null or md = min gives null.
    """
    out = {}
    for a, b, c in triples(cols):
        mx = F.greatest(C(a), C(b), C(c))
        mn = F.least(C(a), C(b), C(c))
        s = F.coalesce(C(a), F.lit(0.0)) + F.coalesce(C(b), F.lit(0.0)) + F.coalesce(C(c), F.lit(0.0))
        md = s - mn - mx
        out[f"{a}_{b}_{c}_imb2"] = (
            F.when(mx.isNull() | (md - mn == 0), null_double())
            .otherwise(F.try_divide(mx - md, md - mn))
        )
    return out


def row_moment_stages(groups: dict[str, list[str]]) -> tuple[dict[str, Column], dict[str, Column]]:
    """Two projections for all_{g}_mean/std/skew/kurt across each group's non-null values.

    Stage one adds the count and mean; stage two takes central moments around that
    mean (prices sit near 1, so powers of raw values would lose precision).
    """
    stage1, stage2 = {}, {}
    for g, cols in groups.items():
        n = sum((F.when(C(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
        s = sum((F.coalesce(C(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
        stage1[f"_n_{g}"] = n
        # A rounded mean would give equal values a spread of their own.
        low, high = F.least(*map(C, cols)), F.greatest(*map(C, cols))
        stage1[f"all_{g}_mean"] = F.when(low == high, high.cast("double")).when(n > 0, s / n)
    for g, cols in groups.items():
        n = C(f"_n_{g}")
        mean = C(f"all_{g}_mean")

        dev = {c: C(c) - mean for c in cols}
        # Powers by multiplication: exact for squares and much cheaper than pow().
        powers = {2: lambda d: d * d, 3: lambda d: d * d * d, 4: lambda d: (d * d) * (d * d)}

        def central(k):
            return sum((F.coalesce(powers[k](dev[c]), F.lit(0.0)) for c in cols), F.lit(0.0)) / n

        m = moments_from_central(n, central(2), central(3), central(4))
        stage2[f"all_{g}_std"] = F.sqrt(m["var"])
        stage2[f"all_{g}_skew"] = m["skew"]
        stage2[f"all_{g}_kurt"] = m["kurt"]
    return stage1, stage2


def clock_features(session: str = "date_id", tick: str = "seconds_in_bucket") -> dict[str, Column]:
    d, t = C(session), C(tick)
    return {
        "dow": F.pmod(d, F.lit(5)).cast("int"),
        "seconds": F.pmod(t, F.lit(60)).cast("int"),
        "minute": F.floor(t / 60).cast("int"),
        "time_to_market_close": (F.lit(540) - t).cast("int"),
        "running_second": (d * 600 + t).cast("int"),
    }


def day_offset_timestamp(base: dt.datetime, days: Column, seconds: Column) -> Column:
    """base + days + seconds as a timestamp without time zone."""
    return (
        F.lit(base.isoformat(sep=" ")).cast("timestamp_ntz")
        + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    )


def clock_bucket(base_date: dt.date, start: dt.time, last: dt.time,
                 session: str = "date_id", tick: str = "seconds_in_bucket",
                 step: int = 10) -> Column:
    """Start time plus the tick floored to ``step`` seconds, capped at ``last``."""
    open_ts = dt.datetime.combine(base_date, start)
    close_offset = (dt.datetime.combine(base_date, last) - open_ts).total_seconds()
    floored = F.floor(C(tick) / step) * step
    return day_offset_timestamp(open_ts, C(session), F.least(floored, F.lit(int(close_offset))))
