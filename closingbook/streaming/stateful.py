"""Keyed per-stock state for the live feed (``applyInPandasWithState``).

Each stock's state is small and bounded: the last few rows a feature looks back
on, plus running aggregates (last non-null values, sums and counts). A micro-batch
hands each stock its new rows; they are deduplicated by row_id (earliest arrival),
checked for lateness, appended to the series and featurised from the state alone.

Lateness: a feed row is late when a row of the same stock with a later
(date_id, seconds_in_bucket) came in a smaller batch_id. Rows are processed in
(batch_id, key) order, so that is a comparison with the largest key of the
stock's earlier batches. Late rows and redelivered copies are emitted with their
status so the sink can count them; only kept rows carry features.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEY_SCALE = 1000  # seconds_in_bucket < 1000, so date·1000 + second orders ticks


def _num(v):
    if v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def _ratio_change(x, prev):
    if x is None or prev is None:
        return None
    if prev == 0:
        return None if x == 0 else 0.0
    return x / prev - 1


# ---------------------------------------------------------------- per-kind feature steps

def _tail_step(st, row, out):
    """Shift, forward-filled return, difference and rolling mean of differences, 10 rows back."""
    buf = st["buf"]  # [[matched_size, reference_price forward-filled, bid_price, bid diff 10]]
    ref = _num(row["reference_price"])
    ref_ff = ref if ref is not None else st.get("last_ref")
    matched, bid = _num(row["matched_size"]), _num(row["bid_price"])
    back = buf[-10] if len(buf) >= 10 else None
    out["matched_size_shift_10"] = back[0] if back else None
    out["reference_price_ret_10"] = _ratio_change(ref_ff, back[1]) if back else None
    diff = (bid - back[2]) if back and bid is not None and back[2] is not None else None
    out["bid_price_diff_10"] = diff
    diffs = [b[3] for b in buf[-9:]] + [diff]
    full = len(buf) >= 9 and all(d is not None for d in diffs)
    out["rolling_diff_bid_price_10"] = float(np.mean(diffs)) if full else None
    buf.append([matched, ref_ff, bid, diff])
    del buf[:-19]
    st["last_ref"] = ref_ff


def _running_step(st, row, out):
    wap, far = _num(row["wap"]), _num(row["far_price"])
    out["wap_lag_1"] = st.get("last_wap")
    if far is not None:
        st["last_far"] = far
    out["far_price_ffill"] = st.get("last_far")
    if wap is not None:
        st["sum"] = st.get("sum", 0.0) + wap
        st["cnt"] = st.get("cnt", 0) + 1
    out["wap_expanding_mean"] = st["sum"] / st["cnt"] if st.get("cnt") else None
    st["last_wap"] = wap


def _session_step(st, row, out):
    day = int(row["date_id"])
    if st.get("day") != day:
        st.update({"day": day, "has_prev": False, "prev": None, "sum": 0.0, "cnt": 0})
    wap = _num(row["wap"])
    prev = st["prev"] if st["has_prev"] else None
    out["wap_lag_1"] = prev if prev is not None else 1.0
    out["wap_diff"] = (wap - prev) if wap is not None and prev is not None else 0.0
    out["wap_rolling_mean2"] = (wap + prev) / 2 if wap is not None and prev is not None else 1.0
    if wap is not None:
        st["sum"] += wap
        st["cnt"] += 1
    out["wap_expanding_mean"] = st["sum"] / st["cnt"] if st["cnt"] else 1.0
    st["has_prev"], st["prev"] = True, wap


def _padded_pstd(values, first, total, w):
    window = values[-w:]
    if total < w:
        window = [first] * (w - total) + window
    if any(v is None for v in window):
        return None
    return float(np.std(np.asarray(window, dtype=float)))


def _rolling_std_step(st, row, out):
    bid, ask = _num(row["bid_size"]), _num(row["ask_size"])
    if st.get("n", 0) == 0:
        st["first"] = [bid, ask]
    st["n"] = st.get("n", 0) + 1
    buf = st.setdefault("buf", [])
    buf.append([bid, ask])
    del buf[:-30]
    for j, c in enumerate(("bid_size", "ask_size")):
        series = [b[j] for b in buf]
        for w in (5, 10, 30):
            out[f"{c}_pstd_{w}"] = _padded_pstd(series, st["first"][j], st["n"], w)


KINDS = {
    "tail": (_tail_step, ["matched_size_shift_10", "reference_price_ret_10", "bid_price_diff_10",
                          "rolling_diff_bid_price_10"]),
    "running": (_running_step, ["wap_lag_1", "far_price_ffill", "wap_expanding_mean"]),
    "session": (_session_step, ["wap_lag_1", "wap_diff", "wap_rolling_mean2", "wap_expanding_mean"]),
    "rolling_std": (_rolling_std_step, [f"{c}_pstd_{w}" for c in ("bid_size", "ask_size") for w in (5, 10, 30)]),
}

OUTPUT_PREFIX = "row_id string, stock_id bigint, date_id int, seconds_in_bucket int, batch_id bigint, status string"
STATE_SCHEMA = "state string"


def output_schema(kind: str) -> str:
    return OUTPUT_PREFIX + "".join(f", {c} double" for c in KINDS[kind][1])


def processor(kind: str, expire_after_ms: int | None = None):
    """The state function of one kind of per-stock feature.

    With ``expire_after_ms`` the state is dropped once the event-time watermark
    passes that long after the stock's latest arrival.
    """
    step, feature_cols = KINDS[kind]

    def process(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            # The stock's day is over and no row came since: its state expires.
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            st = json.loads(state.get[0])
        else:
            init = pdf["_init"].dropna() if "_init" in pdf.columns else pd.Series([], dtype=object)
            st = json.loads(init.iloc[0]) if len(init) else {}
            st.setdefault("buf", [])
            st.update({"max_before": -1, "max_cur": -1, "cur_batch": None})
        pdf = pdf.sort_values(["arrived_at", "batch_id"], kind="mergesort").drop_duplicates("row_id")
        pdf["_key"] = pdf["date_id"].astype("int64") * KEY_SCALE + pdf["seconds_in_bucket"].astype("int64")
        pdf = pdf.sort_values(["batch_id", "_key"], kind="mergesort")
        # The ticks kept so far, one bit per second of each day: tells a redelivered copy from a late row.
        seen = {int(day): int(bits, 16) for day, bits in st.get("seen", {}).items()}
        rows = []
        for rec in pdf.to_dict("records"):
            b = int(rec["batch_id"])
            if st["cur_batch"] is None:
                st["cur_batch"] = b
            elif b > st["cur_batch"]:
                st["max_before"] = max(st["max_before"], st["max_cur"])
                st["cur_batch"], st["max_cur"] = b, -1
            out = {"row_id": rec["row_id"], "stock_id": int(rec["stock_id"]), "date_id": int(rec["date_id"]),
                   "seconds_in_bucket": int(rec["seconds_in_bucket"]), "batch_id": b}
            limit = st["max_before"] if b >= st["cur_batch"] else max(st["max_before"], st["max_cur"])
            if seen.get(out["date_id"], 0) >> out["seconds_in_bucket"] & 1:
                out["status"] = "redelivered"
            elif rec["_key"] <= limit:
                out["status"] = "late"
            else:
                out["status"] = "kept"
                step(st, rec, out)
                st["max_cur"] = max(st["max_cur"], int(rec["_key"]))
                seen[out["date_id"]] = seen.get(out["date_id"], 0) | 1 << out["seconds_in_bucket"]
            rows.append(out)
        st["seen"] = {str(day): format(bits, "x") for day, bits in seen.items()}
        state.update((json.dumps(st),))
        if expire_after_ms is not None:
            last_ms = int(pd.Timestamp(pdf["arrived_at"].max()).value // 1_000_000)
            state.setTimeoutTimestamp(last_ms + expire_after_ms)
        frame = pd.DataFrame(rows)
        for c in feature_cols:
            if c not in frame.columns:
                frame[c] = None
        yield frame[["row_id", "stock_id", "date_id", "seconds_in_bucket", "batch_id", "status", *feature_cols]]

    return process


DAY_MS = 24 * 3600 * 1000


def apply_state(stream, kind: str, expire_after_day: bool = False):
    """Group the feed stream by stock and run the kind's state function.

    Session state expires by event time: a one-day watermark on arrival time, and
    a timeout a day after the stock's latest row, so a finished day's state does not
    outlive it. Other kinds keep their bounded state for the whole feed.
    """
    if expire_after_day:
        return stream.withWatermark("arrived_at", "1 day").groupBy("stock_id").applyInPandasWithState(
            processor(kind, DAY_MS), output_schema(kind), STATE_SCHEMA, "append",
            GroupStateTimeout.EventTimeTimeout)
    return stream.groupBy("stock_id").applyInPandasWithState(
        processor(kind), output_schema(kind), STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
