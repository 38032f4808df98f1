"""Window operators over the entity, session and cross-section scopes.

Frames count rows, not time, as the models expect. Every operator takes a
``PanelSpec`` and a scope so the same code serves any panel. Expressions that
share a window spec are added in one projection so Catalyst plans a single
Window node per (partition, order) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbook.functions.arith import null_double, safe_div
from closingbook.spec import AUCTION, PanelSpec

C = F.col
UNBOUNDED = Window.unboundedPreceding
#: Entities of one tick that are ordered together.
BLOCK = 1024


def lag_values(df: DataFrame, cols: list[str], shifts: list[int], spec: PanelSpec = AUCTION,
               scope: str = "session", default: dict[str, float] | float | None = None,
               template: str = "{c}_lag_{k}") -> DataFrame:
    """{c}_lag_{k}: the value k rows earlier in the scope.

    With a default, both missing history and lagged nulls take it; ``lag``'s own
    default argument would miss the lagged nulls.
    """
    w = spec.scope_window(scope)
    out = {}
    for c in cols:
        for k in shifts:
            lagged = F.lag(C(c), k).over(w)
            d = default.get(c) if isinstance(default, dict) else default
            out[template.format(c=c, k=k)] = F.coalesce(lagged, F.lit(d)) if d is not None else lagged
    return df.withColumns(out)


def lag_forward_filled(df: DataFrame, cols: list[str], n_lags: int, spec: PanelSpec = AUCTION,
                       template: str = "{c}_lag{n}") -> DataFrame:
    """{c}_lag{n}: last non-null value among rows at least n rows earlier (entity scope)."""
    base = spec.entity_window()
    out = {}
    for c in cols:
        for n in range(1, n_lags + 1):
            out[template.format(c=c, n=n)] = F.last(C(c), ignorenulls=True).over(
                base.rowsBetween(UNBOUNDED, -n))
    return df.withColumns(out)


def tick_positions(df: DataFrame, spec: PanelSpec = AUCTION) -> DataFrame:
    """Adds ``_at``, the 1-based place of a row by entity within its tick.

    A tick holds any number of entities, so they are ranked in blocks of BLOCK ids, and each block starts
    after the counted rows of the blocks before it.
    """
    tick = [spec.session, spec.tick]
    blocked = df.withColumn("_block", F.floor(C(spec.entity) / BLOCK))
    earlier = Window.partitionBy(*tick).orderBy("_block").rowsBetween(UNBOUNDED, -1)
    starts = blocked.groupBy(*tick, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        *tick, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(*tick, "_block").orderBy(spec.entity))
    return blocked.withColumn("_rank", rank).join(starts, [*tick, "_block"]) \
        .withColumn("_at", C("_start") + C("_rank")).drop("_block", "_rank", "_start")


def lag_cross_section(df: DataFrame, cols: list[str], shifts: list[int],
                      spec: PanelSpec = AUCTION) -> DataFrame:
    """Values of the preceding entities (by id) within the same tick.

    Ticks are cut into runs of BLOCK rows; each run also gets the last rows of the run before it.
    """
    tick, reach = [spec.session, spec.tick], max(shifts)
    place = C("_at") - 1
    runs = F.when(place % BLOCK >= BLOCK - reach, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = tick_positions(df, spec).withColumn("_ahead", F.explode(runs)) \
        .withColumn("_run", F.floor(place / BLOCK) + C("_ahead"))
    w = Window.partitionBy(*tick, "_run").orderBy("_at")
    lagged = spread.withColumns({f"{c}_lag_{k}": F.lag(C(c), k).over(w) for c in cols for k in shifts})
    return lagged.filter(C("_ahead") == 0).drop("_at", "_ahead", "_run")


def diff_filled(df: DataFrame, cols: list[str], orders: int = 2, spec: PanelSpec = AUCTION,
                scope: str = "session") -> DataFrame:
    """{c}_diff, {c}_diff_diff, ...: row differences with nulls set to 0 between orders."""
    w = spec.scope_window(scope)
    current = list(cols)
    for _ in range(orders):
        nxt = {f"{c}_diff": F.coalesce(C(c) - F.lag(C(c), 1).over(w), F.lit(0.0)) for c in current}
        df = df.withColumns(nxt)
        current = list(nxt)
    return df


def diff_k(df: DataFrame, cols: list[str], shifts: list[int], spec: PanelSpec = AUCTION,
           scope: str = "entity", template: str = "{c}_diff_{k}") -> DataFrame:
    """{c}_diff_{k} = c − c k rows earlier; null if either is missing."""
    w = spec.scope_window(scope)
    return df.withColumns({template.format(c=c, k=k): C(c) - F.lag(C(c), k).over(w)
                           for c in cols for k in shifts})


def relative_change(x: Column, prev: Column) -> Column:
    """x/prev − 1; earlier 0 gives null when x is 0, else 0."""
    return (
        F.when(x.isNull() | prev.isNull(), null_double())
        .when(prev == 0, F.when(x == 0, null_double()).otherwise(F.lit(0.0)))
        .otherwise(F.try_divide(x.cast("double"), prev.cast("double")) - 1)
    )


def forward_filled(df: DataFrame, cols: list[str], spec: PanelSpec = AUCTION,
                   scope: str = "entity", template: str = "{c}") -> DataFrame:
    """Last non-null value so far in the scope; leading nulls stay."""
    w = spec.scope_window(scope).rowsBetween(UNBOUNDED, 0)
    return df.withColumns({template.format(c=c): F.last(C(c), ignorenulls=True).over(w) for c in cols})


def backward_filled(df: DataFrame, cols: list[str], spec: PanelSpec = AUCTION,
                    scope: str = "entity") -> DataFrame:
    """Next non-null value later in the scope; trailing nulls stay.

    A running ``last`` over the reversed order avoids Spark's re-scanning
    unbounded-following frame.
    """
    parts = [spec.entity] if scope == "entity" else [spec.entity, spec.session]
    order = ([F.col(spec.session).desc()] if scope == "entity" else []) + [F.col(spec.tick).desc()]
    w = Window.partitionBy(*parts).orderBy(*order).rowsBetween(UNBOUNDED, 0)
    return df.withColumns({c: F.last(C(c), ignorenulls=True).over(w) for c in cols})


def pct_change(df: DataFrame, cols: list[str], shifts: list[int], spec: PanelSpec = AUCTION,
               template: str = "{c}_ret_{k}") -> DataFrame:
    """{c}_ret_{k} on forward-filled values along the entity series."""
    w = spec.entity_window()
    filled = {f"_ff_{c}": F.last(C(c), ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0))
              for c in cols}
    df = df.withColumns(filled)
    out = {template.format(c=c, k=k): relative_change(C(f"_ff_{c}"), F.lag(C(f"_ff_{c}"), k).over(w))
           for c in cols for k in shifts}
    return df.withColumns(out).drop(*filled)


def rolling_mean_full(df: DataFrame, cols: list[str], windows: list[int], spec: PanelSpec = AUCTION,
                      scope: str = "session", fill: float | None = 1.0,
                      template: str = "{c}_rolling_mean{w}") -> DataFrame:
    """Trailing mean over w rows when all w exist and are non-null, else ``fill``."""
    base = spec.scope_window(scope)
    out = {}
    for c in cols:
        for w in windows:
            frame = base.rowsBetween(1 - w, 0)
            mean = F.when(F.count(C(c)).over(frame) == w, F.avg(C(c)).over(frame))
            out[template.format(c=c, w=w)] = F.coalesce(mean, F.lit(fill)) if fill is not None else mean
    return df.withColumns(out)


def expanding_mean(df: DataFrame, cols: list[str], spec: PanelSpec = AUCTION,
                   scope: str = "session", fill: float | None = 1.0,
                   template: str = "{c}_expanding_mean") -> DataFrame:
    """Mean of the non-null values so far in the scope, else ``fill``."""
    frame = spec.scope_window(scope).rowsBetween(UNBOUNDED, 0)
    out = {}
    for c in cols:
        mean = F.avg(C(c)).over(frame)
        out[template.format(c=c)] = F.coalesce(mean, F.lit(fill)) if fill is not None else mean
    return df.withColumns(out)


def rolling_std(df: DataFrame, cols: list[str], windows: list[int], spec: PanelSpec = AUCTION,
                scope: str = "entity", template: str = "{c}_std_{w}") -> DataFrame:
    """Sample std of the non-null values among the last w rows; null below 2 values."""
    base = spec.scope_window(scope)
    return df.withColumns({
        template.format(c=c, w=w): F.stddev_samp(C(c)).over(base.rowsBetween(1 - w, 0))
        for c in cols for w in windows
    })


def rolling_std_padded(df: DataFrame, cols: list[str], windows: list[int], spec: PanelSpec = AUCTION,
                       template: str = "{c}_pstd_{w}") -> DataFrame:
    """Population std of the last w rows, left-padded with the series' first value.

    The padded copies add no spread of their own, so the window's moments are the
    frame's moments pooled with (w − n) copies of the first value. Null if any of
    the w values is null.
    """
    base = spec.entity_window()
    first_frame = base.rowsBetween(UNBOUNDED, 0)
    out = {}
    for c in cols:
        first = F.first(C(c), ignorenulls=False).over(first_frame)
        for w in windows:
            frame = base.rowsBetween(1 - w, 0)
            n = F.count(F.lit(1)).over(frame).cast("double")
            nn = F.count(C(c)).over(frame).cast("double")
            m1 = F.avg(C(c)).over(frame)
            v1 = F.var_pop(C(c)).over(frame)
            pad = F.lit(float(w)) - n
            padded = pad > 0
            total_mean = (n * m1 + F.when(padded, pad * first).otherwise(0.0)) / w
            pooled = (n * (v1 + F.pow(m1 - total_mean, 2))
                      + F.when(padded, pad * F.pow(first - total_mean, 2)).otherwise(0.0)) / w
            bad = (nn < n) | (padded & first.isNull())
            out[template.format(c=c, w=w)] = F.when(bad, null_double()).otherwise(
                F.sqrt(F.greatest(pooled, F.lit(0.0))))
    return df.withColumns(out)


def rolling_diff_stats(df: DataFrame, cols: list[str], windows: list[int],
                       spec: PanelSpec = AUCTION) -> DataFrame:
    """Mean and sample std of the w-row difference over w rows; all w must be non-null."""
    base = spec.entity_window()
    deltas = {f"_d_{c}_{w}": C(c) - F.lag(C(c), w).over(base) for c in cols for w in windows}
    df = df.withColumns(deltas)
    out = {}
    for w in windows:
        frame = base.rowsBetween(1 - w, 0)
        for c in cols:
            d = C(f"_d_{c}_{w}")
            full = F.count(d).over(frame) == w
            out[f"rolling_diff_{c}_{w}"] = F.when(full, F.avg(d).over(frame))
            out[f"rolling_std_diff_{c}_{w}"] = F.when(full, F.stddev_samp(d).over(frame))
    return df.withColumns(out).drop(*deltas)


def interpolate_linear(df: DataFrame, cols: list[str], spec: PanelSpec = AUCTION) -> DataFrame:
    """Linear interpolation over row position along the entity series.

    Leading nulls stay; trailing nulls take the last value.
    """
    fwd = spec.entity_window()
    back = Window.partitionBy(spec.entity).orderBy(
        F.col(spec.session).desc(), F.col(spec.tick).desc()).rowsBetween(UNBOUNDED, 0)
    df = df.withColumn("_pos", F.row_number().over(fwd))
    prev_frame = fwd.rowsBetween(UNBOUNDED, 0)
    stage = {}
    for c in cols:
        stage[f"_pv_{c}"] = F.last(C(c), ignorenulls=True).over(prev_frame)
        stage[f"_pp_{c}"] = F.last(F.when(C(c).isNotNull(), C("_pos")), ignorenulls=True).over(prev_frame)
    df = df.withColumns(stage)
    stage2 = {}
    for c in cols:
        stage2[f"_nv_{c}"] = F.last(C(c), ignorenulls=True).over(back)
        stage2[f"_np_{c}"] = F.last(F.when(C(c).isNotNull(), C("_pos")), ignorenulls=True).over(back)
    df = df.withColumns(stage2)
    out = {}
    for c in cols:
        pv, pp, nv, np_ = C(f"_pv_{c}"), C(f"_pp_{c}"), C(f"_nv_{c}"), C(f"_np_{c}")
        between = pv + (nv - pv) * (C("_pos") - pp) / (np_ - pp)
        out[c] = (F.when(C(c).isNotNull(), C(c))
                  .when(pv.isNotNull() & nv.isNotNull(), between)
                  .otherwise(pv))
    temp = ["_pos"] + [f"_{p}_{c}" for c in cols for p in ("pv", "pp", "nv", "np")]
    return df.withColumns(out).drop(*temp)


def forward_value(df: DataFrame, col: str, offset: int, spec: PanelSpec = AUCTION,
                  name: str | None = None) -> DataFrame:
    """Value of ``col`` exactly ``offset`` tick units later in the same session (range frame)."""
    w = spec.session_window().rangeBetween(offset, offset)
    return df.withColumn(name or f"{col}_fwd_{offset}", F.first(C(col)).over(w))


def stage_safe_ratio(num: Column, den: Column) -> Column:
    return safe_div(num, den)
