"""Regression with ARIMA(p, d, q) errors per series and fold, fitted by the
two-stage regressions of Hannan and Rissanen instead of a sequential
likelihood filter. With d = 1, target and features are differenced first.

The rows are read once, for the sums of products of each row with itself and with
the few before it. All stages follow from these sums, one small solve per series and fold:

1. regress the target on a constant and the features;
2. fit a long autoregression to the residuals and take its errors as the
   innovations;
3. regress each residual on the p residuals and q innovations before it, giving
   the AR and MA coefficients.

Forecasts over a test stretch use the test features and, for the errors, the
last training residuals and innovations carried forward, so they never read the
test rows' target. The error h steps ahead comes from the h-th power of one small
matrix, so each row is forecast on its own, however long the stretch is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenum.operators.sequence import with_overlap_blocks
from plenum.session import stored


def fit(
    train: DataFrame,
    keys: list[str],
    features: list[str],
    target: str,
    pos: str = "position",
    order: tuple[int, int, int] = (1, 0, 1),
    long_ar: int = 5,
    block_rows: int = 1 << 17,
    part: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Coefficients per group (long form: keys..., term, coefficient) and what
    forecasts start from: the last position, target and features of each group,
    and its last residuals and innovations, newest first.

    `order` is (p, d, q) with d 0 or 1; there is a constant only without differences.
    With `part`, a column of consecutive parts of each series from 0, there is a model
    for each `fold` from 1, trained on the parts before it; the rows are read once for all.
    """
    p, d, q = order
    if d not in (0, 1) or min(p, q) < 0 or max(p, q) > long_ar:
        raise ValueError(f"orders go up to ({long_ar}, 1, {long_ar}), not {order}")
    reach = long_ar + max(p, q, 1)
    constant = [] if d else ["const"]
    width = 1 + len(constant) + len(features)
    part_of = F.col(part) if part else F.lit(0)
    levels = train.fillna(0.0, features).select(*keys, F.col(pos).cast("long").alias("_pos"), part_of.cast("int").alias("_part"), target, *features)
    blocked = with_overlap_blocks(levels, "_pos", reach + d, 0, block_rows)
    key_fields = [train.schema[k] for k in keys]
    sums_schema = T.StructType([*key_fields, *T.StructType.fromDDL(
        "_part int, _pos long, _n long, _level array<double>, _low array<double>, _high array<double>, "
        "_products array<double>, _head array<double>, _tail array<double>"
    )])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        """For each part in a block, the products of its rows with those up to `reach` before them, and its edges."""
        rows = rows.sort_values("_pos")
        values = rows[[target, *features]].to_numpy(float)
        z = np.diff(values, axis=0, prepend=np.full((1, values.shape[1]), np.nan)) if d else np.insert(values, 1, 1.0, axis=1)
        given = ~np.isnan(z).any(axis=1)
        padded = np.vstack([np.zeros((reach, width)), np.where(given[:, None], z, 0.0)])
        at, parts, own = rows["_pos"].to_numpy(), rows["_part"].to_numpy(), ~rows["_copy"].to_numpy(bool)
        out = []
        for number in np.unique(parts[own]):
            places = np.nonzero(own & (parts == number))[0]
            first, end = places[0], places[-1] + 1
            now, x = padded[reach + first : reach + end], z[first:end, width - len(features) :][given[first:end]]
            products = [now.T @ padded[reach + first - lag : reach + end - lag] for lag in range(reach + 1)]
            out.append({
                **{k: rows[k].iloc[0] for k in keys}, "_part": number, "_pos": at[end - 1], "_n": len(x), "_level": values[end - 1],
                "_low": x.min(axis=0, initial=np.inf), "_high": x.max(axis=0, initial=-np.inf), "_products": np.ravel(products),
                "_head": now[at[first:end] < reach].ravel(), "_tail": padded[end : reach + end].ravel(),
            })
        return pd.DataFrame(out, columns=sums_schema.names)

    terms = [*constant, *features, *(f"ar_{i}" for i in range(1, p + 1)), *(f"ma_{i}" for i in range(1, q + 1))]
    model_schema = T.StructType([*key_fields, *T.StructType.fromDDL(
        "fold int, last_pos long, last_y double, last_x array<double>, last_e array<double>, last_a array<double>, _coefs array<double>"
    )])

    def solved(sums: pd.DataFrame) -> pd.DataFrame:
        sums, out = sums.sort_values("_pos"), []
        for number in np.unique(sums["_part"]):
            known = sums[sums["_part"] <= number]
            end = known.iloc[-1]
            model = {**{k: end[k] for k in keys}, "last_e": None, "last_a": None, "_coefs": None, "fold": number + 1, "last_pos": end["_pos"], "last_x": end["_level"][1:]}
            model["last_y"] = None if np.isnan(end["_level"][0]) else end["_level"][0]
            if known["_n"].sum():
                products = np.sum(np.stack(known["_products"]), axis=0).reshape(reach + 1, width, width)
                varies = np.min(np.stack(known["_low"]), axis=0) < np.max(np.stack(known["_high"]), axis=0)
                head, tail = (np.concatenate(list(c)).reshape(-1, width) for c in (known["_head"], [end["_tail"]]))
                found = solve(products, np.r_[[True] * len(constant), varies].astype(bool), head, tail, int(end["_pos"]), order, long_ar)
                model |= dict(zip(("_coefs", "last_e", "last_a"), found))
            out.append(model)
        return pd.DataFrame(out, columns=model_schema.names)

    # One small row for each part of a block, then one for each model.
    sums = blocked.groupBy(*keys, "_blk").applyInPandas(summed, sums_schema)
    models = stored(sums.groupBy(*keys).applyInPandas(solved, model_schema), "arimax-models")
    by = [*keys, "fold"] if part else keys
    named = [F.struct(F.lit(t).alias("term"), F.nanvl(F.get("_coefs", F.lit(i)), F.lit(None)).alias("coefficient")) for i, t in enumerate(terms)]
    coefs = models.where("_coefs is not null").select(*by, F.inline(F.array(*named)))
    return coefs, models.select(*by, "last_pos", "last_y", "last_x", "last_e", "last_a")


def solve(
    products: np.ndarray, usable: np.ndarray, head: np.ndarray, tail: np.ndarray, end: int, order: tuple[int, int, int], long_ar: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coefficients of one series (NaN where there is none) and its last residuals and innovations, newest first.

    `products[lag]` sums the products of each row (target, regressors) with the row `lag` before it. `head` and `tail`
    are the first and last rows, up to position `end`. Pseudo-inverses keep collinear columns from failing.
    """
    p, d, q = order
    reach = len(products) - 1
    beta = np.full(len(usable), np.nan)
    keep = np.nonzero(usable)[0]
    beta[keep] = np.linalg.pinv(products[0][np.ix_(keep + 1, keep + 1)]) @ products[0][keep + 1, 0]
    weights = np.r_[1.0, -np.nan_to_num(beta)]
    squares = np.array([weights @ m @ weights for m in products])
    first, last = head @ weights, (tail @ weights)[::-1]
    if squares[0] <= 1e-14 * (np.abs(weights) @ np.abs(products[0]) @ np.abs(weights)):
        squares, first, last = squares * 0, first * 0, last * 0  # an exact fit leaves rounding errors only

    def lagged(start: int) -> np.ndarray:
        """Sums over the rows from `start` on of the products of residuals i and j rows before."""
        out = np.zeros((reach + 1, reach + 1))
        for i in range(reach + 1):
            for j in range(i, reach + 1):
                before = sum(first[u] * first[u - j + i] for u in range(j - i, start - i))
                after = sum(last[u] * last[u + j - i] for u in range(i) if end - u >= j - i)
                out[i, j] = out[j, i] = squares[j - i] - before - after
        return out

    long = np.zeros(long_ar)
    if end >= long_ar + d:
        s = lagged(long_ar + d)
        long = np.linalg.pinv(s[1 : long_ar + 1, 1 : long_ar + 1]) @ s[1 : long_ar + 1, 0]
    shock = np.r_[1.0, -long]
    lags = np.full(p + q, np.nan)
    if p + q and end >= max(p, q) + d:
        # Each residual, the p before it and the q innovations before it, as sums of residuals.
        parts = np.eye(1 + p + q, reach + 1)
        for j in range(1, q + 1):
            parts[p + j] = 0
            parts[p + j, j : j + len(shock)] = shock
        s = parts @ lagged(max(p, q) + d) @ parts.T
        lags = np.linalg.pinv(s[1:, 1:]) @ s[1:, 0]
    return np.r_[beta, lags], last[:p], np.array([shock @ last[j : j + len(shock)] for j in range(q)])


def error_forecasts(ar: list[float], ma: list[float], errors: list[float], innovations: list[float], ahead: np.ndarray, d: int) -> np.ndarray:
    """The expected error `ahead` steps after the last one; with d = 1, the sum of those up to there.

    Coefficients that would let errors grow without end are shrunk until they fade.
    """
    p, q = len(ar), len(ma)
    companion = np.eye(p, k=-1)
    companion[:1] = ar
    largest = max(np.abs(np.linalg.eigvals(companion)), default=0)
    if largest >= 1:
        ar = [a * (0.999 / largest) ** i for i, a in enumerate(ar, 1)]
    # The state is the wanted error or sum, the last p errors and the last q innovations.
    step = np.zeros((1 + p + q, 1 + p + q))
    following = np.array([0.0, *ar, *ma])
    step[0] = following
    step[0, 0] = d
    if p:
        step[1] = following
        step[2 : 1 + p, 1:p] = np.eye(p - 1)
    if q:
        step[2 + p :, 1 + p : p + q] = np.eye(q - 1)
    states, left = np.tile([0.0, *errors, *innovations], (len(ahead), 1)), ahead.copy()
    while (left > 0).any():  # one matrix power for each binary digit
        odd = left % 2 == 1
        states[odd] = states[odd] @ step.T
        step, left = step @ step, left // 2
    return states[:, 0]


def forecast(test: DataFrame, coefs: DataFrame, last: DataFrame, keys: list[str], features: list[str],
             pos: str = "position", order: tuple[int, int, int] = (1, 0, 1)) -> DataFrame:
    """`test` with `predicted`, the level of the target that features and errors
    lead to. A group whose training rows have no target gets null."""
    p, d, q = order
    lags = [f"ar_{i}" for i in range(1, p + 1)] + [f"ma_{i}" for i in range(1, q + 1)]
    wide = coefs.groupBy(*keys).pivot("term", ["const", *features, *lags]).agg(F.first("coefficient"))
    known = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    wide = wide.select(*keys, F.col("const").alias("_const"), F.array(*map(known, features)).alias("_beta"), F.array(*map(known, lags)).alias("_lags"))
    rows = test.join(last, keys, "left").join(wide, keys, "left")
    effect = F.lit(0.0)
    for i, c in enumerate(features):
        change = known(c) - F.coalesce(F.get("last_x", F.lit(i)), F.lit(0.0)) if d else known(c)
        effect = effect + F.coalesce(F.get("_beta", F.lit(i)), F.lit(0.0)) * change
    rows = rows.withColumns({"_level": (F.col("last_y") if d else F.col("_const")) + effect, "_ahead": (F.col(pos) - F.col("last_pos")).cast("long")})
    dropped = ["last_y", "last_x", "last_pos", "_const", "_beta"]

    def errors(lags: pd.Series, last_e: pd.Series, last_a: pd.Series, ahead: pd.Series) -> pd.Series:
        out = np.zeros(len(ahead))
        same = pd.Series([None if x is None else (tuple(x), tuple(e), tuple(a)) for x, e, a in zip(lags, last_e, last_a)], dtype=object)
        for known, rows in same.groupby(same).indices.items():
            x, e, a = (np.nan_to_num(np.array(v, float)) for v in known)
            out[rows] = error_forecasts(list(x[:p]), list(x[p:]), e, a, ahead.to_numpy()[rows].astype(np.int64), d)
        return pd.Series(out)

    nothing = lambda n: F.array(*[F.lit(0.0)] * n).cast("array<double>")
    given = [F.coalesce("_lags", nothing(p + q)), F.coalesce("last_e", nothing(p)), F.coalesce("last_a", nothing(q)), F.coalesce("_ahead", F.lit(0))]
    error = F.pandas_udf(errors, "double")(*given)
    return rows.withColumn("predicted", F.col("_level") + error).drop(*dropped, "_lags", "last_e", "last_a", "_level", "_ahead")
