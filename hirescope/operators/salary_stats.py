"""Salary statistics behind the charts: box plots, outliers, trend lines and bands.

Exact quartiles are computed from value counts rather than from the raw rows:
the first shuffle carries one row per (group, distinct salary) after map-side
combining, and the ranking windows run over those compact rows. A group holding
a third of all postings therefore costs its number of distinct salaries, and
windows stream and spill instead of holding the group in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.common import scalar

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
WHISKER_IQR = 1.5


def _value_at(cum: Column, value: Column, position: Column, w: Window) -> Column:
    """Value at 0-based rank ``position`` from running counts over ascending values."""
    return F.min(F.when(cum > position, value)).over(w)


def salary_box(salaried: DataFrame, group_col: str, value_col: str = "salary_avg") -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value_col`` per ``group_col``.

    Quantiles interpolate linearly at rank p * (n - 1); whiskers reach the most
    extreme observed values within 1.5 IQR of the box and never end inside it.
    """
    counts = (
        salaried.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    whole = Window.partitionBy(group_col)
    running = whole.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    v, cum = F.col(value_col), F.col("_cum")
    quartiles = {}
    for name, p in QUARTILES:
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo, at_hi = _value_at(cum, v, lo, whole), _value_at(cum, v, hi, whole)
        quartiles[name] = at_lo + (pos - lo) * (at_hi - at_lo)
    t = t.withColumns(quartiles)
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(WHISKER_IQR) * iqr
    high_fence = F.col("q3") + F.lit(WHISKER_IQR) * iqr
    t = t.withColumns(
        {
            "whisker_low": F.least(F.min(F.when(v >= low_fence, v)).over(whole), F.col("q1")),
            "whisker_high": F.greatest(F.max(F.when(v <= high_fence, v)).over(whole), F.col("q3")),
        }
    )
    outside = (v < F.col("whisker_low")) | (v > F.col("whisker_high"))
    return t.groupBy(group_col).agg(
        F.first("_n").cast("long").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("whisker_low").alias("whisker_low"),
        F.first("whisker_high").alias("whisker_high"),
        F.coalesce(F.sum(F.when(outside, F.col("_c"))), F.lit(0)).cast("long").alias("n_outliers"),
    )


def approx_salary_box(
    salaried: DataFrame, group_col: str, value_col: str = "salary_avg", accuracy: int = 1000
) -> DataFrame:
    """Approximate quartiles per group with rank error at most 1/``accuracy`` of n.

    Each group keeps a bounded quantile sketch that merges map-side, so memory
    does not grow with the group. Returned values are observed values.
    """
    qs = F.percentile_approx(value_col, F.array(*[F.lit(p) for _, p in QUARTILES]), accuracy)
    agg = (
        salaried.filter(F.col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    )
    return agg.select(group_col, "n", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)])


def salary_outliers(salaried: DataFrame, dimensions: dict[str, str], value_col: str = "salary_avg") -> DataFrame:
    """Postings beyond the whiskers of their group, for each named dimension.

    ``dimensions`` maps a dimension name ('title') to its group column. The box
    table has one row per group, so the join broadcasts it when it is small.
    """
    parts = []
    for name, col in dimensions.items():
        box = salary_box(salaried, col, value_col).select(col, "whisker_low", "whisker_high")
        joined = salaried.select("seq", col, value_col).join(box, col)
        outside = (F.col(value_col) < F.col("whisker_low")) | (F.col(value_col) > F.col("whisker_high"))
        parts.append(
            joined.filter(outside).select(
                F.lit(name).alias("dimension"),
                F.col(col).alias("grp"),
                "seq",
                value_col,
                "whisker_low",
                "whisker_high",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def salary_trend(salaried: DataFrame, x_col: str, y_col: str = "salary_avg") -> DataFrame:
    """Least-squares line of ``y_col`` on ``x_col``: one row (n, slope, intercept)."""
    rows = salaried.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
    x, y = F.col(x_col).cast("double"), F.col(y_col)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )


def salary_trend_band(salaried: DataFrame, x_cols: list[str], y_col: str = "salary_avg", z: float = 1.96) -> DataFrame:
    """Fitted value and 95% confidence band of the mean at each observed x.

    half = z * s * sqrt(1/n + (x - mean_x)^2 / Sxx) with s^2 = SSE / (n - 2).
    All variables are stacked and reduced in one pass to per-(variable, x)
    moments (count, mean and centred sum of squares of y); the line and the
    residual sum then follow exactly from those compact rows:
    SSE = sum over x of (M2_x + n_x * (mean_y_x - fit_x)^2).
    """
    stacked = salaried.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("int").alias("x")) for c in x_cols])
        ).alias("_v"),
        F.col(y_col).alias("_y"),
    ).select("_v.variable", "_v.x", "_y")
    moments = (
        stacked.filter(F.col("x").isNotNull() & F.col("_y").isNotNull())
        .groupBy("variable", "x")
        .agg(
            F.count(F.lit(1)).alias("_c"),
            F.avg("_y").alias("_my"),
            (F.var_pop("_y") * F.count(F.lit(1))).alias("_m2"),
        )
    )
    w = Window.partitionBy("variable")
    c, x, my = F.col("_c"), F.col("x").cast("double"), F.col("_my")
    t = moments.withColumn("_n", F.sum(c).over(w))
    t = t.withColumns({"_mx": F.sum(c * x).over(w) / F.col("_n"), "_mean_y": F.sum(c * my).over(w) / F.col("_n")})
    dx = x - F.col("_mx")
    t = t.withColumns({"_sxx": F.sum(c * dx * dx).over(w), "_sxy": F.sum(c * dx * (my - F.col("_mean_y"))).over(w)})
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    t = t.withColumn("_slope", slope).withColumn("_intercept", F.col("_mean_y") - F.col("_slope") * F.col("_mx"))
    fit = F.col("_intercept") + F.col("_slope") * x
    t = t.withColumn("fit", fit)
    t = t.withColumn("_sse", F.sum(F.col("_m2") + c * F.pow(my - F.col("fit"), 2)).over(w))
    n = F.col("_n")
    s = F.sqrt(F.col("_sse") / (n - 2))
    half = F.lit(z) * s * F.sqrt(F.lit(1.0) / n + F.pow(dx, 2) / F.col("_sxx"))
    defined = (n >= 3) & (F.col("_sxx") > 0)
    return t.select(
        "variable",
        "x",
        "fit",
        F.when(defined, F.col("fit") - half).alias("low"),
        F.when(defined, F.col("fit") + half).alias("high"),
    )


def location_salary_premium(salaried: DataFrame, value_col: str = "salary_avg") -> DataFrame:
    """Per standard location: postings, mean salary, the overall mean and the difference.

    The overall mean is a one-row subquery, evaluated once; the per-location
    means combine map-side, so a location holding a third of the postings adds
    one row per task to the shuffle.
    """
    rows = salaried.filter(F.col(value_col).isNotNull())
    overall = scalar(rows.select(F.avg(value_col)))
    per_location = rows.groupBy("standardized_location").agg(
        F.count(F.lit(1)).alias("n"), F.avg(value_col).alias("mean_salary")
    )
    return per_location.select(
        "standardized_location",
        "n",
        "mean_salary",
        overall.alias("overall_mean"),
        (F.col("mean_salary") - overall).alias("premium"),
    )
