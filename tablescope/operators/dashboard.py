"""The plot data of a whole dashboard: every recommended chart in one common layout.

A chart is computed and written by itself. One that fails is reported with its error and leaves the others intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.ordering import global_positions
from tablescope.functions.staging import stage
from tablescope.operators import charts as CH
from tablescope.operators.correlation import correlation_matrix

POINT = {"point": "bigint", "label": "string", "at": "timestamp_ntz", "value": "double", "bin_start": "double", "bin_end": "double"}
BARS = 20


def _points(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` in the common layout; columns that a chart doesn't use are null."""
    return rows.select(*(columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in POINT.items()))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    return global_positions(rows, list(order), "point")


def plot_points(df: DataFrame, chart: str, x: str | None, y: str | None, measures: Sequence[str], order_by: Sequence[str], id_col: str) -> DataFrame:
    """The data points of one chart of ``df``, numbered from 1."""
    col = F.col
    if chart == "line":
        series = CH.ordered_series(df, x, y, order_by)
        if series.schema["x"].dataType.typeName() != "timestamp_ntz":
            raise ValueError(f"no value of {x} is a date")
        return _points(series, point=col("position"), at=col("x"), value=col("y"))
    if chart == "bar":
        return _points(CH.category_totals(df, x, y, BARS), point=col("rank"), label=q(x), value=col("total"))
    if chart == "treemap":
        totals = CH.treemap_totals(df, x, y).select(q(x).alias("label"), "value")
        return _points(_numbered(totals, col("value").desc(), col("label")), point=col("point"), label=col("label"), value=col("value"))
    if chart == "pie":
        return _points(CH.category_shares(df, x), point=col("rank"), label=q(x), value=col("count"))
    if chart == "histogram":
        return _points(CH.histogram(df, x), point=col("bin"), value=col("count"), bin_start=col("bin_start"), bin_end=col("bin_end"))
    if chart == "box":
        figures = ("lower_whisker", "q1", "median", "q3", "upper_whisker")
        box = CH.box_stats(df, y, x)
        named = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(f).alias("figure"), col(f).alias("value")) for k, f in enumerate(figures)))
        rows = _numbered(box.select(q(x).cast("string").alias("group"), F.inline(named)), col("group"), col("k"))
        return _points(rows, point=col("point"), label=F.concat_ws(" ", "group", "figure"), value=col("value"))
    if chart == "correlation_heatmap":
        rows = _numbered(correlation_matrix(df, measures), col("column_a"), col("column_b"))
        return _points(rows, point=col("point"), label=F.concat_ws(" ", "column_a", "column_b"), value=col("correlation"))
    # charts of single rows draw a sample of them, one point for each row and column
    columns = list(dict.fromkeys(c for c in (x, y) if c)) or list(measures)
    sample = CH.sample_points(df, columns, id_col)
    cells = F.array(*(F.struct(F.lit(c).alias("label"), q(c).cast("double").alias("value")) for c in columns))
    rows = _numbered(sample.select(q(id_col).alias("id"), F.posexplode(cells).alias("k", "cell")), col("id"), col("k"))
    return _points(rows, point=col("point"), label=col("cell.label"), value=col("cell.value"))


def build_dashboard(df: DataFrame, charts: Sequence[tuple], measures: Sequence[str], order_by: Sequence[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """(points, failures) of ``charts``, given as (position, chart_type, x, y, ...) in the order of a recommendation."""
    spark = df.sparkSession
    drawn = [spark.createDataFrame([], "position int, chart_type string, x string, y string, " + ", ".join(f"{n} {t}" for n, t in POINT.items()))]
    failures = []
    for position, chart, x, y, *_ in charts:
        try:
            points = stage(plot_points(df, chart, x, y, measures, order_by, id_col), "chart", sampled=False)
        except (PySparkException, ValueError) as error:
            failures.append((position, chart, x, y, str(error).splitlines()[0]))
            continue
        named = {"position": F.lit(position), "chart_type": F.lit(chart), "x": F.lit(x).cast("string"), "y": F.lit(y).cast("string")}
        drawn.append(points.select(*(value.alias(name) for name, value in named.items()), *POINT))
    return reduce(DataFrame.unionByName, drawn), spark.createDataFrame(failures, "position int, chart_type string, x string, y string, error string")
