"""Answers to a table of structured questions, in one common layout.

Equal questions are answered once. Every answer is ranked and cut to its longest use first; only then do the
questions look theirs up, so that the joined rows are no more than the rows of the answers.
The number of passes over the table depends on its columns, not on the number of questions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import as_text, is_numeric, q
from tablescope.functions.quantiles import exact_quantiles
from tablescope.functions.staging import stage
from tablescope.operators.correlation import pearson_long
from tablescope.operators.query import describe_columns, scalar_answers

#: What tells one question from another, once those parts that its route ignores are empty.
QUESTION = ["route", "column_name", "group_by", "agg"]
GROUPED = ("top_groups", "grouped_aggregate")
MOST_ROWS, MOST_GROUPS = 1000, 20
STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max", "unique", "top", "freq")


def questions_of(routed: DataFrame) -> DataFrame:
    """(intent_id, route, column_name, group_by, agg, most): each question and how many answer rows it takes at most."""
    route = F.col("route")
    used = lambda name, *routes: F.when(route.isin(*routes), F.coalesce(F.col(name), F.lit(""))).otherwise("")
    return routed.select(
        "intent_id", "route",
        F.when(route == "dataset_summary", "").otherwise(F.coalesce("column_name", F.lit(""))).alias("column_name"),
        used("group_by", *GROUPED, "pair_correlation").alias("group_by"),
        F.when(route == "top_groups", F.coalesce("agg", F.lit("sum"))).otherwise(used("agg", *GROUPED, "scalar_aggregate")).alias("agg"),
        F.when(route == "grouped_aggregate", MOST_GROUPS).when(route.startswith("top_"), F.col("n")).otherwise(MOST_ROWS).alias("most"),
    )


def _answer(rows: DataFrame, label, value=None, text=None) -> DataFrame:
    """Ranked rows in the common layout."""
    value = F.lit(None) if value is None else value
    text = F.lit(None) if text is None else text
    return rows.select(*QUESTION, F.col("rank").cast("int"), label.cast("string").alias("label"), value.cast("double").alias("value"), text.cast("string").alias("text"))


def _named(rows: DataFrame, route: str, column="", group_by="", agg="") -> DataFrame:
    """Name the question that ``rows`` answer; texts are literal, columns are taken as they are."""
    parts = zip(QUESTION, (route, column, group_by, agg))
    return rows.withColumns({name: F.lit(part) if isinstance(part, str) else part for name, part in parts})


def _by_group(df: DataFrame, group_by: str, asked: set[tuple[str, str, str]]) -> DataFrame:
    """Answers to all questions (route, column, aggregate) that group by one column."""
    numeric = {c: is_numeric(df.schema[c].dataType) for _, c, _ in asked}
    source = df.filter(q(group_by).isNotNull())
    figures, medians = {}, []
    wanted = sorted({(c, agg) for _, c, agg in asked})
    for k, (c, agg) in enumerate(wanted):
        number = q(c).cast("double") if numeric[c] else None
        if agg == "count":
            figures[k] = F.count(q(c)).cast("double")
        elif agg in ("min", "max"):
            figures[k] = (F.min if agg == "min" else F.max)(number if numeric[c] else as_text(q(c), df.schema[c].dataType))
        elif numeric[c] and agg == "median":
            medians.append((k, c))
        elif numeric[c]:
            figures[k] = F.avg(number) if agg == "mean" else F.coalesce(F.sum(number), F.lit(0.0))
    groups = source.groupBy(q(group_by).alias("key")).agg(F.count(F.lit(1)).alias("rows"), *(figure.alias(f"v{k}") for k, figure in figures.items()))
    if medians:
        middle = exact_quantiles(source.select(q(group_by).alias("key"), *(q(c).alias(f"v{k}") for k, c in medians)), [f"v{k}" for k, _ in medians], [0.5], ["key"])
        wide = middle.groupBy("key").agg(*(F.max(F.when(F.col("column_name") == f"v{k}", F.col("value"))).alias(f"v{k}") for k, _ in medians))
        groups = groups.join(wide, "key", "left")
    items = []
    for k, (c, agg) in enumerate(wanted):
        if k in figures or (k, c) in medians:
            is_text = not numeric[c] and agg != "count"
            figure = F.col(f"v{k}")
            items.append(F.struct(
                F.lit(c).alias("column_name"), F.lit(agg).alias("agg"),
                (F.lit(None).cast("double") if is_text else figure).alias("value"), (figure if is_text else F.lit(None).cast("string")).alias("text"),
            ))
    if not items:
        return _answer(_named(df.limit(0), "", "").withColumn("rank", F.lit(0)), F.lit(""))
    best = Window.partitionBy("column_name", "agg").orderBy(F.col("value").desc_nulls_last(), F.col("text").desc_nulls_last(), "key")
    ranked = groups.select("key", F.inline(F.array(*items))).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= MOST_ROWS)
    routes = [F.struct(F.lit(route).alias("route"), F.lit(c).alias("column_name"), F.lit(agg).alias("agg")) for route, c, agg in sorted(asked)]
    routes = df.sparkSession.range(1).select(F.inline(F.array(*routes)))
    found = ranked.join(F.broadcast(routes), ["column_name", "agg"]).withColumn("group_by", F.lit(group_by))
    return _answer(found, F.col("key"), F.col("value"), F.col("text"))


def answer_questions(df: DataFrame, questions: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Ranked answer rows of every different question in ``questions``; refused ones have none.

    Of columns that aren't numbers only counts are answered, and the smallest and largest value per group.
    """
    # at most one row for each route, pair of columns and aggregate
    asked = {tuple(row) for row in questions.select(QUESTION).distinct().collect()}
    specs = lambda *routes: [row for row in sorted(asked) if row[0] in routes]
    numeric = [c for c in df.columns if is_numeric(df.schema[c].dataType)]
    parts = []

    grouped = specs(*GROUPED)
    for group_by in sorted({g for _, _, g, _ in grouped}):
        parts.append(_by_group(df, group_by, {(route, c, agg) for route, c, g, agg in grouped if g == group_by}))

    for _, column, _, _ in specs("top_rows"):
        order = [q(column).desc_nulls_last(), *map(q, order_by)]
        best = df.select(q(id_col).alias("id"), q(column).alias("found"), *(q(c) for c in order_by if c not in (id_col, column)))
        order = [F.col("found").desc_nulls_last(), *(F.col("id") if c == id_col else F.col("found") if c == column else q(c) for c in order_by)]
        best = best.orderBy(*order).limit(MOST_ROWS).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        parts.append(_answer(_named(best, "top_rows", column), F.col("id"), F.col("found")))

    for _, column, _, _ in specs("top_values"):
        order = [F.col("rows").desc(), F.col("found")]
        counts = df.filter(q(column).isNotNull()).groupBy(q(column).alias("found")).agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(MOST_ROWS)
        parts.append(_answer(_named(counts.withColumn("rank", F.row_number().over(Window.orderBy(*order))), "top_values", column), F.col("found"), F.col("rows")))

    scalar = [(column, agg) for _, column, _, agg in specs("scalar_aggregate") if agg == "count" or column in numeric]
    if scalar:
        found = scalar_answers(df, scalar).withColumn("rank", F.lit(1))
        parts.append(_answer(_named(found, "scalar_aggregate", F.col("column_name"), agg=F.col("agg")), F.col("agg"), F.col("value")))

    described = [column for _, column, _, _ in specs("describe_column")]
    if described:
        place = F.array_position(F.array(*map(F.lit, STATISTICS)), F.col("statistic"))
        found = describe_columns(df, described).withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(place)))
        parts.append(_answer(_named(found, "describe_column", F.col("column_name")), F.col("statistic"), F.col("value"), F.col("text_value")))

    pairs = {(a, b) for _, a, b, _ in specs("pair_correlation") if a in numeric and b in numeric}
    if pairs:
        found = pearson_long(df, sorted({c for pair in pairs for c in pair}))
        turned = found.filter("column_a <> column_b").select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "correlation")
        found = found.select("column_a", "column_b", "correlation").unionByName(turned).withColumn("rank", F.lit(1))
        parts.append(_answer(_named(found, "pair_correlation", F.col("column_a"), F.col("column_b")), F.lit("correlation"), F.col("correlation")))

    text = ", ".join([str(len(df.columns)), *df.columns[:10]])
    summary = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("rank", F.lit(1))
    parts.append(_answer(_named(summary, "dataset_summary"), F.lit("rows"), F.col("rows"), F.lit(text)))
    return reduce(DataFrame.unionByName, parts)


def intent_answers(df: DataFrame, routed: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """(intent_id, rank, label, value, text): the answer of every routed question over ``df``.

    ``order_by`` breaks ties between rows, and ``id_col`` labels whole rows.
    """
    questions = questions_of(routed)
    answers = stage(answer_questions(df, questions, order_by, id_col), "answers", sampled=False)
    return questions.join(answers, QUESTION).filter(F.col("rank") <= F.col("most")).select("intent_id", "rank", "label", "value", "text")
