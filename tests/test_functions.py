"""Column helpers: date parsing, exact quantiles, global positions, average ranks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date_text
from tablescope.functions.ordering import global_positions
from tablescope.functions.quantiles import exact_quantiles
from tablescope.operators.correlation import average_ranks


def test_parse_date_formats(spark):
    rows = [
        ("2021-01-05", dt.datetime(2021, 1, 5)),
        (" 2021-03-31T21:52:09Z", dt.datetime(2021, 3, 31, 21, 52, 9)),
        ("2021-05-22 20:34:30", dt.datetime(2021, 5, 22, 20, 34, 30)),
        ("01/02/2022", dt.datetime(2022, 1, 2)),       # month first when both readings are valid
        ("25/03/2024", dt.datetime(2024, 3, 25)),      # only day-first is valid
        ("01.03.2023", dt.datetime(2023, 1, 3)),
        ("25.03.2024", dt.datetime(2024, 3, 25)),
        ("0000-00-00", None), ("unknown", None), ("", None), ("20210105", None), ("2021-02-30", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_date_text(F.col("s"))).collect()]
    assert got == [r[1] for r in rows]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 2.5), [np.nan] * 10])
    pdf = pd.DataFrame({"g": ["a"] * 2000 + ["b"] * 1510, "v": values})
    df = spark.createDataFrame(pdf).withColumn("v", F.nanvl("v", F.lit(None).cast("double")))
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["v"], probs, ["g"], accuracy=100).toPandas()
    for g, sub in pdf.dropna().groupby("g"):
        want = np.quantile(sub["v"].to_numpy(), probs)
        have = got[got.g == g].sort_values("prob_index")["value"].to_numpy()
        assert np.allclose(have, want, rtol=0, atol=1e-12)


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    out = global_positions(df, [F.col("k"), F.col("id")], partitions=7).toPandas()
    out = out.sort_values("position")
    assert list(out["position"]) == list(range(1, 5001))
    assert list(out["k"]) == sorted(out["k"])


def test_average_ranks_match_pandas(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 5.0, 5.0, 5.0, -1.0] * 50
    df = spark.createDataFrame([("x", v) for v in vals], "key string, v double")
    got = average_ranks(df, ["key"], partitions=5).toPandas().set_index("v")["rank"]
    want = pd.Series(vals).rank(method="average")
    for v, r in zip(vals, want):
        assert got[v] == r
