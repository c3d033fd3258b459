"""The first values of every column, in row order."""

from tablescope.operators.profile import sample_values


def test_first_values_beyond_the_first_rows(spark):
    df = spark.range(5000).selectExpr(
        "id div 2 as pos", "cast(4999 - id as string) as many", "if(id < 4000, 'early', concat('late', id div 400)) as few",
        "cast(null as double) as none", "if(id = 4500, timestamp_ntz'2024-01-02 03:04:05', null) as rare")
    shuffled = df.repartition(7)
    for head_rows in (1, 2, 7, 1000, 9000):
        got = {}
        for r in sample_values(shuffled, ["pos"], 3, head_rows).orderBy("ordinal", "rank").collect():
            got.setdefault(r["column_name"], []).append(r["value"])
        assert got == {"pos": ["0", "1", "2"], "many": ["4998", "4999", "4996"], "few": ["early", "late10", "late11"], "rare": ["2024-01-02T03:04:05"]}


def test_no_rows_give_no_values(spark):
    assert sample_values(spark.range(0), ["id"]).count() == 0


def test_values_are_not_sorted_by_column(spark):
    df = spark.range(2000).selectExpr("id", "id as other")
    plan = sample_values(df, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortAggregate" not in plan
