"""The sections of an analysis. All rows are made up for the test."""

from __future__ import annotations

from tablescope.plans.analysis import build_analysis


def test_sections_share_figures_that_are_computed_once(spark, tmp_path):
    rows = [(f"r{k}", f"2024-01-{k % 28 + 1:02d}", float(k * k), 3.0 * k) for k in range(12)]
    table = spark.createDataFrame(rows, "id string, day string, price double, units double")
    sections = build_analysis(table, ["id"], "id", str(tmp_path / "cleaned"), date_col="day").sections
    for name in ("profiles", "statistics", "correlations", "outliers", "kpis", "insights", "recommendations", "scorecard"):
        assert not [path for path in sections[name].inputFiles() if "/cleaned/" in path], name
    assert sections["scorecard"].first()["total_rows"] == 12
    assert [r["column_name"] for r in sections["insights"].filter("category = 'correlation'").collect()] == ["price,units"]
