"""tablescope: automatic analysis of tabular data as Spark DataFrame operators.

Given any table, tablescope infers what each column means, finds candidate keys,
scores and cleans data quality, and computes profiles, statistics, correlations,
outliers, anomalies, derived features, KPIs, forecasts, chart-ready aggregates and
ranked findings. Every operator takes DataFrames and returns DataFrames; the heavy
work runs as Spark jobs (aggregates, shuffles, windows) so it scales with the data.
"""

__version__ = "0.1.0"
