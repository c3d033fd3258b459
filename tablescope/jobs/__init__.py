"""Ready-to-run analysis jobs over a folder of business tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet``
per table (``shop_orders``, ``staff``, ``stores``, ``weekly_demand``, ``uploads``,
``intents``), and returns the result as a DataFrame.
"""
