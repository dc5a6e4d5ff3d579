"""panelcast: daily catch forecasting over a panel of sites, on Spark DataFrames.

The library turns raw per-day pier reports into a clean daily history keyed by
``(site, date)``, keeps that history current in batch or as files arrive,
fills gaps from landed weather, marine, lunar and holiday feeds, derives lag,
rolling, seasonal and interaction features, scores a tree model per site to
make next-day go / no-go decisions, and measures how often those decisions
were right.

Every operator is a DataFrame-to-DataFrame function. Work is partitioned by
site (and by ``(site, date)`` for aggregations), so the number of sites can
grow without any per-site loop on the Spark driver.
"""

__version__ = "0.1.0"
