"""quillcast: PySpark jobs for news-sentiment-driven price forecasting over many series.

The package turns landed news pages, macro observations and market bars into
daily sentiment, trading-day panels, lag features, rolling one-step forecasts
(polynomial trend, trend + ARMA, boosted trees) and forecast scores.  Every
operator is a ``DataFrame -> DataFrame`` function keyed by series, so one job
serves any number of areas and symbols.

Layout:

* ``sources``   - declared-schema readers, corrections of landed tables, sinks.
* ``functions`` - column-level helpers (calendar rules, numeric guards).
* ``operators`` - reusable DataFrame operators (windows, alignment, text,
  trend fits, metrics, statistical tests, grouped model fits).
* ``plans``     - end-to-end jobs over the landed tables, one per report.
* ``streaming`` - Structured Streaming versions of the landing and scoring jobs.
"""

__version__ = "0.1.0"
