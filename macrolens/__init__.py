"""macrolens: indicator time-series analytics as Spark DataFrame operators.

One long table holds any number of series, keyed by ``series_id``.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst sees the
whole plan: landing selection, cleaning, windows, panels, correlation,
interval matching and report tables compose without loops over series and
without pulling observations to the driver.

Sub-packages:

* ``functions``  Column expressions: parsing, rounding, p-values, labels.
* ``sources``    Table readers, the payload parser, snapshot store and fetcher.
* ``operators``  Per-series and cross-series DataFrame operators.
* ``plans``      Jobs that compose operators into reports and store refreshes.
* ``streaming``  Structured Streaming maintenance of observations.
"""

__version__ = "0.1.0"
