"""marthouse: retail and finance data marts built on Spark DataFrames.

The package turns raw till, catalog, document, payment, chat, ledger and bank
tables into reporting marts (sales lines, plan versus actual, profit and loss,
cash flow, cross-sell, employee activity) and the load jobs around them
(window replacement, monthly refresh, reconciliation).

Layout:

* ``sources``   - declared source schemas, table readers and file/database IO
* ``functions`` - Column-level helpers (names, rounding, month arithmetic)
* ``operators`` - reusable DataFrame operators (dedupe, allocation, trees,
  time series, reshaping, graph components, sketches)
* ``plans``     - the marts and reports, one function per query
* ``streaming`` - Structured Streaming versions of the incremental feeds
"""

__version__ = "0.1.0"
