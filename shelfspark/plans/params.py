"""Default parameters of the named runs in :mod:`shelfspark.plans.runs`.

The store's extract covers orders placed in 2025 and 2026.  The named runs act
as the nightly run that follows the last day of that extract: ``AS_OF`` is the
midnight after 2026-12-31, the daily report covers the day before it, the range
reports cover December 2026 and the forecast backtest replays the last quarter.
Every job also takes these values as arguments.
"""

import datetime as dt

AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)
REPORT_DATE = dt.date(2026, 12, 31)
LOOKBACK_DAYS = 90
HORIZON = 7
WINDOW = 7
Z_THRESHOLD = 3.0
LOW_STOCK_THRESHOLD = 10
TOP_K = 10
RANGE_FIRST = dt.date(2026, 12, 1)
RANGE_LAST = dt.date(2026, 12, 31)
BACKTEST_FIRST = dt.date(2026, 10, 1)
BACKTEST_LAST = dt.date(2026, 12, 31)
SWEEP_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)
# One poll window covering every stored response of the extract (fetched_at range [from, to)).
POLL_FROM = dt.datetime(2024, 1, 1)
POLL_TO = dt.datetime(2028, 1, 1)
