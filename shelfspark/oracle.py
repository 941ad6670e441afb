"""DuckDB SQL stating what each named run returns, used to test the Spark plans.

Each ``<name>.sql`` file beside the operator modules computes the result of the
run of the same name with plain SQL over the tables registered as views under
their own names.  Parameters are ``$name`` placeholders filled from
:mod:`shelfspark.plans.params`.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from shelfspark.plans import params as P

_ROOT = Path(__file__).parent
SQL_DIRS = [_ROOT / "operators" / "sql", _ROOT / "sources" / "sql", _ROOT / "plans" / "sql"]


def parameters() -> dict[str, str]:
    cutoff = P.AS_OF - dt.timedelta(days=P.LOOKBACK_DAYS)
    return {
        "as_of": P.AS_OF.isoformat(sep=" "),
        "as_of_date": P.AS_OF.date().isoformat(),
        "as_of_iso": P.AS_OF.isoformat(timespec="microseconds"),
        "cutoff": cutoff.isoformat(sep=" "),
        "report_date": P.REPORT_DATE.isoformat(),
        "range_first": P.RANGE_FIRST.isoformat(),
        "range_last": P.RANGE_LAST.isoformat(),
        "backtest_first": P.BACKTEST_FIRST.isoformat(),
        "backtest_last": P.BACKTEST_LAST.isoformat(),
        "lookback": str(P.LOOKBACK_DAYS),
        "k": str(P.TOP_K),
        "horizon": str(P.HORIZON),
        "window": str(P.WINDOW),
        "threshold": repr(float(P.Z_THRESHOLD)),
        "low_threshold": str(P.LOW_STOCK_THRESHOLD),
        "poll_from": P.POLL_FROM.isoformat(sep=" "),
        "poll_to": P.POLL_TO.isoformat(sep=" "),
        "sweep": ", ".join(f"({float(t)!r})" for t in P.SWEEP_THRESHOLDS),
    }


def names() -> list[str]:
    """Names of the runs that have SQL."""
    return sorted(p.stem for d in SQL_DIRS if d.is_dir() for p in d.glob("*.sql"))


def sql(name: str) -> str:
    """The SQL of run ``name`` with its parameters filled in."""
    for d in SQL_DIRS:
        path = d / f"{name}.sql"
        if path.is_file():
            return Template(path.read_text(encoding="utf-8")).substitute(parameters())
    raise KeyError(name)
