"""Ad hoc SQL over the inventory tables.

The application sends free-form statements with scalar parameters.  Here the
stored tables are registered as temporary views under their own names and
the statement runs through ``spark.sql`` with named parameters, which binds
values as literals (no text pasting), so Catalyst plans it like any other
query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources.tables import Inventory, register_views

# Issue activity per vendor between two dates: a typical statement sent with
# parameters.
ISSUES_BY_VENDOR_SQL = """
SELECT p.vendor_id,
       count(*)                      AS issue_lines,
       sum(i.original_qty)           AS issued_qty,
       count(DISTINCT i.part_id)     AS parts
FROM ic_issues i
JOIN ic_parts p ON p.part_id = i.part_id
WHERE i.txn_date >= :first_day AND i.txn_date <= :last_day
GROUP BY p.vendor_id
"""


# Parameters of the default statement: the last year of the forecast window.
DEFAULT_ARGS = {"first_day": dt.date(2021, 1, 1), "last_day": dt.date(2021, 12, 31)}


def run_sql(spark: SparkSession, root: str, text: str | None = None, args: dict | None = None) -> DataFrame:
    """Run ``text`` (by default the issue activity per vendor over 2021) over
    the tables of ``root`` with named parameters ``args``."""
    register_views(Inventory(spark, root))
    if text is None:
        text, args = ISSUES_BY_VENDOR_SQL, (args or DEFAULT_ARGS)
    return spark.sql(text, args=args)
