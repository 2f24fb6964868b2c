"""revspan: subscription revenue reporting on Spark.

The package turns raw subscription terms and billing orders into monthly
recurring revenue (MRR): a per-customer monthly timeline, a monthly revenue
waterfall (new, expansion, contraction and lost revenue) and cohort retention
tables, plus the data-quality checks that guard them.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, with exact decimal arithmetic for money, so the same code runs on a
laptop and on a cluster.
"""

from revspan.calendar import Calendar, DEFAULT_CALENDAR

__all__ = ["Calendar", "DEFAULT_CALENDAR"]
