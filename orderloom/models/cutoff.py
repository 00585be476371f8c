"""Time-based train/test split for orders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

HORIZON_DAYS = 90


@dataclass(frozen=True)
class Cutoff:
    """The last day of the training period, in days since the Unix epoch."""

    day: int

    @classmethod
    def before_end(
        cls, orders: DataFrame, holdout_days: int = HORIZON_DAYS
    ) -> "Cutoff":
        """Create a cutoff `holdout_days` before the latest order date. Pass 0 for no holdout."""
        (last_day,) = orders.agg(unix_date(F.max("order_date"))).first()
        return cls(last_day or 0).earlier(holdout_days)

    def earlier(self, days: int) -> "Cutoff":
        return Cutoff(self.day - days)

    def is_known(self) -> Column:
        """Return a predicate for orders dated on or before the cutoff. Scans can use it for file skipping."""
        return col("order_date") <= date_from_unix_date(lit(self.day))

    def age(self) -> Column:
        """Return the days from the order date to the cutoff, negative for orders after the cutoff."""
        return self.day - unix_date("order_date")
