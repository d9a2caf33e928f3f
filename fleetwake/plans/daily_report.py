"""An incremental daily route report that recomputes only the days that changed in the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetwake.analytics.service import daily_route_summary
from fleetwake.operators.requests import Day
from fleetwake.plans.load import EventWarehouse
from fleetwake.sinks.split import PartitionedTable

_SCHEMA = (
    "oday date, route string, row_count bigint, journeys bigint, visits bigint, late_journeys bigint, "
    "renewed_in_run int"
)


class DailyReport:
    """A warehouse's :func:`~fleetwake.analytics.service.daily_route_summary`, stored at ``path`` and partitioned by ``oday``.

    ``run`` is the run ID recorded on the rows that a refresh writes. It defaults to a sequential counter.
    """

    def __init__(self, warehouse: EventWarehouse, path: str) -> None:
        self._warehouse = warehouse
        self._table = PartitionedTable(warehouse.folder.spark, path, _SCHEMA, "oday")

    def catch_up(self, run: int | None = None) -> list[str]:
        """Refresh the operating days that have new rows since the last catch-up, and return them.

        The report checkpoints the last load batch it processed, so a failure between load and refresh loses no updates.
        """
        if days := self._warehouse.days_loaded(
            after_batch=max(self._table.progress, 0)
        ):
            self._renew(days, run, self._warehouse.batches)
        return days

    def renew(self, first_day: Day, last_day: Day, run: int | None = None) -> None:
        """Refresh an inclusive range of operating days. No other day is read or written."""
        self._renew(self._warehouse.days_held(first_day, last_day), run, None)

    def read(self) -> DataFrame:
        return self._table.read()

    def _renew(
        self, days: Sequence[str], run: int | None, progress: int | None
    ) -> None:
        run = self._table.batches + 1 if run is None else run
        summary_df = daily_route_summary(self._warehouse.events(days)).withColumn(
            "renewed_in_run", lit(run)
        )
        self._table.write(summary_df, days, progress)
