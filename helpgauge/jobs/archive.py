"""Keep the event table small by archiving previous days without interrupting its consumer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.times import utc_date
from helpgauge.operators.joins import join_lookup
from helpgauge.sources.folders import Folder, ScratchSpace
from helpgauge.sources.tables import AppendTable, DailyTable
from helpgauge.streaming.table_stream import TableStream

ARCHIVED_EVENT_SCHEMA = (
    f"{schemas.RECEIVED_EVENT}, archived_after INT, archive_date DATE"
)


class EventFeed(TableStream):
    """Delivers each row of the live event table exactly once."""

    output_mode = "append"
    table_type = AppendTable
    table_schema = schemas.RECEIVED_EVENT

    def transform(self, events: DataFrame) -> DataFrame:
        return events

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)


class EventArchive:
    """Moves whole loads from the live table to a date-partitioned archive with few files per day.

    A load is dated by its latest `received_at`. It becomes eligible once a load with a later date
    exists and the feed has delivered it. It is archived before being retired from the live table,
    and a run that finds it already archived only retires it, so an interruption at any point
    neither loses nor duplicates data.

    Args:
        live_dir: Location of the event table, with one batch per load.
        archive_dir: Location of the archive table.
        delivered_dir: Location of the output table of the `EventFeed` that reads `live_dir`.
    """

    def __init__(
        self, live_dir: Folder, archive_dir: Folder, delivered_dir: Folder
    ) -> None:
        self.live = AppendTable(live_dir, schemas.RECEIVED_EVENT)
        self.table = DailyTable(archive_dir, ARCHIVED_EVENT_SCHEMA, "archive_date")
        self._delivered = AppendTable(delivered_dir, schemas.RECEIVED_EVENT)

    def run_once(self) -> None:
        with ScratchSpace(self.live.folder.spark) as scratch:
            past_loads = scratch.store(self._loads_of_past_days())
            date_by_load = dict(
                past_loads.select(
                    "load_no", F.col("archive_date").cast("string")
                ).collect()
            )
            eligible = _find_existing_loads(self._delivered.read(), set(date_by_load))
            archived = _find_existing_loads(
                self.table.read({date_by_load[load_no] for load_no in eligible}),
                eligible,
            )
            if missing := eligible - archived:
                self._copy(past_loads, missing)
        for load_no in sorted(eligible):
            self.live.retire(load_no)

    def _loads_of_past_days(self) -> DataFrame:
        archive_date = F.col("archive_date")
        return (
            self.live.read()
            .groupBy("load_no")
            .agg(utc_date(F.max("received_at")).alias("archive_date"))
            .withColumn(
                "is_past", archive_date < F.max(archive_date).over(Window.partitionBy())
            )
            .filter("is_past")
        )

    def _copy(self, past_loads: DataFrame, loads: set[int]) -> None:
        in_loads = F.col("load_no").isin(loads)
        first_load = F.min("load_no").over(Window.partitionBy("archive_date"))
        load_metadata = past_loads.filter(in_loads).withColumns(
            {"first_load": first_load, "archived_after": F.lit(self.live.batches()[-1])}
        )
        events = join_lookup(
            self.live.read().filter(in_loads), load_metadata, ["load_no"]
        )
        self.table.append(events, batch=F.col("first_load"))


def _find_existing_loads(df: DataFrame, loads: set[int]) -> set[int]:
    existing = df.filter(F.col("load_no").isin(loads)).select("load_no").distinct()
    return {load_no for [load_no] in existing.collect()}
