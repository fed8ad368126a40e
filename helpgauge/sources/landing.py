"""Ingest a landing folder incrementally, skipping files that have already been loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.operators.joins import join_lookup
from helpgauge.sources.event_files import (
    event_table,
    get_start_seq,
    is_data_line,
    numbered_lines,
    parse_lines,
)
from helpgauge.sources.folders import Folder
from helpgauge.sources.tables import AppendTable

LEDGER_ENTRY_SCHEMA = (
    "file_name STRING, load_no INT, data_lines BIGINT, loaded BOOLEAN, "
    "first_load_no INT, rows_added BIGINT"
)


class LandingLoader:
    """Appends files with new names to the event table, and records every delivery in a ledger.

    A load is complete once its ledger entries are written. If the loader stops before that, the
    next run retries the load, and the event table skips the batch if it already exists.
    """

    def __init__(self, events: Folder, ledger: Folder) -> None:
        self.events = event_table(events)
        self.ledger = AppendTable(ledger, LEDGER_ENTRY_SCHEMA)

    def run_once(self, landing: Folder) -> None:
        """Process the pending `load_no=N` subfolders of `landing` in ascending order."""
        completed_loads = set(self.ledger.batches())
        for load_no in landing.numbered("load_no"):
            if load_no not in completed_loads:
                start_seq = get_start_seq(self.events, load_no)
                with numbered_lines(
                    landing / f"load_no={load_no}", load_no, start_seq
                ) as lines_df:
                    self._load(lines_df, load_no)

    def _load(self, df: DataFrame, load_no: int) -> None:
        loaded_df = (
            self.ledger.read().filter("loaded").select("file_name", "first_load_no")
        )
        self.events.append(
            parse_lines(join_lookup(df, loaded_df, ["file_name"], "anti")), load_no
        )

        row_counts_df = self.events.read_batch(load_no).groupBy("file_name").count()
        entries_df = (
            df.groupBy("file_name", "load_no")
            .agg(F.count_if(is_data_line()).alias("data_lines"))
            .join(loaded_df, "file_name", "left")
            .join(row_counts_df, "file_name", "left")
            .select(
                "file_name",
                "load_no",
                "data_lines",
                F.isnull("first_load_no").alias("loaded"),
                F.coalesce("first_load_no", "load_no").alias("first_load_no"),
                F.zeroifnull("count").alias("rows_added"),
            )
        )
        self.ledger.append(entries_df, load_no)
