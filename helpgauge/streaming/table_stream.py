"""Base class for streams that are stateless or use Spark-managed state."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import Folder
from helpgauge.sources.tables import AppendTable, PartitionedTable
from helpgauge.streaming.triggers import run_available


@dataclass
class TableStream(ABC):
    """A streaming query from an append-only source table to a sink `table` stored in `output`."""

    output: Folder
    checkpoint: Folder
    rules: Rules = DEFAULT_RULES

    output_mode: ClassVar[str]
    table_type: ClassVar[type[AppendTable | PartitionedTable]]
    table_schema: ClassVar[str]

    @cached_property
    def table(self) -> AppendTable | PartitionedTable:
        return self.table_type(self.output, self.table_schema)

    @abstractmethod
    def transform(self, df: DataFrame, /) -> DataFrame:
        """Transform the source stream into the streaming result."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the result. Implementations must be idempotent."""

    def run_once(self, source: AppendTable) -> None:
        """Process the rows appended since the last run, then stop."""
        run_available(
            self.output.spark,
            self.transform(source.read_stream())
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(self.store),
        )
