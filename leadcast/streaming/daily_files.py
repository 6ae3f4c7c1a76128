"""Score files as they land in the drop folders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadcast.config import DEFAULT_MODEL
from leadcast.models.store import load_model
from leadcast.plans.daily import publish_json, score_batches
from leadcast.sinks.batch_table import BatchTable, DateClusteredTable
from leadcast.sinks.predictions import read_daily_json
from leadcast.sources import drop_folder
from leadcast.sources.drop_folder import SCORING_FIELDS, ParsedFiles, unpack_envelopes
from leadcast.streaming.job import StreamJob


class DailyScoring(StreamJob):
    """Maintains one JSON object of predictions per date in the job's ``predictions`` subfolder.

    Each file is parsed once, and its records are stored. Source pruning depends on all of a date's
    data, so one late file can change other sessions' predictions. Every date that receives an
    accepted file is therefore rescored from its stored records; other dates are unchanged. The
    model is reloaded for each micro-batch, so a newly saved version takes effect without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        model_name: str = DEFAULT_MODEL,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.model_folder = model_folder
        self.model_name = model_name
        self.output_folder = f"{folder}/predictions"

    @cached_property
    def quarantine(self) -> BatchTable:
        """Rejected files and records, with the rejection ``reason``."""
        return self._table("quarantine", drop_folder.REJECTS_SCHEMA)

    @cached_property
    def _entries(self) -> DateClusteredTable:
        return self._dated_table(
            "records", drop_folder.entry_schema(SCORING_FIELDS), "batch_date"
        )

    def start(self, files: DataFrame) -> list[StreamingQuery]:
        """Start consuming ``file_path`` and ``body`` rows, e.g. from ``stream_drop_folder``."""
        return [self._start(files, self._take)]

    def read(self) -> DataFrame:
        """Return the current predictions, with a null session and prediction for an empty date."""
        return read_daily_json(self.spark, self.output_folder)

    def _take(self, batch_name: str, files: DataFrame) -> None:
        parsed_files = ParsedFiles(
            self._entries.append(batch_name, unpack_envelopes(files, SCORING_FIELDS))
        )
        self.quarantine.append(batch_name, parsed_files.rejects)
        dates = [b.date for b in parsed_files.batches if b.session_files or b.hit_files]
        if dates:
            self._update(
                batch_name,
                ParsedFiles(
                    self._entries.read().filter(F.col("batch_date").isin(dates))
                ),
            )

    def _update(self, batch_name: str, files_to_score: ParsedFiles) -> None:
        model = load_model(self.spark, self.model_folder, self.model_name)
        publish_json(
            score_batches(files_to_score, model), files_to_score, self.output_folder
        )
