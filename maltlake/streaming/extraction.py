"""Streaming jobs that monitor the responses of a running extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.operators.joins import salted_join
from maltlake.operators.paging import (
    MAX_ATTEMPTS,
    REQUEST_KEY,
    is_good_answer,
    plan_runs,
)
from maltlake.storage.scratch import materialize, temporary_tables
from maltlake.streaming.base import EpochLog, StreamJob, deduplicate_stream


class FetchErrorMonitor(StreamJob):
    """Counts requests and failures per tumbling window. Late responses update their event-time window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 600,
        alert_percent: int = 20,
    ) -> None:
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.alert_percent = alert_percent
        schema = (
            "window_start timestamp, requests long, failures long, max_elapsed_ms int"
        )
        self._windows = EpochLog(
            spark, f"{self.folder}/windows", schema, _merge_window_metrics
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        seconds = F.unix_seconds("requested_at")
        requests_df = stream_df.select(
            *REQUEST_KEY,
            F.timestamp_seconds(
                seconds - F.pmod(seconds, F.lit(self.window_seconds))
            ).alias("window_start"),
            (~is_good_answer()).cast("int").alias("failures"),
            F.col("elapsed_ms").alias("max_elapsed_ms"),
        )
        return deduplicate_stream(requests_df)

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        self._windows.append(
            _merge_window_metrics(batch_df.withColumn("requests", F.lit(1))), epoch
        )

    def windows(self) -> DataFrame:
        """Return metrics for each non-empty window, with ``alert`` set if the failure rate reaches the threshold."""
        alert = F.col("failures") * 100 >= F.col("requests") * self.alert_percent
        return self._windows.read().withColumn("alert", alert)


class RunCompletionTracker(StreamJob):
    """Tracks the pages fetched by each attempt of a run and emits one signal per completed run.

    Run plans are computed once. Each micro-batch then processes only the runs for which it has responses.
    """

    def __init__(self, spark: SparkSession, folder: str, runs_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self._plans = materialize(
            plan_runs(runs_df)
            .filter(F.col("total_pages") > 0)
            .select("run_id", "total_pages")
        )
        attempt_schema = "run_id long, total_pages long, attempt int, good_pages long, last_page_at timestamp"
        self._attempts = EpochLog(
            spark, f"{self.folder}/attempts", attempt_schema, _merge_page_counts
        )
        signal_schema = "run_id long, attempt int, completed_at timestamp"
        self.signals = EpochLog(spark, f"{self.folder}/signals", signal_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        successful_df = stream_df.filter(
            F.col("attempt").between(1, MAX_ATTEMPTS) & is_good_answer()
        )
        return deduplicate_stream(
            successful_df.select(
                *REQUEST_KEY, F.col("requested_at").alias("last_page_at")
            )
        )

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        with temporary_tables(self.spark) as materialize_temp:
            pages_df = materialize_temp(batch_df)
            page_counts_df = materialize_temp(pages_df.groupBy("run_id").count())
            run_ids_df = page_counts_df.select("run_id")
            joined_df = salted_join(
                pages_df, self._plans.join(run_ids_df, "run_id", "semi"), page_counts_df
            )
            in_range_df = joined_df.filter(
                F.col("page").between(1, F.col("total_pages"))
            )
            self._attempts.append(
                _merge_page_counts(in_range_df.withColumn("good_pages", F.lit(1))),
                epoch,
            )
            completed_df = _aggregate_by_run(self._attempts.read(run_ids_df)).filter(
                F.col("attempt").isNotNull()
            )
            self.signals.append(
                completed_df.join(self.signals.read(run_ids_df), "run_id", "anti"),
                epoch,
            )

    def progress(self) -> DataFrame:
        """Return the progress of each run that requires at least one page.

        Includes the highest successful page count across attempts and the first complete attempt, if any.
        """
        return self._plans.join(
            _aggregate_by_run(self._attempts.read()), "run_id", "left"
        ).fillna(0, ["good_pages"])


def _aggregate_by_run(attempts_df: DataFrame) -> DataFrame:
    completed_attempt = F.when(
        F.col("good_pages") == F.col("total_pages"), F.col("attempt")
    )
    return attempts_df.groupBy("run_id").agg(
        F.max("good_pages").alias("good_pages"),
        F.min(completed_attempt).alias("attempt"),
        F.min_by("last_page_at", completed_attempt).alias("completed_at"),
    )


def _merge_window_metrics(increments: DataFrame) -> DataFrame:
    return increments.groupBy("window_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.max("max_elapsed_ms").alias("max_elapsed_ms"),
    )


def _merge_page_counts(increments: DataFrame) -> DataFrame:
    return increments.groupBy("run_id", "total_pages", "attempt").agg(
        F.sum("good_pages").alias("good_pages"),
        F.max("last_page_at").alias("last_page_at"),
    )
