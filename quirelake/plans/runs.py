"""Runs: stages that log every attempt, can be retried, and are not repeated once they succeed."""

import contextvars
import functools
import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal, utc_now
from quirelake.operators.merge import last_per_key
from quirelake.operators.monitoring import FAILED, SUCCEEDED
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"


class Run:
    """One execution of some stages against a lake.

    Passing the id of an earlier run resumes it: stages that its log shows as finished are skipped.
    The log has the columns that the monitoring dashboard reads, plus `attempt` and `table_name`.
    """

    def __init__(
        self,
        lake: Lake,
        run_id: str | None = None,
        retries: int = 0,
        retry_delay_sec: float = 0.0,
    ):
        self.lake = lake
        self.run_id = run_id or f"run_{utc_now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        self.retries = retries
        self.retry_delay_sec = retry_delay_sec
        self._attempts: Counter[str] = Counter()
        self._finished: set[str] = set()
        if run_id and lake[RUN_LOG].exists():
            for stage in self.summary().collect():
                self._attempts[stage.stage_name] = stage.attempt
                if stage.status == SUCCEEDED:
                    self._finished.add(stage.stage_name)

    def execute(
        self, stage: str, tables: Sequence[str], work: Callable[[], Sequence[int]]
    ) -> None:
        """Run a stage whose `work` returns a row count per table. The last failure is raised."""
        if stage in self._finished:
            logger.info("%s: %s has already finished", self.run_id, stage)
            return
        for retries_left in range(self.retries, -1, -1):
            logger.info("%s: starting %s", self.run_id, stage)
            started = time.monotonic()
            try:
                with scratch_scope():
                    counts = dict(zip(tables, work(), strict=True))
            except Exception as error:
                self.record(
                    stage, dict.fromkeys(tables, 0), time.monotonic() - started, error
                )
                if not retries_left:
                    raise
                logger.warning(
                    "%s: %s failed and will be retried: %s", self.run_id, stage, error
                )
                time.sleep(self.retry_delay_sec)
            else:
                self.record(stage, counts, time.monotonic() - started)
                self._finished.add(stage)
                return

    def record(
        self,
        stage: str,
        counts: Mapping[str | None, int],
        seconds: float,
        error: Exception | None = None,
    ) -> None:
        """Log one attempt as a row per table. The first table's row gets the highest id."""
        self._attempts[stage] += 1
        serial = time.time_ns() // 1000
        rows = (
            F.struct(
                F.lit(serial - place).alias("id"),
                F.lit(self.run_id).alias("run_id"),
                F.lit(stage).alias("stage_name"),
                F.lit("spark").alias("component"),
                F.lit(count).cast("bigint").alias("processed_records"),
                F.lit(seconds).alias("duration_sec"),
                F.lit(FAILED if error else SUCCEEDED).alias("status"),
                F.lit(error and f"{type(error).__name__}: {error}")
                .cast("string")
                .alias("note"),
                timestamp_literal(utc_now()).alias("created_at"),
                F.lit(self._attempts[stage]).alias("attempt"),
                F.lit(table).cast("string").alias("table_name"),
            )
            for place, (table, count) in enumerate(counts.items())
        )
        one_task = self.lake.spark.range(1, numPartitions=1)
        self.lake[RUN_LOG].append(one_task.select(F.inline(F.array(*rows))))

    def log(self) -> DataFrame:
        """The stored log rows of this run."""
        return self.lake[RUN_LOG].read().filter(F.col("run_id") == self.run_id)

    def summary(self) -> DataFrame:
        """One row per stage: its last attempt, as logged for its first table."""
        return last_per_key(self.log(), ["stage_name"], ["attempt", "id"])


def logged_stage(*tables: str) -> Callable:
    """Turn `job(run, ...)`, which returns its row count for each table, into a stage of the run."""

    def decorate(job: Callable) -> Callable:
        @functools.wraps(job)
        def stage(run: Run, *args, **kwargs) -> None:
            def work() -> Sequence[int]:
                counts = job(run, *args, **kwargs)
                return [counts] if len(tables) == 1 else counts

            run.execute(job.__name__, tables, work)

        return stage

    return decorate


def run_concurrently(spark: SparkSession, *tasks: Callable) -> list:
    """Submit independent Spark actions together, so that one's stragglers leave no core idle.

    Returns their results in order, or raises the first one's error once all have ended.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(task)
            )
            for task in tasks
        ]
    return [future.result() for future in futures]


def overwrite_all(lake: Lake, tables: Mapping[str, DataFrame]) -> list[int]:
    """Replace several tables at once, and return their row counts."""
    writes = (
        functools.partial(lake[name].overwrite, rows) for name, rows in tables.items()
    )
    return run_concurrently(lake.spark, *writes)
