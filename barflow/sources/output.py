"""Read and write the tables and reports in a job's output folder."""

import logging
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barflow.sources.csv_tables import read_csv, write_csv
from barflow.sources.files import Location
from barflow.sources.scratch import new_unique_folder

log = logging.getLogger(__name__)


class Output:
    """A job's output folder. Each table is a named subfolder; other contents are left untouched.

    The save methods return a DataFrame read back from storage, so a job returns exactly what it
    wrote and downstream steps do not recompute it.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Output":
        """Return an output at ``output_dir``, defaulting to a new folder on shared storage."""
        return cls(
            Location(spark, output_dir)
            if output_dir
            else new_unique_folder(spark, "output")
        )

    def within(self, name: str) -> "Output":
        """Return an output in a subfolder, for one stage of a larger job."""
        return Output(self.folder / name)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return (self.folder / name).path

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return (self.folder / name / "_SUCCESS").exists()

    def load(self, name: str) -> DataFrame:
        """Read a Parquet table saved by this or an earlier run."""
        if not self.has(name):
            raise FileNotFoundError(f"No finished table {name} in {self.folder}")
        return self.spark.read.parquet(self.path(name))

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table."""
        df.write.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        log.info("Saved %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_csv(self, name: str, df: DataFrame, types: dict[str, str]) -> DataFrame:
        """Overwrite a CSV table with the columns in ``types``."""
        write_csv(df.select(*types), self.path(name))
        log.info("Saved %s", self.path(name))
        return read_csv(self.spark, self.path(name), types)

    def archive(
        self, name: str, df: DataFrame, run_stamp: str | None = None
    ) -> DataFrame:
        """Archive rows in a ``yyyyMMdd_HHmmss`` partition, defaulting to the current UTC time.

        Only that ``run_stamp`` partition is overwritten, and only this run's rows are returned.
        """
        run_stamp = run_stamp or datetime.now(UTC).strftime("%Y%m%d_%H%M%S")
        if not re.fullmatch(r"[0-9]{8}_[0-9]{6}", run_stamp):
            raise ValueError(
                f"A run stamp is written yyyyMMdd_HHmmss, not {run_stamp!r}"
            )
        saved_df = self.save(f"{name}/run_stamp={run_stamp}", df)
        return saved_df.withColumn("run_stamp", lit(run_stamp))

    def report(self, **reports: DataFrame) -> None:
        """Save auxiliary reports under ``reports/``, as tables since they grow with the input."""
        self.side_by_side(
            *(partial(self.save, f"reports/{name}", df) for name, df in reports.items())
        )

    def report_batch(self, batch_id: int, **reports: DataFrame) -> None:
        """Save a micro-batch's reports. A replayed batch overwrites its own partition."""
        self.report(**{f"{name}/batch={batch_id}": df for name, df in reports.items()})

    def side_by_side(self, *steps: Callable[[], object]) -> list:
        """Run independent steps as concurrent Spark jobs and return their results in order."""
        with ThreadPoolExecutor(len(steps)) as pool:
            wrap_target = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(copy_context().run, wrap_target(step)) for step in steps
            ]
            return [future.result() for future in futures]
