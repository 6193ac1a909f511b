"""Tables that grow by runs over numbered deliveries.

A run takes the deliveries after the last one that an earlier run has finished, writes
what they add, and is committed last. A run that stops halfway was never committed: what it
wrote isn't read, and the next run starts from the same delivery. Committed files are never
rewritten, so a reader always sees the state after some whole run. One run at a time may write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.session import path_exists


@dataclass
class RunStore:
    """Tables under ``root`` with one folder per run; a run is named after its last delivery."""

    spark: SparkSession
    root: str

    def runs(self) -> list[int]:
        """Last deliveries of all committed runs, ascending."""
        commits = f"{self.root.rstrip('/')}/commits"
        if not path_exists(self.spark, commits):
            return []
        return sorted(r.upto for r in self.spark.read.schema("upto long").parquet(commits).collect())

    def _folder(self, table: str, upto: int) -> str:
        return f"{self.root.rstrip('/')}/{table}/{upto:012d}"

    def waiting(self, deliveries: DataFrame, until: int | None = None) -> tuple[DataFrame, int, int] | None:
        """Deliveries that no run has taken, with the last one taken and the last one waiting; None without any.

        ``until`` leaves later deliveries to another run.
        """
        done = (self.runs() or [-1])[-1]
        new = deliveries.where(F.col("delivery_seq") > done)
        if until is not None:
            new = new.where(F.col("delivery_seq") <= until)
        last = new.agg(F.max("delivery_seq")).first()[0]
        return None if last is None else (new.where(F.col("delivery_seq") <= last), done, last)

    def write(self, table: str, upto: int, rows: DataFrame) -> DataFrame:
        """Write what a run adds to ``table`` and return it read back."""
        rows.write.mode("overwrite").parquet(self._folder(table, upto))
        return self.spark.read.schema(rows.schema).parquet(self._folder(table, upto))

    def commit(self, upto: int) -> None:
        """Make everything that the run up to ``upto`` wrote visible."""
        self.spark.range(1).select(F.lit(upto).cast("long").alias("upto")).write.mode("append").parquet(
            f"{self.root.rstrip('/')}/commits"
        )

    def read(self, table: str, schema: str, only_last: bool = False) -> DataFrame:
        """Rows of all committed runs, or of the last one."""
        runs = self.runs()[-1:] if only_last else self.runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._folder(table, r) for r in runs])
