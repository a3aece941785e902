"""Tables that jobs write, kept in versions.

Parquet has no transactions, so a job never changes files that somebody may be reading.  It
writes a new folder and then publishes it: one more row in the store's log says which folders
make up the table from now on.  An append adds its folder to those of the version before, a
replacement stands alone.  A job that fails leaves at most a folder that no version names.
Readers that hold an older version can go on reading it.

* A write may carry the name of its ``batch``.  A batch that the log already has is not written
  again, so a job that is repeated after a failure changes nothing.
* Columns whose names begin with ``_`` say what a job did with a row.  They are stored with it and
  returned to the job, and left out when the table is read.
* A table that the store has not written yet is read from the ``source`` folder.

Each table needs a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carlot.session import scratch_path
from carlot.sources.tables import read_table, table_path

LOG_SCHEMA = ("table string, version bigint, batch string, folders array<string>, counts map<string,bigint>, "
              "written_at timestamp")


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files below ``path``; no rows if there is no such folder.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def visible(df: DataFrame) -> DataFrame:
    """``df`` without the columns that say what a job did."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


class TableStore:
    """Versioned tables below ``path``; without one, in a new folder of the session's shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None, source: str | None = None):
        self.spark, self.source = spark, source
        self.path = (path or scratch_path(spark, "tables")).rstrip("/")

    def log(self) -> DataFrame:
        """One row per version of every table, with the counts that its job reported."""
        return read_if_there(self.spark, f"{self.path}/log", LOG_SCHEMA)

    def last(self, table: str) -> Row | None:
        """The newest version's log entry."""
        return self.log().where(F.col("table") == table).orderBy(F.desc("version")).first()

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table's newest or given version.  Columns that a part lacks are NULL in its rows."""
        if version is None:
            entry = self.last(table)
        else:
            entry = self.log().where((F.col("table") == table) & (F.col("version") == version)).first()
        if entry is None:
            if self.source is None or version:
                raise LookupError(f"no version {version or ''} of the table {table}")
            return read_table(self.spark, self.source, table)
        return visible(self.spark.read.option("mergeSchema", True).parquet(*entry.folders))

    def has(self, table: str) -> bool:
        """Whether the store itself has written the table."""
        return self.last(table) is not None

    def append(self, table: str, rows: DataFrame, counts: Mapping[str, Column] | None = None,
               batch: str | None = None, widen: bool = False) -> DataFrame:
        """Add rows to a table and return them as stored.

        Empty strings become NULL.  Columns get the table's order and types, and absent ones are NULL; with
        ``widen``, new columns join the table and its old rows have NULL there.
        """
        entry = self.last(table)
        base = list(entry.folders) if entry else []
        if entry or self._in_source(table):
            base = base or [table_path(self.source, table)]
            fields = self.read(table).schema.fields
            known = {f.name for f in fields}
            extra = [c for c in rows.columns if c not in known and (widen or c.startswith("_"))]
            rows = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                 for f in fields], *extra)
        rows = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c, kind in rows.dtypes if kind == "string"})
        return self._publish(table, rows, base, counts, batch)

    def replace(self, table: str, rows: DataFrame, counts: Mapping[str, Column] | None = None,
                batch: str | None = None) -> DataFrame:
        """Make ``rows`` the table's content and return them as stored.  They may come from the table itself."""
        return self._publish(table, rows, [], counts, batch)

    def _in_source(self, table: str) -> bool:
        if self.source is None:
            return False
        try:
            return bool(read_table(self.spark, self.source, table).columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def _publish(self, table: str, rows: DataFrame, base: list[str], counts: Mapping[str, Column] | None,
                 batch: str | None) -> DataFrame:
        if batch is not None:
            done = self.log().where((F.col("table") == table) & (F.col("batch") == batch)).first()
            if done is not None:
                return self.spark.read.parquet(done.folders[-1])
        folder = f"{self.path}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder)
        found = written.agg(F.count("*").alias("rows"), *[F.count_if(c).alias(k) for k, c in (counts or {}).items()]).first()
        entry = self.last(table)
        row = (table, entry.version + 1 if entry else 1, batch, [*base, folder], found.asDict())
        (self.spark.createDataFrame([row], LOG_SCHEMA.rsplit(",", 1)[0]).withColumn("written_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{self.path}/log"))
        return written
