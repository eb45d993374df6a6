"""An archive of raw records, each once, by source and day of arrival."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schemas import ENVELOPE

#: What makes a record one record, however often it is read.
IDENTITY = ["source", "stream", "partition", "offset"]
ARCHIVE = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("stream", T.StringType()), *ENVELOPE.fields, T.StructField("day", T.DateType())]
)


class RecordArchive:
    """Records under ``root``, in a folder for each source and day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        """All records; a condition on ``source`` or ``day`` reads only those folders."""
        try:
            return self.spark.read.schema(ARCHIVE).parquet(self.root).select(*ARCHIVE.fieldNames())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ARCHIVE)

    def add(self, records: DataFrame) -> None:
        """Add records (``source``, ``stream`` and the envelope) that are not there yet.

        A micro-batch that is tried again, or records that are read again later, thus add nothing.
        """
        fresh = records.withColumn("day", F.to_date("timestamp")).dropDuplicates(IDENTITY).persist()
        try:
            stored = self._stored_beside(fresh)
            new = fresh.join(stored, IDENTITY, "left_anti")
            new.hint("rebalance", "source", "day").write.mode("append").partitionBy("source", "day").parquet(self.root)
        finally:
            fresh.unpersist()

    def _stored_beside(self, records: DataFrame) -> DataFrame:
        """Identities of stored records, read only from folders of the sources and days that ``records`` have."""
        folders = records.select("source", "day").distinct().collect()  # one for each source and day
        sources, days = {r.source for r in folders}, {r.day for r in folders}
        return self.read().where(F.col("source").isin(sources) & F.col("day").isin(days)).select(*IDENTITY)

    def positions(self) -> DataFrame:
        """The last offset archived of each partition or shard, from which a new stream could go on."""
        # Offsets are digits, so of two the longer one is greater.
        newest = F.max(F.struct(F.length("offset"), "offset"))["offset"]
        return self.read().groupBy("source", "stream", "partition").agg(newest.alias("offset"))
