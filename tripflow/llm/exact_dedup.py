"""Exact deduplication of texts with an extendible-hash index on shared files.

Every text gets a 64-bit key. The key's leading bits point into a directory; the directory doubles until
no bucket holds more than `bucket_rows` texts or its entries use `max_depth` bits. The index is written to
the shared checkpoint folder bucket by bucket, in key order: one task owns a bucket, which is a range of
keys. Inside a bucket, texts whose keys collide are told apart by comparing
their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripflow.llm.tables import read_table, written

# Runs of characters that lower() may see: A-Z and all that have no lower case. "." is one of the rest.
_RUNS = r"(?s)[A-Z[^\p{Lu}\p{Lt}\p{Nl}\p{So}]]+|."


def normalised(text: Column) -> Column:
    """Text with A-Z in lower case and nothing else changed; null becomes empty.

    lower() also changes letters such as É, so it gets the whole text only if that is ASCII throughout, and
    else the runs between such letters. translate() would do, but takes many times longer.
    """
    text = F.coalesce(text, F.lit(""))
    one_special = lambda run: (F.length(run) == 1) & (F.octet_length(run) > 1)
    runs = F.transform(
        F.regexp_extract_all(text, F.lit(_RUNS), F.lit(0)), lambda run: F.when(one_special(run), run).otherwise(F.lower(run))
    )
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.array_join(runs, ""))


def directory(counts: dict[int, int], bucket_rows: int, max_depth: int) -> list[int]:
    """Bucket of each directory entry, after doubling until no bucket can or need be split.

    `counts` has the number of texts by the key's first `max_depth` bits, so it has 2**max_depth entries
    at most. Buckets are numbered by the first entry that points to them.
    """
    size = 1 << max_depth
    entries = [0] * size
    pending = [(0, size)]
    while pending:
        start, width = pending.pop()
        if width > 1 and sum(counts.get(i, 0) for i in range(start, start + width)) > bucket_rows:
            pending += [(start, width // 2), (start + width // 2, width // 2)]
        else:
            entries[start : start + width] = [start] * width
    return entries


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 8192, max_depth: int = 12
) -> DataFrame:
    """One row per row of `docs`: its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when they are identical after A-Z become lower case. The row with the largest id of a
    group stays. A null text counts as empty; an empty table gives an empty result; other columns of
    `docs` are not read. Rows that share the id that stays are all marked as kept.
    """
    keyed = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body")).select(
        "id", "body", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256")
    )
    entries = written(keyed, "dedup-entries")
    prefix = F.shiftrightunsigned("key", 64 - max_depth).cast("int")
    counts = {r["p"]: r["count"] for r in entries.groupBy(prefix.alias("p")).count().collect()}
    bucket = F.element_at(F.lit(directory(counts, bucket_rows, max_depth)), prefix + 1)
    # Grouping by the text itself, after its key, is what compares the bytes of a chain.
    index = written(
        entries.groupBy("key", "body", "text_sha256")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(bucket.alias("bucket"), "key", "text_sha256", "keep_id", "group_size")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key"),
        "dedup-index",
    )
    return (
        entries.select("id", "key", "text_sha256")
        .join(index, ["key", "text_sha256"])
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
            "bucket",
        )
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
