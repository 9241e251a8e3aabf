"""Upload batches of the stored sales lines.

An upload is stamped per line; a batch is one UTC minute of stamps and one
period.  Nothing checks uploads, so a file loaded twice is simply two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.functions.fiscal import upload_minute
from quotaflow.functions.money import sum0

PERIOD = ("period_year", "period_month")
UNCOUNTED = ("id", "uploaded_at", "uploaded_by")


def list_upload_batches(sales: DataFrame) -> DataFrame:
    """Batches per upload minute and period, newest first."""
    return (
        sales.groupBy(upload_minute("uploaded_at").alias("upload_group_id"), *PERIOD)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
            F.min("uploaded_at").alias("uploaded_at"),
            F.min("uploaded_by").alias("uploaded_by"),
        )
        .orderBy(F.col("uploaded_at").desc())
    )


def duplicate_upload_detection(sales: DataFrame) -> DataFrame:
    """Batches that re-load lines already present in an earlier batch.

    Lines are first counted per content (every column but id and stamps,
    nulls equal) and upload minute; that aggregation combines copies
    map-side, so even a line copied millions of times reaches the shuffle as
    one row per task.  Per content, the earliest minute is the original and
    every line in a later minute is a repeat; a content has one row per
    minute it appears in, so the window over it is small.  A content travels
    as its SHA-256, with the period and amount that the result needs.
    """
    content = F.to_json(F.array(*[F.col(c).cast("string") for c in sales.columns if c not in UNCOUNTED]))
    lines = sales.select(
        F.unhex(F.sha2(content, 256)).alias("_content"), *PERIOD, "amount", upload_minute("uploaded_at").alias("_grp")
    )
    per_minute = lines.groupBy("_content", *PERIOD, "amount", "_grp").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("_grp").over(Window.partitionBy("_content"))
    flagged = per_minute.withColumn("_repeat", F.col("_grp") > first)
    per = flagged.groupBy(F.col("_grp").alias("upload_group_id"), *PERIOD).agg(
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_repeat"), F.col("_n"))), F.lit(0)).alias("repeat_lines"),
        sum0(F.when(F.col("_repeat"), F.col("amount") * F.col("_n"))).cast("decimal(38,4)").alias("repeat_amount"),
    )
    return per.where(F.col("repeat_lines") > 0).select(
        "upload_group_id", *PERIOD, F.col("lines").cast("long"), F.col("repeat_lines").cast("long"), "repeat_amount",
        (F.col("repeat_lines").cast("double") / F.col("lines").cast("double")).alias("repeat_share"),
    )
