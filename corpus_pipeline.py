"""Turn stored documents into clean, distinct, tokenised training text.

Each stage takes (spark, docs, tables_dir) and works on what the stage before
kept.  All but the last return the columns of ``documents``.  Rows are told
apart by a hash of all their values, so null and repeated ids are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality
from quotaflow.llm.graph import staged
from quotaflow.llm.queries import QUALITY_LIMIT, read_table


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_row", F.xxhash64(*docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from their labels, doesn't reject."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model, into="_score").where(F.col("_score") >= QUALITY_LIMIT).drop("_score")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_cut") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("n_cut") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _with_row(docs)
    first = jaccard_join.link_documents(rows, id_column="_row").where("id = component").select(F.col("id").alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; a passage shorter than a whole window, as of a one-word item, is no evidence."""
    rows = _with_row(docs)
    index = decontamination.store_index(decontamination.build_index(rows, id_column="_row"))
    passages = decontamination.find_passages(index, read_table(spark, tables_dir, "benchmark"))
    passages = passages.where(F.col("end") - F.col("start") >= decontamination.WINDOW_WORDS)
    return rows.join(passages.select(F.col("id").alias("_row")), "_row", "left_anti").drop("_row")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their packed token ids, and whether these decode to the text."""
    model = byte_bpe.serialise_model(byte_bpe.read_ranks())
    tokens = byte_bpe.decode(byte_bpe.encode(docs, model), model)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.withColumns({"n_tokens": F.expr("octet_length(token_ids) div 4"), "exact": exact}).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the stored documents, each written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
