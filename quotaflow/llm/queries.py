"""Jobs over stored text tables: each takes a session and the folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import byte_bpe, decontamination, embedding_dedup, hard_negatives, jaccard_join, language_mix, periodic_runs, quality, quality_rules, secret_scan, suffix_tree, web_archive
from quotaflow.llm.graph import staged
from quotaflow.sources.tables import table_path

#: Documents that score lower count as bad.
QUALITY_LIMIT = 0.3
#: Stored pages have no time of their own.
CRAWL_DATE = "1970-01-01T00:00:00Z"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, from 0 to folds - 1, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of being of good quality, learned from the labels of four fifths of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    model = quality.fit_quality(documents, labels)
    return quality.score_quality(documents, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted")
    )


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of credentials in each document, and how many there are of each known form."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda span: span["kind"] < secret_scan.KINDS.index("entropy"))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("bigint")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(secret_scan.KINDS)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.describe(known).cast("binary"), 256).alias("base_sha256"), secret_scan.describe(F.col("secrets")).alias("spans"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's main language and its share, learned from three quarters of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_mix.fit_languages(documents.where(_fold(4) != 2))
    main = F.get("languages", F.lit(0))
    return language_mix.infer_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        F.coalesce(main["language"], F.lit("und")).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def derive_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata and plain-text archive records of every stored page."""
    pages = read_table(spark, tables_dir, "pages")
    return web_archive.derive_records(web_archive.responses_from_pages(pages, date=CRAWL_DATE))


def decontaminate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items, and which items these are."""
    index = decontamination.store_index(decontamination.build_index(read_table(spark, tables_dir, "documents")))
    passages = decontamination.find_passages(index, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return decontamination.contamination(index, passages).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its token count and digests of its token ids and of the text decoded from them."""
    model = byte_bpe.serialise_model(byte_bpe.read_ranks())
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(documents, model), model)
    return tokens.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's close neighbours, group, and whether it is the one of its group to keep."""
    links = embedding_dedup.link_vectors(read_table(spark, tables_dir, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability, learned from six sevenths of the ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    return suffix_tree.score_texts(documents, "held_out").withColumnRenamed("id", "doc_id")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of distinct shingles and its group of near copies."""
    links = jaccard_join.link_documents(read_table(spark, tables_dir, "documents"))
    return links.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, the rules it breaks, and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    documents = staged(quality_rules.measured(documents).drop("text"), "text-measures")
    judged = quality_rules.judge(documents, quality_rules.learn_limits(documents))
    measures = [F.col("measures")[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    base_failed = F.arrays_overlap("faults", F.lit(list(quality_rules.FIXED_RULES)))
    return judged.select("doc_id", *measures, base_failed.alias("base_failed"), (F.size("faults") == 0).alias("kept"), "faults")


def describe_repeats(documents: DataFrame) -> DataFrame:
    """For each document, its longest periodic run of words, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text")).select("doc_id", "repeats.*")
    ranked = F.transform("runs", lambda run: F.struct(run["length"].alias("length"), -run["start"], -run["period"], run["start"].alias("start"), run["period"].alias("period")))
    found = found.withColumn("longest", F.array_max(ranked))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col("longest")[name].alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def mine_embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its positives."""
    found = hard_negatives.mine_hard_negatives(embeddings, anchor=F.col("vec_id") % 100 == 0)
    return found.select(*(F.col(name).alias(f"{name}_id") for name in ("anchor", "positive")), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score")
