"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept, as written to the
shared folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunereach.llm import decontamination, jobs, language_id, line_dedup, near_duplicates
from tunereach.llm.packing import count_tokens
from tunereach.session import scratch_path
from tunereach.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    return language_id.keep_known_languages(docs, language_id.learn_prototypes(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without long lines that at least three of them share; one document keeps each line."""
    kept = line_dedup.drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of fixed length, a row per piece of a document."""
    return jobs.pack(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


#: Why documents or parts of them go in each stage.
REASONS = {
    "language": "in no language that labelled documents teach",
    "line_dedup": "long lines that at least three documents share",
    "near_dedup": "near duplicate of a document that stays",
    "decontamination": "holds a benchmark item",
}


def run_stages(spark: SparkSession, root: str, names: list[str]) -> list[DataFrame]:
    """The stored documents, and what each of the named stages wrote when applied to what the one before wrote."""
    found, stages = [read_table(spark, root, "documents")], dict(STAGES)
    for name in names:
        path = scratch_path(spark, name)
        stages[name](spark, found[-1], root).write.parquet(path)
        found.append(spark.read.parquet(path))
    return found


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; the result is read from what the last one wrote."""
    return run_stages(spark, root, [name for name, _ in STAGES])[-1]


def corpus_report(spark: SparkSession, root: str) -> DataFrame:
    """What each stage before packing took from the corpus, and why.

    Per stage: its place ``step`` and ``reason``; ``documents`` that came in, ``removed``
    and ``changed`` ones; ``characters`` and ``tokens`` that came in, and how many
    of them went. A text that a stage leaves as it was is tokenized once.
    """
    stages = run_stages(spark, root, list(REASONS))
    key, size = ["doc_id", "text_hash"], ["characters", "tokens"]
    known, sized = None, []
    for docs in stages:
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
        new = texts if known is None else texts.join(known, key, "left_anti")
        path = scratch_path(spark, "text-sizes")
        count_tokens(new.select(*key, "text"), jobs.vocabulary()).write.parquet(path)
        counted = spark.read.parquet(path).dropDuplicates(key)
        known = counted if known is None else known.unionByName(counted)
        sized.append(texts.select(*key).join(known, key))
    rows = []
    for step, (name, before, after) in enumerate(zip(REASONS, sized, sized[1:], strict=False), 1):
        left = after.groupBy("doc_id").agg(F.first("text_hash").alias("new_hash"), *[F.sum(c).alias(f"{c}_left") for c in size])
        held = before.groupBy("doc_id").agg(F.first("text_hash").alias("text_hash"), F.count("*").alias("n"), *[F.sum(c).alias(c) for c in size])
        both = held.join(left, "doc_id", "left")
        rows.append(both.agg(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), F.lit(REASONS[name]).alias("reason"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("documents"), F.count_if(F.col("new_hash").isNull()).alias("removed"),
            F.count_if(F.col("new_hash") != F.col("text_hash")).alias("changed"),
            *[c for name in size for c in (F.coalesce(F.sum(name), F.lit(0)).alias(name), F.coalesce(
                F.sum(F.col(name) - F.coalesce(f"{name}_left", F.lit(0))), F.lit(0)).alias(f"{name}_removed"))]))
    return reduce(DataFrame.unionByName, rows)
