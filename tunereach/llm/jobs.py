"""Jobs that apply the operators to whole stored tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunereach.llm import (chat_format, decontamination, language_id, license_scan, line_dedup, near_duplicates,
                           nearest_vectors, packing, prefix_trie, quality, secret_scan, url_filter, whitening)
from tunereach.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, with the document to keep."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle=4)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    held_out = language_id.held_out(F.col("doc_id"), 3, 1)
    prototypes = language_id.learn_prototypes(documents.filter(~held_out))
    return (language_id.identify_languages(documents, prototypes)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    held_out = language_id.held_out(F.col("doc_id"), 4, 2)
    labels = read_table(spark, root, "labels").select("doc_id", "quality").filter(~held_out)
    trees = quality.learn_quality(documents.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score_quality(documents, trees).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those found by known patterns, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))
    spans = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{0}')) as long) as n_{0}"
    return found.selectExpr("doc_id", *[count.format(k) for k in ("assign", "access", "hex")],
                            f"sha2({spans.format('''filter(secrets, s -> s.kind != 'random')''')}, 256) as base_sha256",
                            f"{spans.format('secrets')} as spans")


def vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file ``byte_bpe_50k.json`` of a folder; without one, the environment variable TOKENIZER_DIR names it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of 1024 tokens in the vocabulary of ``vocabulary``, documents ending in id 2.

    Control strings inside texts get their own ids, as the tokenizer gives them.
    """
    return packing.pack_documents(documents, vocabulary(tokenizer_dir), end_id=2, control_strings=True)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with the CRC-32 of its ids."""
    pieces = pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest_vectors.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


#: Host and path rules for crawled pages; the longest that fits decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page by its url: by rule, else by how often its host serves bad documents.

    A page's url ends in the number of the document that it holds. It counts as
    bad when the document is labelled toxic or of low quality.
    """
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    number = F.regexp_extract(url_filter.url_path(F.col("url")), r"^/[^/]*/(\d+)", 1).try_cast("long")
    bad = ((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).cast("int")
    held = pages.select(url_filter.url_host(F.col("url")).alias("host"), number.alias("doc_id"))
    outcomes = held.join(labels.select("doc_id", bad.alias("bad")), "doc_id", "left")
    return url_filter.judge_urls(pages, URL_RULES, outcomes)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: turns, learned text and length, as digests."""
    read = chat_format.read_conversations(chat_format.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long").alias("formatted_chars"))


def trie_nodes(turns: DataFrame, turnless: DataFrame) -> DataFrame:
    """The prefix trie of conversations: a row per node, with what caching its subtree's shared turns saves.

    ``ends_sha256`` is the digest of the conversations that end at the node.
    """
    nodes, ends = prefix_trie.prefix_trie(turns, turnless)
    nodes = nodes.join(prefix_trie.end_digests(ends), ["key_a", "key_b"], "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved_bytes").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and statements of every document: counts, first and last place, labels and a score."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    n_base = F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["n"], F.lit(0).cast("long")))
    return found.select("doc_id", "n_words", n_base.alias("n_base"), F.array_min("phrases.first").alias("first_word"),
                        F.array_max("phrases.last").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every sound vector on its eight principal components, a row for each, in units of standard deviations.

    ``deviation`` is null where the exact value has more than 64 bits.
    """
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    rows = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                       "value.whitened", "value.explained", "identity_error")
