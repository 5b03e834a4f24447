"""Queries over a data folder's corpus tables, one function per job: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (
    credentials,
    divergence,
    language,
    language_model,
    merkle,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    url_filter,
    word_bpe,
)
from logsift.sources.storage import run_folder
from logsift.sources.tables import load_table

#: Tokens in a packed sequence, and shards of the documents.
CAPACITY, SHARDS = 1024, 24

URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: remainder 2 of its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 2, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's allow or block verdict, with the rule behind it."""
    pages = url_filter.filter_urls(load_table(spark, folder, "pages"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is kept from training."""
    docs = load_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4))
    model = language.fit_languages(docs.where("not held_out"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    docs = quality.judge_quality(load_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed",
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its group of near duplicates."""
    groups = simhash.duplicate_groups(load_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in packed training sequences."""
    docs = load_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), 2, CAPACITY)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, CAPACITY)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets by kind, with a digest of those that are secrets by themselves."""
    docs = credentials.find_credentials(load_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in compressed token files, written and read again."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(load_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), 0)
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def word_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-based token ids and of the text they decode to."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    found = word_bpe.encode_and_decode(docs, _tokenizer("word_bpe_49k.json"))
    return found.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents is kept from training."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", held_out(F.col("doc_id"), 7).alias("held_out"))
    model = language_model.train_ngrams(docs.where("not held_out"))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place there, and its shard once there is one more."""
    tree = sharding.even_tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree, SHARDS)).alias("grown_shard"),
    )
    placed = sharding.place_rows(docs, tree)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest, proof and root, and whether the proof notices changed texts.

    A third of the documents is checked with its text in lower case; the proof holds only
    where that changes nothing.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    docs = load_table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, url_filter.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "lang", merkle.row_digest([F.col(c) for c in (*columns, "text")]).alias("leaf"),
        merkle.row_digest([*(F.col(c) for c in columns), changed]).alias("found"),
    )
    proved = merkle.prove_rows(leaves, "leaf", "doc_id", "lang").withColumn("folded_root", merkle.fold_proof(F.col("found"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda step: step["siblings"]), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that mark each source."""
    return divergence.source_divergence(load_table(spark, folder, "documents"))
