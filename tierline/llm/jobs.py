"""Corpus jobs over the tables of one folder; each takes (spark, data_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import (
    collocations, decontaminate, exact_dedup, histogram_packing, language, licenses, packing, pseudonyms, repeats, sharding, simhash,
)
from tierline.llm.tables import read_table

#: Session setting with the secret key of the pseudonyms.
PSEUDONYM_KEY = "spark.tierline.pseudonymKey"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or contains, to keep or drop documents by their terms."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards in two regions, and where each document goes if a ninth shard is added.

    Placement depends on doc_id and the number of shards alone (law ``key``);
    the ninth shard opens a region and takes documents only into itself.
    """
    docs = read_table(spark, data_dir, "documents")
    placed = sharding.assign_shards(docs, sharding.even_tree(8), sharding.even_tree(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash.near_groups(read_table(spark, data_dir, "documents"), width=4, max_bits=4)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt without the fifth that is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    found = language.language_of(docs["text"], language.learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    sequences = packing.pack(read_table(spark, data_dir, "documents"))
    checked = F.transform("pieces", lambda p: F.struct(
        p.alias("at"), F.crc32(F.substr("tokens", (p["offset"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))).alias("ids_crc32")
    ))
    return sequences.select("sequence_id", F.explode(checked).alias("piece")).select(
        "piece.at.doc_id", "piece.at.piece", "piece.at.start", "piece.at.length", "piece.ids_crc32", "sequence_id", "piece.at.offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, and where."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal values replaced by pseudonyms that stay the same across documents.

    The key is the session setting ``spark.tierline.pseudonymKey``.  Without one a
    run draws its own key, so its pseudonyms can't be linked to those of other runs.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), key)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text apart from white space, and the one to keep."""
    groups = exact_dedup.copy_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes or more that occur elsewhere too."""
    found = repeats.repeated_passages(read_table(spark, data_dir, "documents"))
    sizes = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", sizes.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to four words that hold together, best first in each language, to learn terms and boilerplate."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def unpadded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens that need no padding."""
    pieces = histogram_packing.pack_by_histogram(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
