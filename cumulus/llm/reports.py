"""The operators applied to whole stored tables: ``<base_dir>/documents.parquet`` and its neighbours."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import (
    alignment,
    overlaps,
    packing,
    passages,
    pieces,
    products,
    pseudonyms,
    quality,
    resampling,
    secrets,
    simhash,
    suffixes,
    toxicity,
)
from cumulus.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
_WORDS = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _words_of(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORDS), F.lit(0))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, base_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )


def pseudonymized_documents(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    The key is the one given, or else that in PSEUDONYM_KEY.  Without either, the run
    has a random key: values stay linked within it, and nobody can undo it.
    """
    secret = key or os.environ.get("PSEUDONYM_KEY", "").encode() or os.urandom(32)
    return pseudonyms.pseudonymize(read_table(spark, base_dir, "documents"), secret)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a checksum of the words kept."""
    cut = passages.drop_repeated_passages(read_table(spark, base_dir, "documents"))
    kept = F.sha2(F.array_join(_words_of("text"), " "), 256)
    return cut.select("row_.doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each document and whether it is kept."""
    return quality.judge(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    grouped = simhash.group_near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, radius=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of secrets of each kind in each document, and where all of them are."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.expr(f"filter(spans, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of piece ids of each document, and checksums of the ids and of the text decoded from them."""
    done = pieces.encode_and_decode(read_table(spark, base_dir, "documents"), tokenizer_file(PIECE_VOCABULARY, tokenizer_dir))
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has not seen the labels of one row in five."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def best_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner products with each twentieth vector."""
    return products.largest_products(read_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document lie in repeated strings, and a checksum of the bytes kept."""
    cut = suffixes.drop_repeated_strings(read_table(spark, base_dir, "documents"))
    return cut.select("row_.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual these links are in the corpus."""
    a, b = (tokenizer_file(name, tokenizer_dir) for name in (PACKING_TOKENIZER, PIECE_VOCABULARY))
    return alignment.align_documents(read_table(spark, base_dir, "documents"), a, b)


def resembling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts; all rows with their scores."""
    drawn = resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles share 85 percent or more."""
    return overlaps.group_overlapping(read_table(spark, base_dir, "documents"), size=4, percent=85)
