"""Ready-made jobs of ``(spark, tables_folder)`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm import byte_pairs, centroids, chat, compression_rules, main_text, mixing, neighbours, perplexity, pieces, similarity_join, token_files, warc
from tradelake.llm.stored import fresh_path, stored
from tradelake.sources.tables import read_input


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of documents that were labelled good and not toxic."""
    return read_input(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and describe what the files hold."""
    path = fresh_path(spark, "tokens")
    token_files.write(read_input(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    text = F.col("text")
    docs = read_input(spark, folder, "documents").select(
        "doc_id", "source", mixing.count_words(text).alias("words"), mixing.prose_weight(text).alias("weight")
    )
    mixed = mixing.mix(stored(docs, "mix-sizes"), F.col("words"), F.col("weight"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, compression ratios and the verdict for every document."""
    return compression_rules.apply_rules(read_input(spark, folder, "documents"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation of a table of turns, and describe what the written output holds."""
    written = stored(chat.format_trees(chat.thread_turns(turns)), "conversations")
    parsed = written.select(
        F.col("tree").alias("conv_id"),
        chat.read_turns(F.col("text")).alias("turns"),
        chat.learned_text(F.col("text"), F.col("spans")).alias("learned"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(read_input(spark, folder, "documents").select("doc_id", "text"), model)
    original = F.replace(F.coalesce("text", F.lit("")), F.lit("\u2581"), F.lit(" "))
    written = stored(encoded.select("doc_id", "ids", F.sha2(original, 256).alias("original")), "piece-ids")
    decoded = pieces.decode(written, model, text="decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.sha2("decoded", 256) == F.col("original")).alias("restored"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and the verdict."""
    return perplexity.classify(read_input(spark, folder, "documents"), trusted_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_input(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, equal payloads once, and list what the archives hold."""
    path = fresh_path(spark, "archives")
    path = path if "://" in path else f"file://{os.path.abspath(path.removeprefix('file:'))}"
    files = [row.path for row in warc.write(read_input(spark, folder, "pages"), path).collect()]
    number = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    return warc.read(spark, files, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract(read_input(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and group of near duplicates of every document."""
    return similarity_join.link_near_duplicates(read_input(spark, folder, "documents"))


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with what its centroid is and how well all vectors fit."""
    found = centroids.cluster(read_input(spark, folder, "embeddings"))
    values = F.array_join(F.transform("centroid", lambda v: v.cast("string")), ",")
    total = F.try_sum("inertia").over(Window.partitionBy())
    described = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"), F.sha2(values, 256).alias("centroid_sha256"))
    return found.assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document: digests of its ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(read_input(spark, folder, "documents").select("doc_id", "text"), ranks)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    described = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"))
    return byte_pairs.decode(stored(described, "byte-pair-ids"), ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
