"""Ready-to-run reports over a data folder, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import chunk_bpe, decontamination, language_model, merkle, mixing, repeats, simhash, sketch_search, substrings, token_files, top_k, toxicity, web_archive
from vidpulse.llm.language_model import fold
from vidpulse.llm.storage import new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, for 3-word shingles and 3 bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that remain once passages of 20 words found earlier are removed."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = language_model.score_with_training_fold(docs, fold(F.col("doc_id"), 5) == 1)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


TOXIC_SCORE = 0.3
"""Score from which a document counts as toxic."""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    scored = toxicity.score_with_training_fold(docs, labels, fold(F.col("doc_id"), 4) == 2)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


SOURCE_WEIGHTS = (3, 1, 2)
"""Weights of the sources in order of their names, repeating."""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.weights_in_order(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*", F.expr("leak.matched_words / leak.item_words").alias("coverage"))


END_OF_TEXT = 2
"""Token id behind every document."""


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from the files written."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, END_OF_TEXT)
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the web archives written from the pages say about each page."""
    path = new_folder(spark, "archives")
    web_archive.write_archives(_table(spark, data_dir, "pages"), path)
    return web_archive.read_records(web_archive.read_index(spark, path), with_payload=False).drop("url", "payload")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, components in 64ths."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k.search(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that remain once strings of 400 bytes found twice are removed."""
    found = substrings.remove_strings(_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds when one row in seven is altered."""
    docs = _table(spark, data_dir, "documents")
    altered = F.when(fold(F.col("doc_id"), 7) == 0, F.expr("try_add(n_chars, 1)")).otherwise(F.col("n_chars"))
    digests = [merkle.row_digest(["doc_id", "source", "lang", n_chars, "text"]) for n_chars in ("n_chars", altered)]
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), digests[0].alias("digest"), digests[1].alias("claimed"))
    proven = merkle.with_proofs(leaves, ["doc_id"]).withColumn("folded_root", merkle.folded("claimed", "path"))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", merkle.proof_digest("path").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = token_files.default_tokenizer()
    found = chunk_bpe.decode(chunk_bpe.encode(_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return sketch_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
