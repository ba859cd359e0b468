"""Jobs over the text, vector and page tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import language
from tunestar.llm.bpe import Tokenizer
from tunestar.llm.clusters import cluster
from tunestar.llm.grid import on_grid
from tunestar.llm.licenses import license_notices
from tunestar.llm.line_dedup import drop_repeated_lines
from tunestar.llm.mixing import mix_sources, plain_text_quality
from tunestar.llm.near_documents import near_duplicates
from tunestar.llm.near_vectors import near_duplicate_vectors
from tunestar.llm.passages import remove_repeated_passages
from tunestar.llm.secrets import find_secrets
from tunestar.llm.vector_search import nearest_neighbours
from tunestar.llm.warc import read_archive, write_archive
from tunestar.llm.whitening import whiten
from tunestar.session import new_run_dir
from tunestar.sources.tables import read_table

# Weights of sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def repeating_weight(weights: tuple[int, ...] = SOURCE_WEIGHTS) -> Column:
    """Weight of a source by its place in the order of names."""
    return F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by models that have not seen a held-out quarter."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    identifier = language.fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(identifier, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.rejected"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows, by inner product, of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    encoded = Tokenizer(spark, tokenizer).tokenize(documents(spark, data_dir).select("doc_id", "text"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then list its records as read back."""
    folder = new_run_dir(spark, "pages") + "/archive"
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are gone."""
    left = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_duplicates(documents(spark, data_dir), shingle_words=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    docs = documents(spark, data_dir)
    mixed = mix_sources(docs, repeating_weight(), quality=plain_text_quality(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", license_notices(docs).alias("l")).select("doc_id", "l.*")
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of known forms, and where all of them stand."""
    found = find_secrets(documents(spark, data_dir)).select("doc_id", "secrets", "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(places(F.col("secrets")), 256).alias("base_sha256"),
                        places(F.array_sort(F.concat("secrets", "random"))).alias("spans"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that start earlier are gone."""
    left = remove_repeated_passages(documents(spark, data_dir), size=100)
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, with how tight the clusters are."""
    found = cluster(read_table(spark, data_dir, "embeddings"), clusters=16, rounds=3)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading components of every embedding, uncorrelated and of unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten(vectors.select("vec_id", on_grid(F.col("embedding"), steps=64, shift=1_000_000).alias("x"))).withColumnRenamed("id", "vec_id")
