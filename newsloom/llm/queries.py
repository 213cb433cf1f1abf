"""Queries that run the training-data operators with production parameters on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from newsloom.llm import web_archives
from newsloom.llm.decontamination import flag_contamination
from newsloom.llm.language import fit_language_model
from newsloom.llm.main_text import extract_main_text
from newsloom.llm.packing import pack_documents
from newsloom.llm.simhash import near_duplicate_groups
from newsloom.llm.substrings import report_repeats
from newsloom.llm.token_store import TokenStore, write_token_store
from newsloom.llm.tokenizer import Encoder, tokenizer_file
from newsloom.llm.top_k import quantize, top_inner_products
from newsloom.llm.toxicity import fit_toxicity
from newsloom.session import new_shared_path
from newsloom.sources.tables import repartition_small_source, table_path

TOXICITY_THRESHOLD = 0.7

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q JOIN vectors v ON q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with all its columns, repartitioning it if its file is too small to be split across all cores."""
    return repartition_small_source(spark.read.parquet(table_path(data_dir, name)))


def token_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents' token ids to a store, then read each document back by key and checksum its ids."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    output_dir = output or new_shared_path(spark, "tokens")
    write_token_store(
        documents, output_dir, Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    )
    stored_tokens = TokenStore.open(spark, output_dir).read(documents)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences that each follow the corpus's source distribution."""
    return build_packed_pieces(load_table(spark, data_dir, "documents")).drop("ids")


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack the given documents as in ``mixture_packing``, returning each piece with its token ids and their checksum."""
    pieces = pack_documents(
        documents, Encoder(tokenizer_file("word_bpe_49k.json"), end_id=1), length=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and mark its toxic spans. A third of the labels are held out."""
    documents = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "toxic"
    )
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.assess("text").alias("found")
    )
    predicted = (
        (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", "held_out", "found.score", predicted, "found.spans")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        load_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A fifth of the documents are held out."""
    documents = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_language_model(documents.where(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item, verbatim or with different parameters."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return flag_contamination(load_table(spark, data_dir, "documents"), benchmark)


def zipped_web_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages in ZIP packages with deduplicated payloads, then read back each page's record metadata."""
    output_dir = output or new_shared_path(spark, "web-archive")
    web_archives.write_packages(
        load_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    records = web_archives.read_records(
        web_archives.locate_records(web_archives.list_packages(spark, output_dir))
    )
    return web_archives.resolve_revisits(records).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page."""
    pages = load_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages of 50 or more words that occur in an earlier document."""
    return report_repeats(load_table(spark, data_dir, "documents"))


def top_inner_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
