"""Jobs that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from catalog_press.llm.decontamination import find_contamination
from catalog_press.llm.language_id import fit_language_model
from catalog_press.llm.lattice import Vocabulary
from catalog_press.llm.licenses import scan_licenses, load_standard_templates
from catalog_press.llm.near_duplicates import near_duplicate_components
from catalog_press.llm.packing import pack_best_fit
from catalog_press.llm.runtime import materialize_result, resolve_vocabulary_path
from catalog_press.llm.substrings import remove_repeated_passages
from catalog_press.llm.tables import read_table
from catalog_press.llm.tokens import token_pieces
from catalog_press.llm.top_k import quantize, top_k_inner_products
from catalog_press.llm.toxicity import ToxicityModel, fit_toxicity
from catalog_press.llm.warc import read_records, resolve_revisits, write_warc
from catalog_press.sources.workspace import store, create_work_folder

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_VOCABULARY_FILE = "piece_bpe_32k.model"

# Matches any run of whitespace other than a single space.
_IRREGULAR_SPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages and return each document's word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_SPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability. A quarter of the documents are held out from training."""
    docs = read_table(spark, folder, "documents")
    return (
        train_toxicity_model(docs, read_table(spark, folder, "labels"))
        .score(docs)
        .select(
            "doc_id",
            _is_toxicity_test_row().alias("held_out"),
            col("toxicity").alias("score"),
            (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~_is_toxicity_test_row()))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document by matching the standard license templates."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents"), load_standard_templates(spark)
    )
    return scanned.select("doc_id", "licenses", "license_matches")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by inner product, with components quantized to 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    components = near_duplicate_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to temporary WARC files, read them back and return each page's record metadata."""
    warc_folder = create_work_folder(spark, "warc")

    def run_round_trip() -> DataFrame:
        records = read_records(
            write_warc(read_table(spark, folder, "pages"), warc_folder.path)
        )
        metadata = store(
            records.withColumn("payload_bytes", length("payload").cast("long")).drop(
                "payload", "url"
            )
        )
        resolved = resolve_revisits(metadata.rows, "payload_bytes", "payload_digest")
        return resolved.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )

    try:
        return materialize_result(spark, run_round_trip).rows
    finally:
        warc_folder.release()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    flagged = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        zeroifnull(array_max("benchmark_matches.similarity")).alias("similarity"),
        "benchmark_matches",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's position."""
    return pack_best_fit(
        build_training_pieces(read_table(spark, folder, "documents")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces and add a checksum of each piece's ``token_ids``."""
    pieces = token_pieces(
        docs,
        resolve_vocabulary_path(TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's most likely language. A fifth of the documents are held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_vocabulary_path(LANGUAGE_VOCABULARY_FILE)
    )
    predictions = fit_language_model(docs.filter(~is_held_out), vocabulary).identify(
        docs
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _is_toxicity_test_row() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
