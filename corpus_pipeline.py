"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Its result is written as Parquet to the shared checkpoint
directory and read back, so executor loss only requires recomputing the current stage. All stages except the last
preserve their input columns. See the operators' docstrings for how they handle null and empty texts,
duplicate rows and empty tables.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from catalog_press.llm.carried import (
    unwrap_passthrough_columns,
    wrap_passthrough_columns,
)
from catalog_press.llm.decontamination import find_contamination
from catalog_press.llm.near_duplicates import drop_near_duplicates
from catalog_press.llm.packing import assemble_sequences, pack_best_fit
from catalog_press.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    build_training_pieces,
)
from catalog_press.llm.runtime import materialize_result
from catalog_press.llm.substrings import remove_repeated_passages
from catalog_press.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on ``labels``. Keep all if there are no usable labels."""
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    if not model.ensembles:
        return docs
    return unwrap_passthrough_columns(
        model.score(_to_operator_input(docs)).filter(
            col("toxicity") < TOXICITY_THRESHOLD
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word passages, update ``n_chars``, and drop documents emptied by the removal."""
    deduplicated_df = remove_repeated_passages(
        _to_operator_input(docs), window=20
    ).filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" not in docs.columns:
        return unwrap_passthrough_columns(deduplicated_df, "text")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("carried.n_chars")
    )
    return unwrap_passthrough_columns(
        deduplicated_df.withColumn("n_chars", n_chars), "text", "n_chars"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    annotated_df = find_contamination(
        _to_operator_input(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_passthrough_columns(annotated_df.filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and bin-pack them into sequences of 4,096 tokens."""
    return pack_best_fit(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each checkpoint once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.release()
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the original row so operator outputs can't overwrite its columns."""
    return wrap_passthrough_columns(docs, doc_id=col("doc_id"), text=col("text"))


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into a Parquet table of training sequences."
    )
    parser.add_argument(
        "folder",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.folder)).write.parquet(args.output)


if __name__ == "__main__":
    main()
