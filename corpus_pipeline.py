"""Turn raw documents into training tokens with five stages built on ``lauter.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All stages but the last preserve their input columns,
whatever their names, and empty input produces empty output. Every stage applies
``SMALL_BUFFER_CONFIG`` to the session without overriding settings made by the caller.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm import bpe
from lauter.llm.contamination import find_benchmark_matches
from lauter.llm.corpus import broadcast_if_small
from lauter.llm.language import fit_language_model
from lauter.llm.lines import remove_repeated_lines
from lauter.llm.queries import read_table, get_word_vocabulary_path
from lauter.llm.similarity import find_duplicate_groups
from lauter.sources.scratch import materialize

# Long texts grow off-heap buffers, and executors do not release that memory.
SMALL_BUFFER_CONFIG = {
    # By default, Python workers receive batches of up to 64 MB, far more than the operators need.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
    # By default, each reader thread retains a native buffer the size of a row group's text column.
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": 2**18,
}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Duplicate rows and rows with a null
    ``lang`` or id are classified like any other row.
    """
    _set_buffer_defaults(spark)
    return docs.filter(fit_language_model(docs).accepts("text"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and update ``n_chars``.

    Documents that become blank are dropped. Null, empty and duplicate rows pass through unchanged.
    """
    _set_buffer_defaults(spark)
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduped.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (80% overlap of five-word shingles).

    Texts without words and rows with a null id are kept. Rows sharing an id are deduplicated.
    """
    _set_buffer_defaults(spark)
    groups = (
        find_duplicate_groups(docs)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    duplicates = materialize(
        groups.agg(is_canonical, F.count("*").alias("n")).filter("NOT stays OR n > 1")
    )
    deduped = _filter_by_doc_ids(
        docs, duplicates.filter("stays"), "semi"
    ).dropDuplicates(["doc_id"])
    return _filter_by_doc_ids(docs, duplicates, "anti").union(deduped)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Null texts and ids are kept."""
    _set_buffer_defaults(spark)
    return _filter_by_doc_ids(
        docs,
        find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")),
        "anti",
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, decoded, n_tokens) for each row. Null texts yield no tokens."""
    _set_buffer_defaults(spark)
    encoded = bpe.encode(docs, get_word_vocabulary_path(), decoded=True)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def _set_buffer_defaults(spark: SparkSession) -> None:
    for key, value in SMALL_BUFFER_CONFIG.items():
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)


def _filter_by_doc_ids(
    docs: DataFrame, materialized_ids: DataFrame, how: str
) -> DataFrame:
    ids = broadcast_if_small(materialized_ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the documents that pass every filter. Each stage reads its input from Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
