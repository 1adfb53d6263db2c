"""Queries that run each corpus operator on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
The classifiers hold out a fold of the ids, so that their results show how well they generalise.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.llm import bpe
from lauter.llm.contamination import flag_contaminated
from lauter.llm.language import fit_language_model
from lauter.llm.lines import remove_repeated_lines
from lauter.llm.neighbours import nearest_neighbours
from lauter.llm.pii.detector import fit_detector
from lauter.llm.pii.examples import generate_synthetic_examples
from lauter.llm.quality import fit_quality_model
from lauter.llm.shingles import ShingleSimilarity
from lauter.llm.similarity import find_duplicate_groups
from lauter.llm.toxicity import fit_toxicity_model
from lauter.llm.urls import apply_url_rules

# Static URL filtering rules for the crawl, as (host, path, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_word_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the word-level BPE vocabulary path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        get_word_vocabulary_path(),
        decoded=True,
    )
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_duplicate_groups(docs, ShingleSimilarity(words=3, percent=90))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report the lines removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_verdicts(pages: DataFrame, blocklist: DataFrame | None = None) -> DataFrame:
    """Check whether each page is allowed by ``SITE_RULES`` and an optional URL blocklist."""
    rule = F.explode(F.lit([list(rule) for rule in SITE_RULES])).alias("rule")
    rules = pages.sparkSession.range(1).select(rule)
    return apply_url_rules(
        pages,
        rules.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"),
        blocklist,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and the fraction of its words in that language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind and a digest of the ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_detector(generate_synthetic_examples(spark))
        .find(docs)
        .select(
            "doc_id",
            *(
                count_spans(kind).alias(f"n_{kind}")
                for kind in ("email", "ip", "card", "phone")
            ),
            F.sha2(
                format_spans(F.filter("spans", lambda span: span.certain)), 256
            ).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("label"))
    )
    return _predict_held_out(
        docs, held_out, model.assess("text")["score"], TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using only positive labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    positives = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _predict_held_out(
        docs,
        held_out,
        fit_quality_model(docs, positives).score("text"),
        QUALITY_THRESHOLD,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a verbatim or edited benchmark item and report the closest match."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
