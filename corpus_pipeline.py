"""Turn raw documents into packed training sequences: toxicity filtering, deduplication, PII redaction, packing.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but the last
preserve the input schema and update ``n_chars`` when the text changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, struct

from loopwatch.llm import lines, packing, pii, queries, simhash, toxicity
from loopwatch.runtime import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    scored_df = toxicity.score_toxicity(
        _wrap_rows(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(
        (col("toxicity") < queries.TOXICITY_THRESHOLD) | (size("clauses") == 0)
    ).select("original.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left blank as a result."""
    deduped_df = lines.remove_repeated_lines(_wrap_rows(docs))
    return _unwrap_with_updated_text(
        deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. All texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card numbers and phone numbers with a placeholder for their type. No rows are dropped."""
    return _unwrap_with_updated_text(pii.redact_pii(_wrap_rows(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and its position in a 1,024-token sequence."""
    return queries.with_checksum(
        packing.pack_documents(docs, queries.packing_vocabulary())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each stage's output is written to a new directory under `output` and read back, so losing an executor only
    reruns its tasks in the current stage. `output` defaults to a new path under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}.parquet")
        docs = queries.table(spark, output, name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    row = col("original").withField("text", col("text"))
    original_schema = wrapped_df.schema["original"].dataType
    if "n_chars" in original_schema.names:
        length = F.length("text").cast(original_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, col("original.n_chars")))
    return wrapped_df.select(row.alias("row")).select("row.*")
