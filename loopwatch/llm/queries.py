"""Reports over a corpus directory containing ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.

Each report applies one operator to a full table. Large outputs are reduced to digests for comparison across runs.
Model training excludes one fold of the documents, marked ``held_out``, which can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from loopwatch.llm import (
    bpe,
    language,
    language_model,
    lines,
    packing,
    pii,
    quality,
    search,
    simhash,
    toxicity,
)
from loopwatch.operators.lookup import Lookup

TOXICITY_THRESHOLD = 0.7


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all its spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: span.plain)
    return pii.detect_pii(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_plain_spans, pii.PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels, excluding the held-out third."""
    train_labels = table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    return toxicity.fit_toxicity(table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of clauses matched by the grammar."""
    return toxicity.score_toxicity(
        table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    ).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def packing_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_json(
        bpe.tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add the token id checksum ``ids_crc32`` to packed pieces and make ``ids`` the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = packing.pack_documents(
        table(spark, sf_dir, "documents"), packing_vocabulary(tokenizer_dir)
    )
    return with_checksum(pieces).drop("ids")


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under the multilingual vocabulary, with digests of its ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_ranks(
        bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    # Serializing to JSON avoids allocating a string per id before concatenation.
    joined_ids = btrim(to_json("ids"), lit("[]"))
    return bpe.encode_and_decode(table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. ``rejected`` flags predictions whose margin is too small to be reliable."""
    docs = table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    return language.identify_language(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using documents labelled high quality as the trusted set."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted_ids = Lookup.of(
        table(spark, sf_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    log_ratios = quality.fit_log_ratios(
        trusted_ids.join(docs, "doc_id", "left_semi", salt=False), docs
    )
    return quality.evaluate_quality(docs, log_ratios).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of three or more lines, keeping the first occurrence, and report removals per document."""
    return lines.remove_repeated_lines(
        table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = search.quantize(table(spark, sf_dir, "embeddings"))
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained on six of seven folds."""
    scores = language_model.score_with_language_model(
        table(spark, sf_dir, "documents"), ~in_fold(2, 7)
    )
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )
