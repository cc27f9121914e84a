"""Batch jobs that run the corpus operators on full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.llm.chat_format import ChatTemplate, format_turns
from textmon.llm.clustering import ClusterSettings, fit_clustering
from textmon.llm.decontamination import find_contamination
from textmon.llm.documents import read_corpus_table
from textmon.llm.embedding_dedup import EmbeddingDedupSettings, deduplicate_embeddings
from textmon.llm.jaccard_join import similarity_classes
from textmon.llm.language_id import fit_language_model
from textmon.llm.license_templates import CORE_MENTIONS, TEMPLATES
from textmon.llm.licenses import scan_licenses
from textmon.llm.line_dedup import deduplicate_lines
from textmon.llm.packing import pack_sequences, plan_sequences
from textmon.llm.pii import find_personal_data
from textmon.llm.quality import apply_quality_rules
from textmon.llm.substring_dedup import deduplicate_substrings
from textmon.llm.tokens import Tokenizer
from textmon.llm.vector_codes import ProductQuantizationSettings, fit_codebooks
from textmon.llm.vectors import is_finite_vector
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from the documents, keeping the first occurrence."""
    deduplicated = deduplicate_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover only ``CORE_MENTIONS``."""
    core_template_ids = [TEMPLATES.index(mention) for mention in CORE_MENTIONS]
    core_matches = F.filter(
        "license_matches", lambda match: match["template"].isin(core_template_ids)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        *("doc_id", "n_words"),
        _array_size(core_matches).alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        _listed(F.array_distinct(core_matches["label"])).alias("base_labels"),
        _listed(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("license_matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document metrics and rule results. ``base_failed`` means too short or repetitive."""
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_blocked"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination per document, with a digest of the matched item IDs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(_listed(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        *("contaminated", "containment"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in the training sequences."""
    return plan_sequences(
        _read_documents(spark, data_dir), Tokenizer(spark, tokenizer_path)
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Build the packed training sequences with their token IDs and source documents."""
    return pack_sequences(
        _read_documents(spark, data_dir), Tokenizer(spark, tokenizer_path)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class and link count for each document."""
    classes = similarity_classes(_read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "n_links", "class_size")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = fit_language_model(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate substrings from the documents, keeping the first occurrence."""
    deduplicated = deduplicate_substrings(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "has_repeats", "n_removed_chars", "removed_spans", "text"
    )


def chat_formatting(
    spark: SparkSession, data_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to each conversation, adding its loss mask and round-trip digests."""
    formatted = format_turns(
        read_corpus_table(spark, data_dir, "conversations"), template
    )
    return formatted.select("conv_id", *template.digests(), "formatted", "loss_spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. The per-kind counts and digest cover format-validated spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    validated = F.filter("pii_spans", lambda span: span["proven"])
    counts = [
        (
            _array_size(validated)
            - _array_size(F.array_remove(validated["kind"], kind))
        ).alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *counts,
        F.sha2(serialize_spans(validated), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
        _array_size(F.col("pii_spans")).alias("n_spans"),
    )


def embedding_dedup(
    spark: SparkSession,
    data_dir: str,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
) -> DataFrame:
    """Group near-duplicate vectors within each label and flag which ones to keep."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    dedup_results = deduplicate_embeddings(vectors, settings, within="label")
    return dedup_results.select("vec_id", "n_links", "component_id", "kept")


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ProductQuantizationSettings = ProductQuantizationSettings(),
) -> DataFrame:
    """Quantize finite vectors, returning codes, per-vector and label errors and a codebook digest.

    The codebooks are required for decoding and are saved to ``out_dir`` if it is given.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    codebooks = fit_codebooks(vectors, settings)
    if out_dir:
        codebooks.save(spark, out_dir)
    # Wrap the label in a struct to make the join key null-safe.
    label = F.struct("label").alias("label")
    encoded = checkpoint(
        codebooks.encode(vectors).select("vec_id", label, "code", "error")
    )
    label_errors = checkpoint(
        encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.flat))
    return skew_safe_join(
        encoded, label_errors, ["label"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        *("error", "label_error"),
        F.sha2(F.lit(serialized_codebooks), 256).alias("codebooks_sha256"),
    )


def centroid_clustering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Assign each valid vector to a cluster, and report the inertia and a centroid digest.

    If ``out_dir`` is given, the centroids are saved there so new vectors can be assigned later.
    """
    is_valid = is_finite_vector("embedding") & (
        F.size("embedding") == settings.n_dimensions
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(is_valid)
    clustering = fit_clustering(vectors, settings)
    if out_dir:
        clustering.save(spark, out_dir)
    assigned = checkpoint(
        clustering.assign(vectors).select("vec_id", "cluster", "distance")
    )
    serialized_centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    clusters = checkpoint(
        clustering.summary(assigned).select(
            "cluster",
            F.col("inertia").alias("cluster_inertia"),
            F.sha2(serialized_centroid, 256).alias("centroid_sha256"),
        )
    )
    (inertia,) = assigned.agg(F.try_sum("distance")).first()
    return skew_safe_join(
        assigned, clusters, ["cluster"], spread_by=["vec_id"], how="left"
    ).select(
        *("vec_id", "cluster", "distance", "cluster_inertia"),
        F.lit(inertia).cast("bigint").alias("inertia"),
        "centroid_sha256",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(items: Column) -> Column:
    return F.size(items).cast("bigint")


def _listed(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
