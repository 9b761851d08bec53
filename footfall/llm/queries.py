"""Queries that run each corpus operator on a full dataset with production settings.

Queries take ``(spark, data_dir)`` and return one row per input row, with digests in place of long
outputs. Any files are written to new directories under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from footfall.llm import (
    decontamination,
    html_extraction,
    language_id,
    mixing,
    quality_rules,
    secret_scan,
    simhash,
    token_store,
)
from footfall.llm.corpus import is_held_out, load, resolve_tokenizer_path
from footfall.llm.quality_classifier import QualityModel, fit_quality_model
from footfall.llm.text_features import text_features
from footfall.llm.token_counts import count_tokens
from footfall.operators.joins import join_lookup
from footfall.workspace import materialize, new_folder

ENCODING_VOCABULARY = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3

# A source's target weight is the square root of its size.
MIXING_TEMPERATURE = 2.0


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in ``doc_id`` order and summarize its shards."""
    return write_and_summarize_token_store(load(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = load(spark, data_dir, "pages")
    model = html_extraction.fit_block_model(html_extraction.build_training_pages(pages))
    extracted_df = html_extraction.extract_main_text(pages, model)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    index = decontamination.build_index(load(spark, data_dir, "documents"))
    matches = decontamination.find_matches(index, load(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    digest = sha2(item_ids_csv, 256).alias("items_sha256")
    return decontamination.summarize_matches(index, matches).select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base match counts by kind, a digest of those matches, and all spans.

    Spans are formatted as ``kind:start:end``. A base span covers the whole match, so an
    assignment's span starts at its keyword.
    """
    docs = load(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    base_kinds = list(secret_scan.BASE_PATTERNS)
    tagger = secret_scan.fit_secret_tagger(docs)
    return secret_scan.find_secrets(docs, tagger, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    features_df = extract_document_features(load(spark, data_dir, "documents"))
    model = train_quality_classifier(features_df, load(spark, data_dir, "labels"))
    scored_df = features_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("features")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, downsampling large sources and upsampling small ones."""
    return mixing.mix_sources(
        load(spark, data_dir, "documents"), temperature=MIXING_TEMPERATURE
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ``doc_id`` in its group."""
    groups_df = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = load(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_VOCABULARY)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, with flags for failing a base rule and passing all rules."""
    docs = load(spark, data_dir, "documents")
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rules = quality_rules.order_rules(docs, report=report)
    base_failed = quality_rules.rejected_by_any(quality_rules.BASE_RULES).alias(
        "base_failed"
    )
    evaluated_df = quality_rules.apply_rules(docs, rules, report=report)
    return evaluated_df.select("doc_id", *report, base_failed, "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    profiles = language_id.fit_language_profiles(docs.filter(~col("held_out")))
    predictions_df = language_id.identify_languages(docs, profiles)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Compute and materialize ``features`` for each ``doc_id``."""
    return materialize(docs.select("doc_id", text_features("text").alias("features")))


def train_quality_classifier(
    features_df: DataFrame, labels_df: DataFrame
) -> QualityModel:
    """Fit on the training split, using documents whose labels are all quality 1 as positives.

    A negative label only excludes a document from the positives; it is treated as unlabelled.
    """
    positives_df = (
        labels_df.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("is_trusted"))
        .filter("is_trusted")
    )
    train_df = join_lookup(
        features_df.filter(~is_held_out()), positives_df, "doc_id", "left"
    )
    return fit_quality_model(train_df, col("features"), col("is_trusted"))


def write_and_summarize_token_store(
    docs: DataFrame, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Write a new token store and read back each document's location, length and checksum."""
    store_dir = new_folder(docs.sparkSession, "tokens")
    tokenizer_path = resolve_tokenizer_path(ENCODING_VOCABULARY)
    token_store.write_token_store(
        docs, store_dir, tokenizer_path, EOS_TOKEN_ID, order_by=order_by
    )
    return token_store.read_token_store(docs.sparkSession, store_dir, with_ids=False)
