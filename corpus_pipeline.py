"""Five-stage pipeline that turns raw documents into shuffled token shards for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory containing the auxiliary tables. Every stage except the last
returns only the ``documents`` columns. Results are materialized between stages, so losing an
executor reruns only that executor's tasks.

Texts are never truncated, null text is treated as empty, and empty input produces empty output.
Nulls in other columns do not cause rows to be dropped. Rows with a duplicate ``doc_id`` are
evaluated independently on their own text. Duplicate texts are removed in the second stage, which
also treats all texts without words as one duplicate group.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import decontamination, mixing, queries, simhash
from footfall.llm.corpus import load
from footfall.llm.text_features import text_features
from footfall.llm.token_store import stored_order
from footfall.workspace import materialize

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a limit.

    At Spark's default batch size, each executor retains hundreds of megabytes of off-heap buffers.
    That memory would be unavailable during the later index build, which fills the heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and filter by score. Keep all rows if unlabeled."""
    _configure_arrow_batch_size(spark)
    model = queries.train_quality_classifier(
        queries.extract_document_features(docs), load(spark, sf_dir, "labels")
    )
    meets_threshold = model.score(text_features("text")) >= queries.QUALITY_THRESHOLD
    return docs.select(_COLUMNS).filter(meets_threshold)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ``doc_id``."""
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs.select(_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs.select(_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch at the target source weights. Upsampled rows keep ``doc_id``."""
    mixed_df = mixing.mix_sources(
        docs.select(_COLUMNS), temperature=queries.MIXING_TEMPERATURE
    )
    return mixed_df.select(_COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token shards and return a report of the row locations.

    Rows are written in their stored order, since sorting by ``doc_id`` would undo the shuffle.
    """
    _configure_arrow_batch_size(spark)
    return queries.write_and_summarize_token_store(docs, stored_order())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the final stage's report."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
