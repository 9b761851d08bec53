"""Detect benchmark contamination in training texts with a positional inverted index.

The index stores a posting for every word of every document and can be reused across benchmarks.
A search splits each benchmark item into sliding windows of words and runs in three steps:

1. Count the postings of the benchmark's terms to find the two rarest words in each window.
2. Subtract each word's position in the item from the positions in its posting list. Where the two
   lists then intersect, the item has a candidate *alignment* with a document at that shift.
3. Look up the remaining words at their expected positions and keep the consecutive runs.

The long posting lists of frequent words are therefore scanned but not shuffled. All steps run in
Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from footfall.functions.columns import column
from footfall.llm.corpus import pack_row, text_digest
from footfall.operators.joins import join_lookup
from footfall.session import temporary_setting
from footfall.sources.files import has_files
from footfall.workspace import checkpoint, new_folder

WINDOW_WORDS = 10

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# End-of-document sentinel, safe because no word is empty. Its posting stores the document key.
_END = ""

# A task buffers one row group at a time. Dictionary encoding is disabled because the vocabulary
# outgrows it. Document ids and positions are then delta-encoded and take almost no space.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**22,
    "parquet.enable.dictionary": False,
    "parquet.writer.version": "v2",
}


def build_index(
    docs: DataFrame, path: str | None = None, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the postings (``term``, ``doc``, ``position``) of all texts to a new Parquet directory.

    Each task streams its own documents into an index segment, so the build needs no sort or
    shuffle and frequent terms cause no skew. End-of-document postings go to a separate partition,
    so listing the documents reads only those files. Every row gets a unique ``doc`` id, so keys may
    be null or duplicated. A null text has no words. To reuse the index, load the directory with
    ``spark.read.parquet``.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "postings")
    docs_with_ids = docs.select(
        monotonically_increasing_id(), column(key), column(text)
    )
    words = concat(_words(col("text")), array(lit(_END)))
    postings = (
        docs_with_ids.toDF("doc", "key", "text")
        .select("doc", "key", posexplode(words).alias("position", "word"))
        .select(
            _normalize_term(col("word")).alias("term"),
            "doc",
            "position",
            when(col("word") == _END, col("key")).alias("key"),
        )
    )
    kind = when(col("term") == _END, "end").otherwise("word")
    # Spark sorts by the partition column unless the writer limit exceeds the number of partitions.
    with temporary_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
        writer = postings.withColumn("kind", kind).write.partitionBy("kind")
        writer.options(**_SEGMENT_WRITE_OPTIONS).parquet(path)
    if not has_files(spark, path):
        # An empty index still needs a file from which the schema can be read.
        postings.limit(0).write.mode("append").parquet(path)
    return spark.read.schema(postings.schema).parquet(path).drop("kind")


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    *,
    item_key: str = "item_id",
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find the passages that the indexed documents share with benchmark items.

    A passage is a maximal run of at least ``window_words`` words of an item, or the whole item if
    it is shorter. In an ``exact`` match, the document contains these words consecutively. Setting
    ``slop`` adds proximity matches, in which each word may be up to ``slop`` positions from its
    expected position. These tolerate inserted and transposed words.

    The output columns are ``doc`` (as in the index), ``start`` and ``end`` (zero-based word
    positions, end exclusive), ``item_id``, ``item_start``, ``item_end`` and ``exact``. An item
    without words matches nothing. Items that share an id are searched separately, and identical
    passages are deduplicated.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop not negative")
    postings = index.select("term", "doc", "position")
    items = benchmark.select(text_digest(text), column(item_key), column(text))
    items = items.toDF("digest", "item_id", "text")
    # Deduplicate so each text is searched once. The checkpoint keeps the generated ids stable.
    unique_texts = checkpoint(
        items.select("digest", "text")
        .dropDuplicates(["digest"])
        .withColumn("item", monotonically_increasing_id())
    )
    words = checkpoint(_tokenize_items(unique_texts, window_words))
    slop_offsets = explode(sequence(lit(-slop), lit(slop)))
    alignments = _find_alignments(
        postings, _select_anchor_pairs(postings, words, window_words), slop_offsets
    )
    passages = _find_consecutive_runs(
        _match_aligned_words(postings, words, alignments, slop_offsets, window_words),
        slop,
    )
    id_lookup = join_lookup(
        items.drop("text").distinct(), unique_texts.drop("text"), "digest", "inner"
    )
    return (
        join_lookup(checkpoint(passages), id_lookup.drop("digest"), "item", "inner")
        .groupBy("doc", "start", "end", "item_id", "item_start", "item_end")
        .agg(bool_or("exact").alias("exact"))
    )


def summarize_matches(
    index: DataFrame, matches: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Aggregate the matches into one row of contamination statistics per indexed document.

    The output columns are the key, ``n_words``, ``n_hit`` (words covered by any match),
    ``n_items``, the sorted ``item_ids`` and ``contaminated``. An item with a null id counts towards
    ``n_hit`` but is omitted from ``item_ids``.
    """
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    match_stats = (
        matches.withColumn("new_words", new_words)
        .groupBy("doc")
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    item_ids = coalesce(sort_array("item_ids"), array())
    return join_lookup(
        index.filter(col("term") == _END), match_stats, "doc", "left"
    ).select(
        col("key").alias(key),
        col("position").cast("long").alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows whose text shares a passage with the benchmark, preserving all columns.

    Null and empty texts are kept. ``docs`` is read twice, so it should be materialized first.
    """
    rows = docs.select(text_digest(text).alias("digest"), pack_row(docs))
    index = build_index(rows.withColumn("text", col("row")[text]), key="digest")
    matches = find_matches(index, benchmark, window_words=window_words, slop=slop)
    report = summarize_matches(index, matches, key="digest")
    contaminated = report.filter("contaminated").select("digest").distinct()
    return join_lookup(rows, contaminated, "digest", "left_anti").select("row.*")


def _words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII words."""
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, _UPPER_CASE, _UPPER_CASE.lower())
    return when(is_ascii, lower(word)).otherwise(translated)


def _tokenize_items(texts: DataFrame, window_words: int) -> DataFrame:
    """Explode each ``item`` into ``term`` rows with position (``place``) and window ``width``."""
    n_words = size(_words(col("text")))
    with_width = texts.select(
        "item", "text", least(n_words, lit(window_words)).alias("width")
    )
    words = with_width.select(
        "item", "width", posexplode(_words(col("text"))).alias("place", "word")
    )
    return words.select(
        "item", "width", "place", _normalize_term(col("word")).alias("term")
    )


def _select_anchor_pairs(
    postings: DataFrame, words: DataFrame, window_words: int
) -> DataFrame:
    """Select each window's two rarest words as ``anchors`` for positions ``first`` to ``last``.

    Adjacent windows usually share their anchors and are then merged into one row. Windows with a
    word that is missing from the index cannot match and are dropped.
    """
    query_postings = join_lookup(
        postings, words.select("term").distinct(), "term", "left_semi"
    )
    frequencies = query_postings.groupBy("term").agg(count("*").alias("frequency"))
    word = struct(coalesce("frequency", lit(0)).alias("frequency"), "place", "term")
    window = (
        Window.partitionBy("item").orderBy("place").rowsBetween(0, window_words - 1)
    )
    return (
        join_lookup(words, frequencies, "term", "left")
        .withColumn("by_rarity", sort_array(collect_list(word).over(window)))
        .filter(
            (size("by_rarity") == col("width")) & (col("by_rarity")[0]["frequency"] > 0)
        )
        .groupBy("item", F.slice("by_rarity", 1, 2).alias("anchors"))
        .agg(
            F.min("place").alias("first"),
            F.max(expr("place + width - 1")).alias("last"),
        )
    )


def _find_alignments(
    postings: DataFrame, pairs: DataFrame, slop_offsets: Column
) -> DataFrame:
    """Return each ``doc`` and ``shift`` where both anchors of a pair match, with their span."""
    pairs = checkpoint(pairs.withColumn("pair", monotonically_increasing_id()))
    # A single-word item has only one anchor, which sets both bits.
    role_mask = (
        when(size("anchors") == 1, 0b11).otherwise(col("number") + 1).cast("byte")
    )
    probes = (
        pairs.select("pair", "anchors", posexplode("anchors").alias("number", "anchor"))
        .select(
            "pair",
            role_mask.alias("role"),
            "anchor.term",
            "anchor.place",
            slop_offsets.alias("nudge"),
        )
        .select("term", "pair", "role", expr("place + nudge").alias("offset"))
    )
    intersection = (
        join_lookup(postings, probes, "term", "inner")
        .groupBy("doc", "pair", expr("position - offset").alias("shift"))
        .agg(bit_or("role").alias("roles"))
        .filter(col("roles") == 0b11)
    )
    spans = pairs.drop("anchors")
    return join_lookup(checkpoint(intersection), spans, "pair", "inner", is_stored=True)


def _match_aligned_words(
    postings: DataFrame,
    words: DataFrame,
    alignments: DataFrame,
    slop_offsets: Column,
    window_words: int,
) -> DataFrame:
    """Return the ``position`` of each aligned word found within slop of its expected position."""
    item_positions = checkpoint(
        alignments.repartition("item", "doc", "shift")
        .select(
            "item", "doc", "shift", explode(sequence("first", "last")).alias("place")
        )
        .distinct()
    )
    expected = (
        join_lookup(item_positions, words, ["item", "place"], "inner", is_stored=True)
        .withColumn("nudge", slop_offsets)
        .withColumn("position", expr("shift + place + nudge"))
    )
    # Prefilter by position bucket so that only postings near an alignment are shuffled.
    bucket = floor(col("position") / (4 * window_words)).alias("stretch")
    aligned_buckets = expected.select("doc", bucket).distinct()
    candidates = join_lookup(
        postings.select("*", bucket), aligned_buckets, ["doc", "stretch"], "left_semi"
    )
    return expected.join(
        candidates.drop("stretch"), ["doc", "position", "term"], "left_semi"
    )


def _find_consecutive_runs(matched_words: DataFrame, slop: int) -> DataFrame:
    """Return the runs of consecutive matched words that are at least one window long."""
    exact_flags = array(when(col("nudge") == 0, True), lit(False if slop else None))
    alignment_keys = ["item", "doc", "shift", "width", "exact"]
    min_encoded_offset = F.min(2 * F.abs("nudge") + (col("nudge") > 0).cast("int"))
    nearest_offset = when(min_encoded_offset % 2 == 1, 1).otherwise(-1) * shiftright(
        min_encoded_offset, 1
    )
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("place")
    return (
        matched_words.repartition("item", "doc", "shift")
        .withColumn("exact", explode(exact_flags))
        .filter(col("exact").isNotNull())
        .groupBy(*alignment_keys, "place")
        .agg((col("shift") + col("place") + nearest_offset).alias("position"))
        .withColumn("run", col("place") - row_number().over(alignment_window))
        .groupBy(*alignment_keys, "run")
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + 1).alias("end"),
            F.min("place").alias("item_start"),
            (F.max("place") + 1).alias("item_end"),
        )
        .filter(expr("item_end - item_start >= width"))
        .drop("shift", "width", "run")
    )
