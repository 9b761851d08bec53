"""Extract the main text of web pages with a linear-chain CRF over their leaf blocks.

Each block is labelled as main text or boilerplate based on its ancestors' tags and attributes, its
own text, and its position relative to the likely article element. Sequence labelling lets the model
keep a short line inside an article and drop a long one inside a footer.
"""

import bisect
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from footfall.functions.columns import column
from footfall.llm.blocks import map_blocks, lengths_to_offsets, sanitize_text
from footfall.llm.corpus import bounded_sample
from footfall.llm.crf import FEATURE_BITS, LinearChainCRF, fit_crf
from footfall.llm.html_blocks import Block, Element, extract_text_blocks
from footfall.llm.page_layouts import generate_synthetic_pages
from footfall.session import create_literal_df
from footfall.workspace import checkpoint

SAMPLE_PAGES = 200
SYNTHETIC_PAGES = 700
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BLOCKS = 1_000
MAX_TRAINING_PAGE_BYTES = 2**19

_BLOCK_SEPARATOR = "\n\n"
_MAIN_ROLES = ("article", "main", "content")

# Some sites wrap the whole page in a form, or in an element named like ``content-sidebar-wrap``.
_WRAPPER_ROLES = ("form", "sidebar", "advert")

_HEADLINE_WEIGHT = 8

_LENGTH_BINS = (10, 25, 50, 100, 200, 400)
_LINK_DENSITY_BINS = (0.01, 0.35, 0.7)
_BOILERPLATE_CUE = re.compile(
    r"©|\b(?:cookie|copyright|rights reserved|advertisement|sponsored|subscribe|comments)|^by "
)

# In longer blocks, a cue word indicates the topic rather than boilerplate.
_MAX_CUE_BLOCK_LENGTH = 300

_FEATURES_PER_BLOCK = 14


def build_training_pages(
    pages: DataFrame,
    *,
    html: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    synthetic_pages: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Build labelled training pages (``html``, ``main_text``) from an unlabelled crawl.

    Up to ``sample_pages`` pages are sampled, and those with article markup are labelled from it.
    Synthetic pages add layouts missing from the sample, especially those without semantic markup.
    """
    sample = _sample_training_pages(
        pages.select(sanitize_text(html).alias("html")), sample_pages
    )
    labelled = sample.withColumn(
        "main_text", map_blocks(col("html"), _extract_texts_by_markup, "string")
    )
    synthetic = create_literal_df(
        pages.sparkSession,
        generate_synthetic_pages(synthetic_pages),
        labelled.schema.toNullable(),
    )
    return checkpoint(labelled.unionByName(synthetic))


def fit_block_model(
    training_pages: DataFrame,
    *,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> LinearChainCRF:
    """Train the CRF on up to ``max_pages`` labelled pages with at most ``max_blocks`` blocks each.

    A page's label is the expected output of :func:`extract_main_text`. Pages with a null label or
    larger than ``MAX_TRAINING_PAGE_BYTES`` are excluded. A model trained on no pages classifies
    every block as boilerplate.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                (extract_text_blocks(page.as_py()), text.as_py())
                for page, text in zip(*batch.columns)
            ]
            examples = [
                example for example in examples if len(example[0]) <= max_blocks
            ]
            features = pa.array(
                [_extract_block_features(blocks) for blocks, _ in examples],
                pa.list_(pa.int32()),
            )
            labels = pa.array(
                [_label_blocks(*example) for example in examples], pa.list_(pa.int32())
            )
            yield pa.record_batch({"features": features, "labels": labels})

    labelled = training_pages.filter(column(main_text).isNotNull())
    labelled = labelled.select(sanitize_text(html), sanitize_text(main_text)).toDF(
        "html", "main_text"
    )
    table = (
        _sample_training_pages(labelled, max_pages)
        .mapInArrow(featurize_batches, "features array<int>, labels array<int>")
        .toArrow()
    )
    features, labels = (values.combine_chunks() for values in table.columns)
    return fit_crf(
        features.flatten().to_numpy().reshape(-1, _FEATURES_PER_BLOCK).T,
        labels.flatten().to_numpy(),
        lengths_to_offsets(labels.value_lengths().to_numpy()),
        n_labels=2,
    )


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, separated by blank lines.

    HTML entities are decoded, and whitespace within a block, including ``<br>``, is collapsed to a
    single space. The headline is part of the article. A null page, or one without main text, yields
    an empty string. Unclosed and unmatched tags are tolerated at any depth. No shuffle is needed.
    """
    extract = partial(_predict_main_texts, model=model)
    return pages.withColumn("text", map_blocks(sanitize_text(html), extract, "string"))


def _sample_training_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` training pages, replacing oversized pages with empty ones."""
    within_limit = octet_length("html") <= MAX_TRAINING_PAGE_BYTES
    text_cols = (
        when(within_limit, col(name)).otherwise("").alias(name)
        for name in pages.columns
    )
    return bounded_sample(pages, max_pages, *text_cols)


def _predict_main_texts(pages: pa.Array, model: LinearChainCRF) -> pa.Array:
    texts_by_page, features = [], []
    for page in pages.to_pylist():
        blocks = extract_text_blocks(page)
        texts_by_page.append([block.text for block in blocks])
        features += _extract_block_features(blocks)
    features = np.array(features, np.int32).reshape(-1, _FEATURES_PER_BLOCK).T
    is_main = iter(
        model.decode(
            features, lengths_to_offsets(list(map(len, texts_by_page)))
        ).tolist()
    )
    return pa.array(
        [
            _BLOCK_SEPARATOR.join(text for text in texts if next(is_main))
            for texts in texts_by_page
        ]
    )


def _extract_texts_by_markup(pages: pa.Array) -> pa.Array:
    """Return each page's text with an article role and no boilerplate role, or null if none."""

    def is_article_content(element: Element) -> bool:
        allowed_roles = (*_MAIN_ROLES, "header") if element.tag == "h1" else _MAIN_ROLES
        return "article" in element.roles and all(
            role in allowed_roles for role in element.roles
        )

    article_texts = (
        [
            block.text
            for block in extract_text_blocks(page)
            if is_article_content(block.element)
        ]
        for page in pages.to_pylist()
    )
    return pa.array(
        [_BLOCK_SEPARATOR.join(texts) or None for texts in article_texts], pa.string()
    )


def _label_blocks(blocks: list[Block], main_text: str) -> list[int]:
    """Label each block as main text (1) or boilerplate (0).

    Among duplicate blocks, the last one is chosen because menus precede the article.
    """
    target_texts, labels = main_text.split(_BLOCK_SEPARATOR), [0] * len(blocks)
    block_texts = {block.text for block in blocks}
    target_texts = [text for text in target_texts if text in block_texts]
    for i in reversed(range(len(blocks))):
        if target_texts and blocks[i].text == target_texts[-1]:
            labels[i] = 1
            target_texts.pop()
    return labels


def _extract_block_features(blocks: list[Block]) -> list[int]:
    """Return a flat list of ``_FEATURES_PER_BLOCK`` hashed feature indices per block."""
    if not blocks:
        return []
    article = _find_article_element(blocks)
    container = _find_group_ancestor(article)
    article_role = next((role for role in _MAIN_ROLES if role in article.roles), None)
    wrapper_roles = _WRAPPER_ROLES if _has_headline(article, blocks) else ()

    feature_names = []
    for i, block in enumerate(blocks):
        element, text = block.element, block.text
        tag = element.tag
        parent = element.parent or element
        # A role whose element also contains the article is not evidence of boilerplate.
        local_roles = [
            role for role, owner in element.roles.items() if not owner.holds(article)
        ]
        aside_roles = [role for role in element.roles if role not in _MAIN_ROLES]
        aside_roles = [
            role
            for role in aside_roles
            if role in local_roles or role not in wrapper_roles
        ]
        has_article_role = (
            article_role in element.roles and article_role not in local_roles
        )
        region = (i >= article.first) + (i >= article.stop)
        location = f"{region} {container.first <= i < container.stop}"
        length_bin = bisect.bisect(_LENGTH_BINS, len(text))
        link_density_bin = bisect.bisect(_LINK_DENSITY_BINS, block.link_share)
        has_cue = (
            len(text) <= _MAX_CUE_BLOCK_LENGTH
            and _BOILERPLATE_CUE.search(text.lower()) is not None
        )
        feature_names += [
            f"tag {tag} {region == 1}",
            f"parent {parent.tag} {tag} {region == 1}",
            f"innermost role {local_roles[-1:]} {region == 1}",
            f"outermost aside {aside_roles[:1]}",
            f"any aside {bool(aside_roles)} {tag == 'h1'}",
            f"marking {article_role} {has_article_role} {bool(aside_roles)}",
            f"headline {tag == 'h1'} {has_article_role} {location} {i == article.first - 1}",
            f"place {region} {bool(aside_roles)}",
            f"child of the core {article in (element, parent)} {article_role is None}",
            f"length {length_bin}",
            f"links {link_density_bin}",
            f"links in tag {link_density_bin} {tag}",
            f"sentence {text[-1] in '.!?。'} {length_bin > 2}",
            f"cue {has_cue} {region}",
        ]
    feature_ids = {
        name: zlib.crc32(name.encode()) % 2**FEATURE_BITS for name in set(feature_names)
    }
    return [feature_ids[name] for name in feature_names]


def _find_article_element(blocks: list[Block]) -> Element:
    """Return the most likely article element, scored by non-link text length and headline."""
    text_scores = Counter()
    for block in blocks:
        element, score = block.element, len(block.text) * (1 - block.link_share)
        for role in element.roles.keys() - _MAIN_ROLES:
            score *= 0.05 if role in _WRAPPER_ROLES else 0.001
        main_elements = (
            element.roles[role] for role in _MAIN_ROLES if role in element.roles
        )
        is_container = element.stop - element.first > 1 or any(
            map(element.holds, main_elements)
        )
        text_scores[element if is_container else _find_group_ancestor(element)] += score
    for element, score in list(text_scores.items()):
        text_scores[_find_group_ancestor(element)] += score / 2

    def score_candidate(element: Element) -> float:
        # Text directly under the body does not imply that the whole body is the article.
        is_whole_page = (
            element.stop - element.first == len(blocks) and not element.roles
        )
        weight = _HEADLINE_WEIGHT if _has_headline(element, blocks) else 1
        return text_scores[element] * weight * (0.1 if is_whole_page else 1)

    return max(text_scores, key=score_candidate)


def _find_group_ancestor(element: Element) -> Element:
    """Return the nearest ancestor with more blocks than the element, falling back to the root."""
    ancestor = element
    while ancestor.parent and element.holds(ancestor):
        ancestor = ancestor.parent
    return ancestor


def _has_headline(element: Element, blocks: list[Block]) -> bool:
    """Return whether the element's first block, or the block before it, is an ``h1``."""
    candidates = blocks[max(element.first - 1, 0) : element.first + 1]
    return any(block.element.tag == "h1" for block in candidates)
