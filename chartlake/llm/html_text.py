"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Each word gets a positive score: the probability that a word in its context is content. Each tag gets a negative
score: the log-probability that such a tag occurs within the content. Both are estimated from labelled pages,
meaning those that wrap their content in an ``<article>`` or ``<main>`` container. Each labelled page is counted
twice, the second time as if it had no container, to learn the weights for tokens outside containers on any page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.llm.corpus import select_documents
from chartlake.llm.html_tokens import BLOCK_TAGS, Token, tokenize

# Token zones: inside a content container, outside it (training label only), or not determined by the markup.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Block elements that typically contain prose.
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

# The pseudo-count of the prior, and the probability floor that caps a tag's penalty.
PRIOR_TOKENS = 20
MIN_TAG_PROBABILITY = 0.02

# (zone, is boilerplate, is tag, name), where name is the block element's name, "a" or "inline".
Feature = tuple[str, bool, bool, str]


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts per feature; there are a few hundred features."""

    counts: Mapping[Feature, tuple[int, int]]

    def weight(self, feature: Feature) -> float:
        _, _, is_tag, _ = feature
        content_count, total_count = self.counts.get(feature, (0, 0))
        probability = (content_count + PRIOR_TOKENS * _content_prior(*feature)) / (
            total_count + PRIOR_TOKENS
        )
        return (
            math.log(max(probability, MIN_TAG_PROBABILITY)) if is_tag else probability
        )


def _content_prior(zone: str, is_boilerplate: bool, is_tag: bool, name: str) -> float:
    """Return the prior probability that a token with this feature is content."""
    if zone == INSIDE and (is_tag or not is_boilerplate):
        return 0.99
    if zone == OUTSIDE or is_boilerplate:
        return 0.001
    if name == "a":
        return 0.3
    return 0.9 if name in PROSE_TAGS or name == "inline" else 0.5


def fit_token_weights(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html"
) -> TokenWeights:
    """Fit token weights on the pages that have a content container, falling back to the priors if none do."""
    columns = ["zone", "is_furniture", "is_tag", "name", "content", "tokens"]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_counts = Counter()
        for page in (page for batch in batches for page in batch["text"]):
            tokens = tokenize(page.as_py())
            for token, feature in zip(tokens, extract_training_features(tokens)):
                feature_counts[feature] += 1 if token.tag else token.words
        rows = [
            (
                output_zone,
                is_boilerplate,
                is_tag,
                name,
                count * (zone == INSIDE and (is_tag or not is_boilerplate)),
                count,
            )
            for (zone, is_boilerplate, is_tag, name), count in feature_counts.items()
            if zone != UNMARKED
            for output_zone in (zone, UNMARKED)
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), columns)

    schema = "zone string, is_furniture boolean, is_tag boolean, name string, content long, tokens long"
    totals_df = (
        select_documents(pages, id_col, html_col)
        .mapInArrow(count_features, schema)
        .groupBy(*columns[:4])
        .sum(*columns[4:])
    )
    return TokenWeights({row[:4]: row[4:] for row in totals_df.collect()})


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of the highest-scoring region for each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line. Boilerplate inside the region, such as an advert between two paragraphs, is removed.

    Null pages and pages without words yield an empty string; null URLs stay null. Ties go to the first region.
    Duplicate rows are preserved, rows with a null id are dropped, and other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weight_fn = cache(weights.weight)
        for batch in batches:
            texts = [
                extract_page_text(page.as_py(), weight_fn) for page in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = select_documents(
        pages, id_col, html_col, url=F.col(quoted(url_col)).cast("string")
    )
    return html_df.mapInArrow(
        extract_partition, "doc_id long, url string, text string"
    ).withColumnRenamed("doc_id", "page_id")


def extract_page_text(page: str, weight_fn: Callable[[Feature], float]) -> str:
    """Return the text of a single page's highest-scoring region.

    A content container keeps its words together without penalising words outside it. If most prose is outside any
    container, but one article has the page's only ``<h1>`` plus other text, the region must include that headline.
    """
    tokens = tokenize(page)
    container_ids = _find_content_containers(tokens)
    features = _build_features(
        tokens,
        _assign_scoring_zones(
            tokens, container_ids or [token.place.article for token in tokens]
        ),
    )
    scores = [
        (1 if token.tag else token.words) * weight_fn(feature)
        for token, feature in zip(tokens, features)
    ]
    if (
        not container_ids
        and (headline_index := _find_article_headline(tokens)) is not None
    ):
        scores[headline_index] += sum(map(abs, scores))
    return _join_tokens(tokens[find_max_subarray(scores)])


def extract_training_features(tokens: Sequence[Token]) -> list[Feature]:
    """Return the training feature of each token, with the zone serving as its label."""
    container_ids = _find_content_containers(tokens)
    return _build_features(
        tokens,
        [INSIDE if container_id else OUTSIDE for container_id in container_ids]
        or [UNMARKED] * len(tokens),
    )


def _find_content_containers(tokens: Sequence[Token]) -> list[int]:
    """Return each token's ``<article>`` id, falling back to ``<main>``; empty if neither covers half the prose."""
    text_tokens = list(filter(_is_plain_text, tokens))
    prose_tokens = [token for token in text_tokens if token.place.block in PROSE_TAGS]
    for get_container_id in map(attrgetter, ("place.article", "place.main")):
        nonempty_ids = set(map(get_container_id, text_tokens)) - {0}
        if (
            nonempty_ids
            and sum(
                token.words if get_container_id(token) else -token.words
                for token in prose_tokens
            )
            >= 0
        ):
            return [
                container_id if container_id in nonempty_ids else 0
                for container_id in map(get_container_id, tokens)
            ]
    return []


def _assign_scoring_zones(
    tokens: Sequence[Token], container_ids: Sequence[int]
) -> list[str]:
    """Assign ``INSIDE`` from each container's first content word to its last, and ``UNMARKED`` elsewhere."""
    zones = [UNMARKED] * len(tokens)
    container_ends = {}
    for i, (token, container_id) in enumerate(zip(tokens, container_ids)):
        if container_id and token.words and not token.place.is_furniture:
            start, container_ends[container_id] = (
                container_ends.get(container_id, i),
                i + 1,
            )
            zones[start : i + 1] = [INSIDE] * (i + 1 - start)
    return zones


def _find_article_headline(tokens: Sequence[Token]) -> int | None:
    """Return the start index of the ``<h1>`` text, if all of it is in one article that also has body text."""
    contexts = {
        i: token.place for i, token in enumerate(tokens) if _is_plain_text(token)
    }
    headlines = {
        i: context.article for i, context in contexts.items() if context.block == "h1"
    }
    articles_with_h1 = set(headlines.values())
    articles_with_body = {
        context.article
        for context in contexts.values()
        if context.article and context.block != "h1"
    }
    return (
        min(headlines)
        if len(articles_with_h1) == 1 and articles_with_h1 <= articles_with_body
        else None
    )


def _is_plain_text(token: Token) -> bool:
    return token.words > 0 and not (token.place.is_furniture or token.place.is_link)


def _build_features(tokens: Sequence[Token], zones: Sequence[str]) -> list[Feature]:
    return [
        (zone, token.place.is_furniture, bool(token.tag), _feature_name(token))
        for zone, token in zip(zones, tokens)
    ]


def _feature_name(token: Token) -> str:
    if token.tag:
        return token.tag if token.tag in BLOCK_TAGS or token.tag == "a" else "inline"
    return "a" if token.place.is_link else token.place.block


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Find the first contiguous subarray with the largest positive sum in a single pass (Kadane's algorithm)."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _join_tokens(tokens: Iterable[Token]) -> str:
    blocks = [[]]
    for token in tokens:
        if token.tag in BLOCK_TAGS:
            blocks.append([])
        elif not token.place.is_furniture:
            blocks[-1].append(" " if token.tag == "br" else token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
