"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path with long, punctuated text, while boilerplate such as menus and notices has
little text or punctuation. Pages are processed independently, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.columns import to_valid_utf8
from obslake.llm.tag_paths import HEADINGS, Element, Page, TagPath

_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

# Elements that are part of the surrounding body text. Smoothing propagates through them without decay.
_CONTENT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot "
    "thead tr ul".split()
)
# Decay factors applied when smoothing propagates a ratio out of, or into, any other element.
_LEAVING, _ENTERING = 0.2, 0.6
# Boost headings, which are short and often sit just outside the element containing the paragraphs.
_HEADING_BONUS = 3.0
# Weight of text outside `article` and `main` when the page has text inside them.
_OUTSIDE_WEIGHT = 0.1
# Fractions of the page's prose a title's ancestor needs to count as the article, and to override a boilerplate flag.
_REGION_SHARE, _OVERRULING_SHARE = 1 / 3, 1 / 2


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract the main text from each page's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    A tag path counts as content if it scores at least `threshold` times the page's top score. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined by newlines; `<br>` also ends a block.

    Null, empty and boilerplate-only pages produce empty text, and a page without markup is a single block. Tied
    paths are all kept. Rows are processed independently, so duplicate rows and null ids or URLs are preserved.
    Other columns are ignored.
    """

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = [
                main_text(html.decode(), threshold)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, batch["url"].type)
            )

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_valid_utf8("html").alias("html"),
    )
    extracted_df = map_batches(
        html_df, extract, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, threshold: float = 0.3) -> str:
    """Return the text blocks on a single page's content paths, joined by newlines."""
    page = Page(html)
    if (container := _find_title_container(page)) and not _is_marked_as_main(
        page, container
    ):
        page = Page(html, main_at=container.position)
    scores = _score_paths(page)
    min_score = threshold * max(scores.values())
    # Keep whitespace nodes on every path, because they separate adjacent words.
    content_nodes = [
        node
        for node in page.nodes
        if 0 < scores[node.path] >= min_score or node.text.isspace()
    ]
    blocks = (
        "".join(node.text for node in nodes).split()
        for _, nodes in groupby(content_nodes, lambda node: node.block)
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def _find_title_container(page: Page) -> Element | None:
    """Return the titles' nearest common ancestor that is an article or contains enough of the prose, if any.

    Without semantic markup, a comment or sidebar can have the same tag path as the article's paragraphs. Parsing
    this container as `main` gives them separate paths.
    """
    content_titles = [title for title in page.titles if not title.path.is_furniture]
    if not (titles := content_titles or page.titles):
        return None
    lengths = (
        (
            0
            if in_link or path.tag in HEADINGS or (content_titles and path.is_furniture)
            else len(text.strip())
        )
        for path, _, in_link, text in page.nodes
    )
    cumulative_chars = [0, *accumulate(lengths)]
    default_threshold = cumulative_chars[-1] * (
        _REGION_SHARE if content_titles else _OVERRULING_SHARE
    )
    container = titles[0]
    while container := container.parent:
        end = len(page.nodes) if container.end_node is None else container.end_node
        if end > titles[-1].first_node and _is_article_candidate(container):
            char_threshold = (
                0
                if content_titles and container.tag in ("article", "main")
                else default_threshold
            )
            if (
                cumulative_chars[end] - cumulative_chars[container.first_node]
                > char_threshold
            ):
                return container
    return None


def _is_article_candidate(element: Element) -> bool:
    return element.tag in ("article", "main") or (
        element.tag in ("div", "td") and not element.path.in_article
    )


def _is_marked_as_main(page: Page, container: Element) -> bool:
    """Check whether `container` is already the only element marked as main content, so no reparse is needed."""
    outside_nodes = page.nodes[: container.first_node] + (
        [] if container.end_node is None else page.nodes[container.end_node :]
    )
    outside_paths = (
        node.path
        for node in outside_nodes
        if not node.path.is_furniture and not node.text.isspace()
    )
    has_main_markup = (
        container.tag in ("article", "main") and not container.path.is_furniture
    )
    return has_main_markup and not any(
        path.in_article or path.in_main for path in outside_paths
    )


def _score_paths(page: Page) -> dict[TagPath, float]:
    """Aggregate text and punctuation counts per path, then score by the geometric mean of the smoothed ratios."""
    for path, block, in_link, text in page.nodes:
        if length := len(text.strip()):
            path.blocks += block != path.last_block
            path.last_block = block
            path.characters += length
            path.link_characters += length * (in_link and path.tag != "h1")
            path.punctuation += len(_PUNCTUATION.findall(text))

    has_main_content = any(
        p.characters and not p.is_furniture and (p.in_article or p.in_main)
        for p in page.paths
    )

    def compute_weight(path: TagPath) -> float:
        if path.is_furniture or not path.characters:
            return 0.0
        is_outside_main = has_main_content and not (path.in_article or path.in_main)
        return (1 - (path.link_characters / path.characters) ** 2) * (
            _OUTSIDE_WEIGHT if is_outside_main else 1.0
        )

    weights = {path: compute_weight(path) for path in page.paths}
    text_ratios = _compute_smoothed_ratios(weights, lambda path: path.characters)
    punctuation_ratios = _compute_smoothed_ratios(
        weights, lambda path: path.punctuation + 1
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punctuation_ratios[path]) * weights[path]
        for path in page.paths
    }
    max_score = max(scores.values())
    return {
        path: min(max_score, score * _HEADING_BONUS) if path.tag in HEADINGS else score
        for path, score in scores.items()
    }


def _compute_smoothed_ratios(
    weights: dict[TagPath, float], get_count: Callable[[TagPath], int]
) -> dict[TagPath, float]:
    """For each path, return the maximum ratio over all paths, decayed by the elements between the two.

    A path's own ratio is the geometric mean of its total count and its count per block. Smoothing lets a subheading
    or a short list inherit the ratio of adjacent paragraphs.
    """
    ratios = {
        path: weight * get_count(path) / math.sqrt(path.blocks or 1)
        for path, weight in weights.items()
    }
    non_root_paths = [
        (path, path.tag in _CONTENT_TAGS or path.parent.in_article)
        for path in weights
        if path.parent
    ]
    for path, is_content in reversed(non_root_paths):
        ratios[path.parent] = max(
            ratios[path.parent], ratios[path] * (1.0 if is_content else _LEAVING)
        )
    for path, is_content in non_root_paths:
        # Children of `body` are top-level page regions, so the same decay applies in both directions.
        decay = (
            1.0 if is_content else _LEAVING if path.parent.tag == "body" else _ENTERING
        )
        ratios[path] = max(ratios[path], ratios[path.parent] * decay)
    return ratios
