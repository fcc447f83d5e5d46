"""Extract the main text of an HTML page using line-based text density.

After markup is stripped, each block becomes a line. Boilerplate such as menus and ads is dropped,
and container boundaries become blank lines. Text lengths are summed over a sliding window of lines.
The article starts where that sum rises sharply and ends where it drops to zero.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import split_batches
from pricewright.llm.html_lines import CONTAINERS, HEADINGS, Element, Line, strip_markup

_MAX_LINK_DENSITY = 0.5
# Region score multiplier, applied once for an <h1> and once for text inside <article> or <main>.
_MARKED_WEIGHT = 3


class _ElementContext(NamedTuple):
    """Layout context derived from an element and its ancestors."""

    box: Element
    outer_box: Element | None
    article: Element | None
    in_main: bool
    in_furniture: bool
    in_header: bool


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, surge_characters: int = 80
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A region is dense enough when a window of `window_lines` lines reaches
    `surge_characters`, or the page's maximum window sum if that is lower. Among regions with
    similar scores the first is selected, since user comments follow the article.

    Null, empty and textless pages produce an empty string. Rows are processed independently and
    without truncation, including duplicates and rows with null IDs or URLs. Other columns are
    ignored. Empty input produces empty output.
    """
    if window_lines < 2:
        raise ValueError("a window has at least two lines")
    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return html_df.mapInArrow(
        partial(_extract_batches, window_lines, surge_characters),
        "page_id long, url string, text string",
    )


def extract_page_text(
    html: str, window_lines: int = 3, surge_characters: int = 80
) -> str:
    """Extract the main text from a single HTML page."""
    text_lines, elements = strip_markup(html)
    contexts = _places(elements)
    lines = list(_build_line_layout(text_lines, contexts, window_lines))
    if not lines:
        return ""
    lengths = [len(line.text) if line else 0 for line in lines]
    prefix_sums = [*[0] * window_lines, *accumulate(lengths)]
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window_lines:])
    ]
    threshold = min(surge_characters, max(window_sums))

    candidates = []
    for has_text, indices in groupby(range(len(lines)), lambda i: window_sums[i] > 0):
        if has_text:
            indices = list(indices)
            region = slice(indices[0], indices[-1] + 1)
            is_article, score = _score_region(
                [line for line in lines[region] if line], contexts
            )
            if is_article or max(window_sums[region]) >= threshold:
                candidates.append((is_article, score, region))
    best_is_article, best_score = max(candidate[:2] for candidate in candidates)
    selected = next(
        region
        for is_article, score, region in candidates
        if is_article == best_is_article and 2 * score >= best_score
    )
    return "\n".join(
        line.text
        for line in lines[_fit_to_main_container(selected, lines, contexts)]
        if line
    )


def _extract_batches(
    window_lines: int, surge_characters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        pages = batch["html"].fill_null("").to_pylist()
        texts = [
            extract_page_text(page, window_lines, surge_characters) for page in pages
        ]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _places(elements: list[Element]) -> dict[Element, _ElementContext]:
    root = elements[0]
    contexts = {root: _ElementContext(root, None, None, False, False, False)}
    for element in elements[1:]:
        parent_ctx = contexts[element.parent]
        is_cell = element.tag in ("td", "th")
        is_container = element.tag in CONTAINERS and not (
            is_cell and element.lines <= 1
        )
        is_boilerplate = element.is_furniture and not _wraps_page(element, root)
        in_article = (
            parent_ctx.in_main or element.names_article or parent_ctx.box.names_article
        )
        is_article_header = is_boilerplate and element.is_header and in_article
        contexts[element] = _ElementContext(
            *(
                (element, parent_ctx.box)
                if is_container
                else (parent_ctx.box, parent_ctx.outer_box)
            ),
            element if element.tag == "article" else parent_ctx.article,
            parent_ctx.in_main or element.tag in ("article", "main"),
            parent_ctx.in_furniture or (is_boilerplate and not is_article_header),
            parent_ctx.in_header or is_article_header,
        )
    return contexts


def _wraps_page(element: Element, root: Element) -> bool:
    """Check whether a form, or a container named e.g. "sidebar-layout", wraps the whole page."""
    text_ratio = element.characters / max(root.characters, 1)
    if element.tag == "form":
        return element.lines > 2 and text_ratio > (0.5 if element.holds_title else 0.9)
    return (
        element.tag in CONTAINERS
        and element.holds_title
        and element.lines > 1
        and text_ratio > 0.5
    )


def _is_prose(line: Line, ctx: _ElementContext) -> bool:
    tag = line.element.tag
    if ctx.in_furniture or (ctx.in_header and tag not in HEADINGS):
        return False
    allow_links = ctx.article is not None and (tag == "p" or tag in HEADINGS)
    return allow_links or line.link_characters <= _MAX_LINK_DENSITY * len(line.text)


def _build_line_layout(
    lines: list[Line], contexts: dict[Element, _ElementContext], window_lines: int
) -> Iterator[Line | None]:
    """Yield prose lines, inserting blank lines (None) at container boundaries.

    A boundary gets one blank line if the text continues across it, and `window_lines` otherwise.
    """
    prev_line = None
    for line in lines:
        ctx = contexts[line.element]
        if not _is_prose(line, ctx):
            continue
        if prev_line and (prev_ctx := contexts[prev_line.element]).box is not ctx.box:
            yield from [None] * (
                1 if _is_continuation(prev_line, prev_ctx, line, ctx) else window_lines
            )
        yield (prev_line := line)


def _is_continuation(
    prev_line: Line, prev_ctx: _ElementContext, line: Line, ctx: _ElementContext
) -> bool:
    """Check whether the text is likely to continue across a container boundary."""
    prev_container, container = prev_ctx.box, ctx.box
    if prev_ctx.article and prev_ctx.article is ctx.article:
        return True
    if prev_line.element.tag == "h1" and (
        prev_container.lines == 1
        or prev_container.is_header
        or ctx.outer_box is prev_container
    ):
        return True
    if prev_ctx.article or ctx.article or line.element.tag == "h1":
        return False
    if prev_ctx.outer_box is None or ctx.outer_box is None:
        return False
    if prev_ctx.outer_box is not ctx.outer_box:
        return ctx.outer_box is prev_container or (
            prev_ctx.outer_box is container and not prev_container.holds_title
        )
    if (prev_container.tag, prev_container.classes) == (
        container.tag,
        container.classes,
    ):
        return (
            bool(prev_container.classes)
            or prev_container.tag == "section"
            or prev_container.lines == container.lines == 1
        )
    parent_has_title = ctx.outer_box.tag != "body" and ctx.outer_box.holds_title
    return parent_has_title and prev_container.lines == 1 and container.lines > 1


def _score_region(
    region: list[Line], contexts: dict[Element, _ElementContext]
) -> tuple[bool, int]:
    """Return whether semantic markup identifies the region as the article, and its score."""
    has_title = any(line.element.tag == "h1" for line in region)
    in_main = any(contexts[line.element].in_main for line in region)
    char_count = sum(len(line.text) for line in region)
    return has_title and in_main, char_count * _MARKED_WEIGHT ** (has_title + in_main)


def _fit_to_main_container(
    region: slice, lines: list[Line | None], contexts: dict[Element, _ElementContext]
) -> slice:
    """Align a region with the container that holds the most of its text.

    The region is extended across gaps within that container, such as around a nested figure. It
    ends before any trailing group of nested containers, such as a comment thread.
    """
    char_counts = Counter()
    for line in filter(None, lines[region]):
        char_counts[contexts[line.element].box] += len(line.text)
    main_container = max(char_counts, key=char_counts.get)
    line_contexts = {i: contexts[line.element] for i, line in enumerate(lines) if line}
    main_indices = [i for i, ctx in line_contexts.items() if ctx.box is main_container]
    parents = {ctx.outer_box for ctx in line_contexts.values() if not ctx.article}
    thread_indices = (
        i
        for i, ctx in line_contexts.items()
        if main_indices[-1] < i < region.stop
        and ctx.outer_box is main_container
        and ctx.box in parents
    )
    return slice(
        min(region.start, main_indices[0]),
        next(thread_indices, max(region.stop, main_indices[-1] + 1)),
    )
