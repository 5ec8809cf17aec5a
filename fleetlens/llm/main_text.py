"""Extract the main text of a web page using the line-block distribution (Chen, 2010).

With markup stripped, an article is a segment of long, closely spaced lines. Text lengths are summed over a
sliding window of lines: the article starts where the sum rises sharply and ends where it drops to zero.
Lines are HTML blocks rather than source lines, so minified pages work, and blank lines represent the layout
distance between two blocks. Link text is excluded from the length, so link lists also count as gaps.
"""

from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fleetlens.llm.columns import map_texts
from fleetlens.llm.html_lines import Line, ElementScope, extract_text_lines

# Minimum length of the article's core segment, relative to the longest segment.
_MIN_CORE_RATIO = 1 / 8
# Minimum length, relative to the core, for an unnamed sibling container to count as a continuation.
_MIN_UNNAMED_PART_RATIO = 1 / 2
_GENERIC_CONTAINER_TAGS = ("div", "td")
# Prefer text in <article> or <main> if it is at least this long relative to the candidate outside those tags.
_MIN_TAGGED_RATIO = 1 / 2
# A single non-paragraph line up to this length is treated as a notice rather than an article.
_MAX_NOTICE_LENGTH = 400


def extract_main_text(
    html: Column | str, window_lines: int = 3, surge_characters: int = 80
) -> Column:
    """Return the article's blocks in page order, joined by newlines, or an empty string for a null or textless page.

    A window must reach ``surge_characters``, or the page's peak if that is lower, so short articles are kept.
    ``<main>`` and ``<article>`` only decide between candidates of comparable length. Malformed HTML is tolerated.
    """
    extract = partial(_extract_page_text, window_lines, surge_characters)
    return map_texts(
        html,
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        "string",
    )


def with_main_text(
    pages: DataFrame, *, html: str = "html", name: str = "text"
) -> DataFrame:
    """Add or replace column ``name`` with the result of :func:`extract_main_text`. Requires no shuffle."""
    return pages.withColumn(name, extract_main_text(html))


def _extract_page_text(window_lines: int, surge_characters: int, page: str) -> str:
    lines = _insert_blank_lines(extract_text_lines(page), window_lines)
    prefix_sums = [0, *accumulate(map(_effective_line_length, lines))]
    window_sums = [
        prefix_sums[min(i + window_lines, len(lines))] - prefix_sums[i]
        for i in range(len(lines))
    ]

    tagged, untagged = [], []
    for has_text, run in groupby(range(len(lines)), key=lambda i: window_sums[i] > 0):
        if has_text:
            indices = list(run)
            start = next(i for i in indices if _effective_line_length(lines[i]))
            segment = [line for line in lines[start : indices[-1] + 1] if line]
            (tagged if _is_in_main_or_article(segment[0]) else untagged).append(
                (segment, max(window_sums[start : indices[-1] + 1]))
            )
    article_lines = _choose_article_candidate(
        _select_article_lines(tagged, surge_characters),
        _select_article_lines(untagged, surge_characters),
    )
    return "\n".join(line.text for line in article_lines)


def _select_article_lines(
    segments_with_peaks: list[tuple[list[Line], int]], surge_characters: int
) -> list[Line]:
    """Select the article's lines from (segment, peak window sum) pairs."""
    if not segments_with_peaks:
        return []
    segments, peaks = map(list, zip(*segments_with_peaks))
    threshold = min(surge_characters, max(peaks))
    candidate_indices = [i for i, peak in enumerate(peaks) if peak >= threshold]
    return [
        line
        for segment in _select_article_segments(segments, candidate_indices)
        for line in segment
    ]


def _choose_article_candidate(tagged: list[Line], untagged: list[Line]) -> list[Line]:
    """Prefer ``tagged`` unless ``untagged`` is much longer. If only one has a headline, it needs less text to win."""
    tagged_length = sum(map(_effective_line_length, tagged))
    untagged_length = sum(map(_effective_line_length, untagged))
    if (
        tagged
        and len(untagged) == 1
        and untagged[0].scope.block != "p"
        and untagged_length <= _MAX_NOTICE_LENGTH
    ):
        return tagged
    tagged_has_h1, untagged_has_h1 = (
        any(line.scope.block == "h1" for line in lines) for lines in (tagged, untagged)
    )
    if untagged_has_h1 and not tagged_has_h1:
        return (
            untagged if untagged_length >= _MIN_TAGGED_RATIO * tagged_length else tagged
        )
    min_ratio = (
        _MIN_CORE_RATIO if tagged_has_h1 and not untagged_has_h1 else _MIN_TAGGED_RATIO
    )
    return tagged if tagged_length >= min_ratio * untagged_length else untagged


def _is_in_main_or_article(line: Line) -> bool:
    return line.scope.in_main or line.scope.article is not None


def _select_article_segments(
    segments: list[list[Line]], candidate_indices: list[int]
) -> list[list[Line]]:
    """Return the core segment and the segments that continue it.

    The core is the first sufficiently long candidate at or after the headline, falling back to the longest candidate.
    """
    lengths = [sum(map(_effective_line_length, segment)) for segment in segments]
    block_tags = [{line.scope.block for line in segment} for segment in segments]
    longest_idx = max(candidate_indices, key=lengths.__getitem__)
    h1_indices = (i for i, tags in enumerate(block_tags) if "h1" in tags)
    headline_idx = max(h1_indices, key=lengths.__getitem__, default=longest_idx)
    starts = [headline_idx] * ("p" in block_tags[headline_idx]) + [
        i for i in candidate_indices if i >= headline_idx
    ]
    core_idx = next(
        (i for i in starts if lengths[i] >= _MIN_CORE_RATIO * lengths[longest_idx]),
        longest_idx,
    )

    core_containers = {line.scope.boxes[0] for line in segments[core_idx]}
    core_scope = max(segments[core_idx], key=_effective_line_length).scope

    def is_continuation(i: int, scope: ElementScope) -> bool:
        if core_scope.article is not None or scope.article is not None:
            return scope.article == core_scope.article
        is_matching_sibling = (scope.boxes[1:], scope.box_style) == (
            core_scope.boxes[1:],
            core_scope.box_style,
        )
        is_long_after_core = (
            i > core_idx and lengths[i] >= _MIN_UNNAMED_PART_RATIO * lengths[core_idx]
        )
        return scope.boxes[0] in core_containers or (
            is_matching_sibling
            and (is_long_after_core or scope.box_style not in _GENERIC_CONTAINER_TAGS)
        )

    return [
        segment
        for i, segment in enumerate(segments)
        if i == headline_idx == core_idx - 1 or is_continuation(i, segment[0].scope)
    ]


def _insert_blank_lines(lines: list[Line], window_lines: int) -> list[Line | None]:
    padded_lines = lines[:1]
    for previous, current in zip(lines, lines[1:]):
        n_blanks = (
            _count_blank_lines_between(previous, current)
            if _is_in_main_or_article(previous) == _is_in_main_or_article(current)
            else window_lines
        )
        padded_lines += [*[None] * n_blanks, current]
    return padded_lines


def _count_blank_lines_between(previous: Line, current: Line) -> int:
    """Count one blank per container exited or entered, plus one if either holds paragraphs; 0 within an article."""
    prev_scope = previous.scope
    curr_scope = current.scope
    if prev_scope.article is not None or curr_scope.article is not None:
        return 0 if prev_scope.article == curr_scope.article else 4
    path_lengths = (
        levels_up + curr_scope.boxes.index(container)
        for levels_up, container in enumerate(prev_scope.boxes)
        if container in curr_scope.boxes
    )
    distance = min(path_lengths, default=3)
    return distance and distance + (
        prev_scope.block not in _GENERIC_CONTAINER_TAGS
        or curr_scope.block not in _GENERIC_CONTAINER_TAGS
    )


def _effective_line_length(line: Line | None) -> int:
    """Return the length without link text. Link-heavy lines count as 0, or 1 for a headline or article paragraph."""
    if not line:
        return 0
    non_link_length = len(line.text) - line.link_length
    if non_link_length * 2 >= line.link_length:
        return non_link_length
    return int(
        line.scope.block == "h1"
        or (line.scope.block == "p" and line.scope.article is not None)
    )
