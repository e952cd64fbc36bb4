"""Article extraction from a page's HTML blocks, using per-host block frequency to remove boilerplate."""

import os
import re
import string
from collections import defaultdict
from collections.abc import Iterable

from tillhouse.llm.html_blocks import HEADING_TAGS, Block, Zone

_MENU_LINK_DENSITY = 0.6
_PROSE_TAGS = "p", "h1"
_TITLE_TAGS = "h1", "h2"
_CLASSLESS_CONTAINERS = "div./", "td./"
_OUTER_ARTICLE = re.compile(r"(?:.*?/)??article\.[^/]*/|")
_TRAILING_DIV = re.compile(r"/div\.[^/]*/$")
_TABLE_CELLS = re.compile(r"(td\.[^/]*/)+")


def extract_article_blocks(blocks: list[Block], template_pages: float) -> list[Block]:
    """Return the article's blocks in document order.

    The article is located around the most page-specific text. Blocks that repeat more often than
    that text are boilerplate, so a duplicated page still keeps its article. Article paragraphs are
    dropped only if they appear on at least `template_pages` pages.
    """
    text_blocks = [block for block in blocks if not _is_menu(block)]
    if not text_blocks:
        return []
    core_blocks = _find_core_blocks(text_blocks)
    main_block = max(core_blocks, key=_score_block)
    blocks_through_core = text_blocks[
        : max(i for i, block in enumerate(text_blocks) if block is core_blocks[-1]) + 1
    ]
    headline = _find_headline(reversed(blocks_through_core))
    if (
        core_blocks[0].tag in _TITLE_TAGS
        and headline
        and not main_block.box.startswith(headline.box)
    ):
        headline = None

    zone_blocks = [block for block in text_blocks if block.zone == main_block.zone]
    body = (
        _extract_tagged_article(zone_blocks, main_block)
        if main_block.zone == Zone.ARTICLE
        else _extract_untagged_article(zone_blocks, core_blocks, headline)
    )
    selected_ids = {*map(id, body), id(headline)}

    def is_boilerplate(block: Block) -> bool:
        is_article_paragraph = (
            block.layout == main_block.layout and block.repeats < template_pages
        )
        return block.repeats > main_block.repeats and not is_article_paragraph

    return [
        block
        for block in text_blocks
        if id(block) in selected_ids and not is_boilerplate(block)
    ]


def _find_core_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks of the container that holds most of the article.

    Defaults to the highest-scoring container in the highest-priority zone. Text under the headline
    takes precedence, since a comment can be longer than the article and a teaser can have stronger
    semantic markup.
    """
    best_container = _select_best_container(blocks)
    headline = _find_headline(blocks)
    if not headline or headline.repeats > max(best_container, key=_score_block).repeats:
        return best_container
    headline_section = [
        block
        for block in blocks
        if block.box.startswith(headline.box) and block.zone == headline.zone
    ]
    headline_candidate = _select_best_container(headline_section)
    first_block = best_container[0]
    if first_block.zone > headline.zone:
        return max(
            best_container,
            headline_candidate,
            key=lambda container: (
                _count_paragraphs(container) > 1,
                _sum_block_scores(container),
            ),
        )
    # Avoid mistaking a site name and tagline, or a title and byline, for the article.
    is_comment = first_block.tag not in _TITLE_TAGS and first_block.box.count(
        "/"
    ) > headline.box.count("/")
    return (
        headline_candidate
        if _count_paragraphs(headline_section)
        >= max(_count_paragraphs(best_container), 2 - is_comment)
        else best_container
    )


def _extract_tagged_article(blocks: list[Block], main_block: Block) -> list[Block]:
    """Return the article element's blocks, excluding nested articles and a trailing comment thread."""
    article_layout = _OUTER_ARTICLE.match(main_block.layout)[0]
    article_blocks = [
        block for block in blocks if block.layout.startswith(article_layout)
    ]
    body = [
        block
        for block in article_blocks
        if "article." not in block.layout[len(article_layout) :]
    ] or article_blocks

    last_block = body[-1]
    thread_path = last_block.box[:-1].rstrip(string.digits)
    comment_paths = {
        block.box
        for block in body
        if block.layout == last_block.layout and block.box.startswith(thread_path)
    }
    if (
        len(comment_paths) > 1
        and _TRAILING_DIV.search(last_block.layout)
        and not main_block.box.startswith(thread_path)
    ):
        return [block for block in body if not block.box.startswith(thread_path)]
    return body


def _extract_untagged_article(
    blocks: list[Block], core_blocks: list[Block], headline: Block | None
) -> list[Block]:
    """Return the blocks from the first to the last container in the same article as `core_blocks`."""
    core_path = core_blocks[0].box
    core_layout = core_blocks[0].layout
    ancestor_path = (
        _find_common_ancestor(core_path, headline.box) if headline else core_path
    )
    has_wrapper = ancestor_path != core_path and not all(
        block.box.startswith(ancestor_path) for block in blocks
    )
    is_headings_only = all(block.tag in HEADING_TAGS for block in core_blocks)
    # Containers with the same layout continue the article, unless they match on tag name alone.
    include_same_layout = (
        has_wrapper
        or len(core_blocks) == 1
        or not core_layout.endswith(_CLASSLESS_CONTAINERS)
    )

    def is_article_container(container: list[Block]) -> bool:
        first_block = container[0]
        if first_block.box.startswith(core_path):
            return (
                first_block.box == core_path
                or is_headings_only
                or bool(_TABLE_CELLS.fullmatch(first_block.layout, len(core_layout)))
            )
        if first_block.layout == core_layout:
            return include_same_layout
        is_peer = has_wrapper and first_block.box.count("/") == core_path.count("/")
        is_body_text = core_path.startswith(first_block.box) or (
            is_peer and _count_paragraphs(container) > 1
        )
        return is_body_text and first_block.box.startswith(ancestor_path)

    article_paths = {
        container[0].box
        for container in _group_by_container(blocks)
        if is_article_container(container)
    }
    indices = [i for i, block in enumerate(blocks) if block.box in article_paths]
    return blocks[indices[0] : indices[-1] + 1]


def _is_menu(block: Block) -> bool:
    is_prose = block.tag in _PROSE_TAGS and block.zone == Zone.ARTICLE
    return block.link_share > _MENU_LINK_DENSITY and not is_prose


def _find_headline(blocks: Iterable[Block]) -> Block | None:
    headlines = (block for block in blocks if block.tag == "h1")
    return max(headlines, key=lambda block: (block.zone, -block.repeats), default=None)


def _select_best_container(blocks: list[Block]) -> list[Block]:
    return max(
        _group_by_container(blocks),
        key=lambda container: (container[0].zone, _sum_block_scores(container)),
    )


def _group_by_container(blocks: list[Block]) -> Iterable[list[Block]]:
    containers = defaultdict(list)
    for block in blocks:
        containers[block.box, block.zone].append(block)
    return containers.values()


def _find_common_ancestor(left_path: str, right_path: str) -> str:
    return os.path.commonprefix([left_path, right_path]).rstrip(string.digits)


def _score_block(block: Block) -> float:
    return len(block.text) / block.repeats**2


def _sum_block_scores(blocks: list[Block]) -> float:
    return sum(map(_score_block, blocks))


def _count_paragraphs(blocks: list[Block]) -> int:
    return sum(block.tag == "p" for block in blocks)
