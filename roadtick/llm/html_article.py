"""Select a page's article blocks, based on how often each block is repeated across the host.

A page is split into *runs*, each an optional title and the text that follows it. The article is the run with the
most unique text, with titles and semantic markup weighted above length. Text repeated across the host is then
removed from that run.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from enum import Enum, auto
from itertools import accumulate, pairwise

from roadtick.llm.html_blocks import Block, Zone

# A title followed by at most this many characters may be just the site name and tagline.
_CAPTION_CHARS = 120
# Up to this many characters after a title may be a byline and summary that precede the body.
_PREAMBLE_CHARS = 300
# Minimum page counts to treat a paragraph as template rather than a quotation: unmarked, and in an article element.
TEMPLATE_PAGES, _MARKED_TEMPLATE_PAGES = 3, 5
# Score multipliers for a run, by zone and by the heading level of its title.
_ZONE_WEIGHTS = {
    Zone.FURNITURE: 1 / 256,
    Zone.WRAPPED: 1 / 64,
    Zone.UNMARKED: 1,
    Zone.MAIN: 8,
    Zone.ARTICLE: 16,
}
_TITLE_WEIGHTS = {1: 256, 2: 16}
# Score multiplier for the title's container when selecting the body of a run.
_HOME_WEIGHT = 4
# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING_RE = re.compile(
    r"[0-9 ]*(reader |user |leave a )?(comments?|reply|replies|kommentare?|commentaires?|comentarios?)[\W0-9]*",
    re.IGNORECASE,
)


def select_article_blocks(
    page: Sequence[Block], template_support: float
) -> list[Block]:
    """Return the blocks that make up the page's article.

    ``template_support`` is the page count at which a block is treated as template, or 0 if the host has no repeats.
    Boilerplate zones are considered only if they have a title, since a form or a misleading class may wrap the
    whole page.
    """
    host = _HostTemplate(template_support)
    page = _unmark_title_headers(page, host)
    runs = _split_into_runs(
        page, {Zone.UNMARKED, Zone.MAIN, Zone.ARTICLE}, host
    ) + _split_into_runs(page, {Zone.WRAPPED}, host)
    if any(block.heading == 1 and block.zone == Zone.FURNITURE for block in page):
        runs += [
            run
            for run in _split_into_runs(page, {Zone.FURNITURE}, host)
            if host.title_rank(run) == 1
        ]

    def score_run(run: list[Block]) -> float:
        zone = (
            Zone.FURNITURE
            if _is_comment_heading(run[0])
            else max(block.zone for block in run)
        )
        title_level = host.title_rank(run)
        # Don't penalize an article for being duplicated across the host.
        n_chars = (
            _count_prose_chars(run) if title_level == 1 else _count_unique_chars(run)
        )
        return n_chars * _ZONE_WEIGHTS[zone] * _TITLE_WEIGHTS.get(title_level, 1)

    return _remove_boilerplate(max(runs, key=score_run), host) if runs else []


class _HostTemplate:
    """Classifies a page's blocks by how often they are repeated across the host."""

    def __init__(self, template_support: float):
        self._support = template_support

    def is_template(self, block: Block) -> bool:
        return block.support >= max(self._support, _min_template_pages(block))

    def is_any_template(self, block: Block) -> bool:
        """Return whether the block is part of the template of the host or of one of this page's families."""
        return (
            self.is_template(block)
            or not block.heading
            and block.family_support >= _min_template_pages(block)
        )

    def is_unique(self, block: Block) -> bool:
        """Return whether comparison with the host's other pages shows the block to be unique to this page."""
        return block.support == 1 and self._support > 0

    def announces_furniture(self, heading: Block, title: Block) -> bool:
        """Return whether the heading starts a boilerplate section, such as comments.

        Articles may share a heading, so repetition only counts if it covers a sizable fraction of the pages.
        """
        return heading.support > max(
            title.support, self._support / 4
        ) or _is_comment_heading(heading)

    def title_rank(self, run: Sequence[Block]) -> int:
        """Return the heading level of the run's title, or 0 if the title is missing or may be the site name."""
        title = _find_title(run)
        min_chars = 0 if title.article or self.is_unique(title) else _CAPTION_CHARS
        return (
            title.heading
            if not self.is_template(title) and _count_prose_chars(run) > min_chars
            else 0
        )


class _RunTransition(Enum):
    """How a block relates to the preceding run."""

    #: The block is not part of the run.
    APART = auto()
    #: The block is in the run's current container, or between two containers with that layout.
    WITHIN = auto()
    #: The run advances to the block's container.
    ONWARD = auto()


class _Run:
    """A run under construction. ``lead`` is the first block of the run's current container."""

    def __init__(self, first: Block, host: _HostTemplate):
        self.blocks = [first]
        self.lead = first
        self._host = host
        self._chars = _count_prose_chars([first])
        # Lowest common ancestor depths: of the title and the lead (_scope), and of the lead and the last block (_reach).
        self._scope = first.depth if first.heading else 0
        self._reach = first.depth

    def extend(self, block: Block, layout_recurs: bool, body_chars: int) -> bool:
        """Append the block if it belongs to the run, and return whether it was appended.

        ``layout_recurs`` is true if this block or a later one has the lead's layout. ``body_chars`` is the prose
        length of the block's container if it has multiple paragraphs, and 0 otherwise.
        """
        self._reach = min(self._reach, block.shared_depth)
        transition = self._step_nearby(block) or self._step_away(
            block, layout_recurs, body_chars
        )
        if transition is _RunTransition.APART:
            return False
        if transition is _RunTransition.ONWARD:
            self.lead, self._scope, self._reach = (
                block,
                min(self._scope, self._reach),
                block.depth,
            )
        self.blocks.append(block)
        self._chars += _count_prose_chars([block])
        return True

    def _step_nearby(self, block: Block) -> _RunTransition | None:
        """Return the transition if an article element, a title or the lead's container determines it, else None."""
        first = self.blocks[0]
        lead = self.lead
        host = self._host
        in_lead_container = self._reach >= lead.depth
        if block.article and block.article == lead.article:
            return _RunTransition.WITHIN
        if first.article or block.article and block.heading:
            return _RunTransition.APART
        if block.heading == 1:
            is_chapter = (
                first.heading == 1
                and block.container == first.container
                and self._chars > _CAPTION_CHARS
            )
            return (
                _RunTransition.WITHIN
                if is_chapter and not host.is_template(first)
                else _RunTransition.APART
            )
        if lead.heading and not self._chars:
            follows_site_name = (
                first.heading == 1
                and host.is_template(first)
                and not host.is_template(block)
            )
            is_next_title = block.heading <= first.heading or not (
                in_lead_container or host.is_unique(first)
            )
            return (
                _RunTransition.APART
                if follows_site_name or block.heading and is_next_title
                else _RunTransition.ONWARD
            )
        if in_lead_container and not block.article:
            belongs_to_run = (
                block.container == lead.container
                or first.heading
                or self._chars > _CAPTION_CHARS
            )
            return _RunTransition.WITHIN if belongs_to_run else _RunTransition.APART
        return None

    def _step_away(
        self, block: Block, layout_recurs: bool, body_chars: int
    ) -> _RunTransition:
        """Return the transition for a block in another container.

        The container is *in scope* if it is inside the lowest common ancestor of the title and the lead.
        """
        first = self.blocks[0]
        same_layout = block.layout == self.lead.layout
        if first.heading:
            # Layout is not a useful signal when the title and the lead have the same one.
            may_resume = first.layout != self.lead.layout
        else:
            may_resume = not block.heading and (
                same_layout or self._chars > max(body_chars, _CAPTION_CHARS)
            )
        if may_resume and layout_recurs and self._reach >= self._scope:
            return _RunTransition.ONWARD if same_layout else _RunTransition.WITHIN
        return (
            _RunTransition.ONWARD
            if first.heading and self._title_covers(block, body_chars)
            else _RunTransition.APART
        )

    def _title_covers(self, block: Block, body_chars: int) -> bool:
        """Return whether the block starts another section, another part of the title's element, or the main body."""
        title = self.blocks[0]
        in_scope = self._reach >= self._scope
        if block.heading:
            is_subheading = (
                block.heading >= title.heading
                and not self._host.announces_furniture(block, title)
            )
            is_title_confirmed = self._chars > _CAPTION_CHARS or self._host.is_unique(
                title
            )
            return is_subheading and (
                in_scope or is_title_confirmed and block.layout == self.lead.layout
            )
        is_body = body_chars > 2 * self._chars
        if not in_scope:
            return is_body and self._chars <= _PREAMBLE_CHARS
        in_title_element = (
            title.shared_depth < self._scope
            and block.depth <= self.lead.depth
            and not self.lead.article
        )
        return (
            is_body
            or in_title_element
            or self._chars <= _CAPTION_CHARS
            and not self.lead.article
        )


def _unmark_title_headers(page: Sequence[Block], host: _HostTemplate) -> list[Block]:
    """Reclassify article titles inside headers from boilerplate to unmarked.

    A header that starts an element mid-page, directly before the element's text, contains the title of that text.
    """
    blocks = list(page)
    for idx, (block, next_block) in enumerate(pairwise(page[1:]), 1):
        in_header = block.heading == 1 and (block.zone, next_block.zone) == (
            Zone.FURNITURE,
            Zone.UNMARKED,
        )
        if (
            in_header
            and next_block.shared_depth > block.shared_depth
            and not host.is_template(block)
        ):
            blocks[idx] = block._replace(zone=Zone.UNMARKED)
    return blocks


def _split_into_runs(
    page: Sequence[Block], zones: Collection[Zone], host: _HostTemplate
) -> list[list[Block]]:
    """Split the blocks in ``zones`` into runs in a single pass. Blocks in other zones are skipped without ending a run."""
    indices = [idx for idx, block in enumerate(page) if block.zone in zones]
    last_idx_by_layout = {page[idx].layout: idx for idx in indices}
    paragraphs = _group_by_container(
        [page[idx] for idx in indices if _count_prose_chars([page[idx]])]
    )
    body_chars = {
        container: _count_prose_chars(blocks)
        for container, blocks in paragraphs.items()
        if len(blocks) > 1
    }

    runs = [_Run(page[idx], host) for idx in indices[:1]]
    for prev_idx, idx in pairwise(indices):
        block, run = page[idx], runs[-1]
        if idx > prev_idx + 1:
            block = block._replace(
                shared_depth=min(
                    other.shared_depth for other in page[prev_idx + 1 : idx + 1]
                )
            )
        if not run.extend(
            block,
            last_idx_by_layout[run.lead.layout] >= idx,
            body_chars.get(block.container, 0),
        ):
            runs.append(_Run(block, host))
    return [run.blocks for run in runs]


def _remove_boilerplate(run: list[Block], host: _HostTemplate) -> list[Block]:
    """Remove containers that appear on more pages than the run's *body* or consist mostly of links.

    A repeated block within the body may be a quotation, so it is removed only if it is part of a template.
    """
    run = _remove_boilerplate_sections(run, host)
    title = _find_title(run)
    has_title = host.title_rank(run) > 0
    containers = _group_by_container(run)
    body = max(
        containers.values(),
        key=lambda group: _count_unique_chars(group)
        * (_HOME_WEIGHT if title in group else 1),
    )
    article_support = max(
        _weighted_median_support(body), title.support if has_title else 1
    )

    body_ids = set()
    section_ids = set()
    other_ids = set()
    for container, blocks in containers.items():
        if (
            blocks is body
            or blocks[0].layout == body[0].layout
            and (has_title or title.article)
        ):
            body_ids.add(container)
        elif (
            not _is_mostly_links(blocks)
            and _weighted_median_support(blocks) <= article_support
        ):
            (section_ids if blocks[0].heading else other_ids).add(container)
    selected_ids = body_ids | section_ids | other_ids
    content_blocks = [
        block for block in run if block.container in selected_ids or block.heading == 1
    ]
    content_blocks = [
        block
        for block in content_blocks
        if block.support <= article_support or not host.is_any_template(block)
    ]

    # A container that starts before the title may also extend past the end of the article.
    if has_title and not title.article and title.shared_depth >= body[0].depth:
        while len(content_blocks) > 1 and (
            content_blocks[-1].container in other_ids
            or _is_mostly_links(content_blocks[-1:])
        ):
            content_blocks.pop()
    return content_blocks


def _remove_boilerplate_sections(run: list[Block], host: _HostTemplate) -> list[Block]:
    """Remove each boilerplate section, from its heading to the end of its container or the next same-level heading."""
    title = _find_title(run)
    content_blocks = []
    boilerplate_heading = None
    has_text = False
    for block in run:
        if boilerplate_heading and block.shared_depth >= boilerplate_heading.depth:
            if not (
                0 < block.heading <= boilerplate_heading.heading
                and block.container == boilerplate_heading.container
            ):
                continue
        # A host's articles may all have the same sections, so repetition only counts for unmarked containers.
        opens_container = (
            block.heading > 1 and block.shared_depth < block.depth and not block.article
        )
        starts_boilerplate = (
            host.announces_furniture(block, title)
            if opens_container
            else _is_comment_heading(block)
        )
        boilerplate_heading = block if starts_boilerplate and has_text else None
        if boilerplate_heading is None:
            content_blocks.append(block)
            has_text = has_text or not block.heading
    return content_blocks


def _group_by_container(blocks: Sequence[Block]) -> dict[int, list[Block]]:
    containers = defaultdict(list)
    for block in blocks:
        containers[block.container].append(block)
    return containers


def _find_title(run: Sequence[Block]) -> Block:
    """Return the first level-1 heading, falling back to the first block."""
    return next((block for block in run if block.heading == 1), run[0])


def _min_template_pages(block: Block) -> int:
    return _MARKED_TEMPLATE_PAGES if block.article else TEMPLATE_PAGES


def _is_comment_heading(block: Block) -> bool:
    return block.heading > 1 and _COMMENT_HEADING_RE.fullmatch(block.text) is not None


def _is_mostly_links(blocks: Sequence[Block]) -> bool:
    return sum(2 * block.link_chars - len(block.text) for block in blocks) > 0


def _count_prose_chars(blocks: Sequence[Block]) -> int:
    return sum(
        len(block.text) - block.link_chars for block in blocks if not block.heading
    )


def _count_unique_chars(blocks: Sequence[Block]) -> float:
    """Count non-link characters, dividing each block's count by the number of pages it appears on."""
    return sum((len(block.text) - block.link_chars) / block.support for block in blocks)


def _weighted_median_support(blocks: Sequence[Block]) -> int:
    """Return the median support, weighting each block by its text length divided by its support."""
    sorted_blocks = sorted(blocks, key=lambda block: block.support)
    cumulative_weights = list(
        accumulate(len(block.text) / block.support for block in sorted_blocks)
    )
    return sorted_blocks[
        bisect_left(cumulative_weights, cumulative_weights[-1] / 2)
    ].support
