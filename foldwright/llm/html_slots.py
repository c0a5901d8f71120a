"""Match a page against its host's template to resolve class nesting and select slot content."""

from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from itertools import accumulate

from foldwright.llm.html_outline import (
    ARTICLE,
    CLOSE,
    FURNITURE,
    HEADER,
    HEADING,
    MAIN,
    PLAIN,
    SUSPECT,
    TEXT,
    TITLE,
)

NO_PARENT = -1

# Link density (fraction of characters inside links) above which a container is treated as a menu.
MENU_LINK_SHARE = 0.6

# Score multiplier for template text and for text inside a suspected boilerplate container.
SUSPECTED_BOILERPLATE_WEIGHT = 0.1


def nest_classes(
    tokens: Sequence[int], class_by_token: dict[int, int], class_sizes: Sequence[int]
) -> Iterator[tuple[int, tuple[int, ...], int]]:
    """Return the ID, token order and parent class of each class that is valid on a page.

    A class is valid if all its occurrences have the same token order and parent, and none
    partially overlaps a valid class with a lower ID.
    """
    class_tokens = [
        (class_by_token[token], token) for token in tokens if token in class_by_token
    ]
    tokens_by_class: dict[int, list[int]] = {}
    for class_id, token in class_tokens:
        tokens_by_class.setdefault(class_id, []).append(token)
    token_orders = {
        class_id: order
        for class_id, sequence in tokens_by_class.items()
        if (order := sequence[: class_sizes[class_id]])
        * (len(sequence) // class_sizes[class_id])
        == sequence
    }
    while True:
        parents, invalid_class = _parents(class_tokens, token_orders)
        if invalid_class is None:
            return (
                (class_id, tuple(order), parents[class_id])
                for class_id, order in token_orders.items()
            )
        del token_orders[invalid_class]


def _parents(
    class_tokens: list[tuple[int, int]], token_orders: dict[int, list[int]]
) -> tuple[dict[int, int], int | None]:
    """Return the class parents resolved so far and the first improperly nested class, if any."""
    parents, stack = {}, [NO_PARENT]
    for class_id, token in class_tokens:
        if (order := token_orders.get(class_id)) is None:
            continue
        if token == order[0]:
            if parents.setdefault(class_id, stack[-1]) != stack[-1]:
                return parents, class_id
            stack.append(class_id)
        elif stack[-1] != class_id:
            return parents, max(class_id, stack[-1])
        if token == order[-1]:
            stack.pop()
    return parents, None


class Page:
    """A page's elements in document order, each with the range of text blocks it contains.

    An element's content is a slot, identified by the element's token. ``fixed`` contains the
    template's text tokens; all other text is treated as variable.
    """

    def __init__(
        self,
        tokens: Sequence[int],
        kinds: Sequence[int],
        weights: Sequence[int],
        link_lengths: Sequence[int],
        fixed: Container[int] = (),
    ):
        self._weights = weights
        self._parents = []
        self._slots = []
        self._kinds = []
        self._blocks = []
        self._holders = []
        self._varies = []
        current = NO_PARENT
        for token, kind in zip(tokens, kinds):
            if kind == TEXT:
                self._holders.append(current)
                self._varies.append(token not in fixed)
            elif kind == CLOSE:
                self._blocks[current] = range(
                    self._blocks[current].start, len(self._holders)
                )
                current = self._parents[current]
            else:
                self._parents.append(current)
                self._slots.append(token)
                self._kinds.append(kind)
                self._blocks.append(range(len(self._holders), len(self._holders)))
                current = len(self._kinds) - 1
        self._roles = [self._kinds[element] for element in self._holders]
        block_metrics = {
            "plain": weights,
            "linked": link_lengths,
            "titles": [role == TITLE for role in self._roles],
            "headings": map(self._is_own_heading, range(len(weights))),
        }
        self._totals = {
            name: [0, *accumulate(values)] for name, values in block_metrics.items()
        }
        self._marks = [0, *map(self._mark, range(1, len(self._kinds)))]

    def slot_shares(self) -> dict[int, float]:
        """Return each slot's score for nearby variable text, normalized by the page's top score."""
        scores, shares = self._scores(), {}
        max_score = max(scores) or 1
        for slot, score in zip(self._slots, scores):
            shares[slot] = max(shares.get(slot, 0.0), score / max_score)
        return shares

    def article(self, content_slots: Mapping[int, float] | None = None) -> list[bool]:
        """Return a boolean mask of the text blocks that belong to the article.

        Starts from the highest-scoring of the host's ``content_slots`` on the page, falling back
        to the page's own top slot. Ties go to the first slot. The selection is then expanded to
        include the title and adjacent slots, and nested boilerplate is removed.
        """
        scores = [(content_slots or {}).get(slot, 0) for slot in self._slots]
        scores = scores if any(scores) else self._scores()
        container = scores.index(max(scores))
        slot_counts = Counter(self._slots)
        while slot_counts[self._slots[container]] > 1:
            container = self._parents[container]
        ancestors = [container]
        while ancestors[-1]:
            ancestors.append(self._parents[ancestors[-1]])
        articles = [element for element in ancestors if self._kinds[element] == ARTICLE]

        is_content = self._clear_blocks(set(ancestors))
        blocks = (
            self._blocks[articles[0]]
            if articles
            else self._widened(container, is_content)
        )
        selected_blocks = set(
            self._trimmed(
                [block for block in blocks if is_content[block]], bool(articles)
            )
        )
        return [block in selected_blocks for block in range(len(self._holders))]

    def _total(self, metric: str, blocks: range) -> int:
        return self._totals[metric][blocks.stop] - self._totals[metric][blocks.start]

    def _is_own_heading(self, block: int) -> bool:
        return self._roles[block] in (HEADING, TITLE) and self._varies[block]

    def _is_menu(self, blocks: range) -> bool:
        link_chars = self._total("linked", blocks)
        return link_chars > MENU_LINK_SHARE * (
            link_chars + self._total("plain", blocks)
        )

    def _mark(self, element: int) -> int:
        """Return the element's boilerplate confidence level, or 0 if it is not boilerplate.

        Wrappers around the title and most of the page's text are exempt unless marked FURNITURE.
        """
        kind = self._kinds[element]
        blocks = self._blocks[element]
        if (
            kind == PLAIN
            and self._is_menu(blocks)
            and not self._total("titles", blocks)
        ):
            return SUSPECT
        has_most_text = 2 * self._total("plain", blocks) > self._totals["plain"][-1]
        is_wrapper = (
            kind != FURNITURE and has_most_text and self._total("titles", blocks)
        )
        return kind if kind >= HEADER and not is_wrapper else 0

    def _scores(self) -> list[float]:
        """Score each element by the text it contains, weighted by nesting distance.

        The score of the container following the title is doubled. If the page has explicit article
        or main elements, everything outside them scores zero.
        """
        multipliers, in_article = [1.0], [False]
        for element, parent in enumerate(self._parents[1:], 1):
            boilerplate_level = self._marks[element]
            multiplier = multipliers[parent]
            if boilerplate_level:
                is_suspect_with_heading = boilerplate_level == SUSPECT and self._total(
                    "headings", self._blocks[element]
                )
                multiplier *= (
                    SUSPECTED_BOILERPLATE_WEIGHT if is_suspect_with_heading else 0
                )
            multipliers.append(multiplier)
            is_article_root = multiplier == 1 and self._kinds[element] in (
                ARTICLE,
                MAIN,
            )
            in_article.append(in_article[parent] or is_article_root)

        scores = [0.0] * len(self._kinds)
        lead_container = None
        for block, container in enumerate(self._holders):
            block_score = (
                self._weights[block]
                * multipliers[container]
                * (1 if self._varies[block] else SUSPECTED_BOILERPLATE_WEIGHT)
            )
            if (
                block_score
                and lead_container is None
                and block
                and self._roles[block - 1] == TITLE
            ):
                lead_container = max(self._parents[container], 0)
            for depth_weight in (0.9, 1.0, 0.5, 0.25):
                scores[container] += depth_weight * block_score
                if (container := self._parents[container]) == NO_PARENT:
                    break
        if lead_container is not None:
            scores[lead_container] *= 2
        if any(in_article):
            return [
                (score + 1) * is_inside for score, is_inside in zip(scores, in_article)
            ]
        return scores

    def _clear_blocks(self, ancestors: Container[int]) -> list[bool]:
        """Return a boolean mask of the blocks outside boilerplate elements.

        Elements in ``ancestors`` enclose the article and never count as boilerplate. Headings in a
        header inside an explicit article or main element are also kept.
        """
        boilerplate_levels, in_article = [0], [False]
        for element, parent in enumerate(self._parents[1:], 1):
            kind = self._kinds[element]
            level = (
                0
                if element in ancestors
                else max(boilerplate_levels[parent], self._marks[element])
            )
            in_article.append(in_article[parent] or kind in (ARTICLE, MAIN))
            is_title = level == HEADER and kind in (HEADING, TITLE) and in_article[-1]
            boilerplate_levels.append(0 if is_title else level)
        return [not boilerplate_levels[container] for container in self._holders]

    def _widened(self, container: int, is_content: Sequence[bool]) -> list[int]:
        """Return a container's blocks plus the preceding title and lead and any continuing text."""
        container_blocks = self._blocks[container]
        parent = max(self._parents[container], 0)
        parent_blocks = self._blocks[parent] if parent else container_blocks
        headings = [
            i
            for i in range(container_blocks.start)
            if is_content[i] and self._is_own_heading(i)
        ]
        titles = [block for block in headings if self._roles[block] == TITLE][-1:]
        start = container_blocks.start
        if self._total("titles", container_blocks):
            titles = []
        elif titles or not (
            container_blocks and self._is_own_heading(container_blocks.start)
        ):
            min_start = titles[0] if titles else parent_blocks.start
            while (
                start > min_start
                and is_content[start - 1]
                and (titles or self._varies[start - 1])
            ):
                start -= 1

        end = container_blocks.stop
        if parent and min([start, *titles]) <= parent_blocks.start:
            later_elements = range(container + 1, len(self._parents))
            for sibling in (
                element
                for element in later_elements
                if self._parents[element] == parent
            ):
                blocks = [block for block in self._blocks[sibling] if is_content[block]]
                descendants = {self._holders[block] for block in blocks} - {sibling}
                is_flat = all(
                    self._parents[descendant] == sibling for descendant in descendants
                )
                if not is_flat or blocks and not self._varies[blocks[0]]:
                    break
                end = self._blocks[sibling].stop
        return sorted({*titles, *range(start, end)})

    def _trimmed(self, blocks: list[int], is_explicit_article: bool) -> list[int]:
        """Trim leading and trailing template text and link-heavy blocks from the article.

        A leading or trailing section longer than the article's variable text is kept, since that
        indicates the host's pages are near-duplicates.
        """
        if not is_explicit_article:
            prose_indices = [
                i for i, block in enumerate(blocks) if self._is_prose(block)
            ]
            blocks = (
                blocks[prose_indices[0] : prose_indices[-1] + 1]
                if prose_indices
                else []
            )
        variable_indices = [i for i, block in enumerate(blocks) if self._varies[block]]
        if not variable_indices:
            return blocks
        start, end = variable_indices[0], variable_indices[-1] + 1
        while start and self._roles[blocks[start - 1]] in (HEADING, TITLE):
            start -= 1
        variable_chars = sum(self._weights[blocks[i]] for i in variable_indices)
        leading, trailing = (
            (
                section
                if sum(self._weights[block] for block in section) > variable_chars
                else []
            )
            for section in (blocks[:start], blocks[end:])
        )
        return [*leading, *blocks[start:end], *trailing]

    def _is_prose(self, block: int) -> bool:
        return self._roles[block] in (HEADING, TITLE) or not self._is_menu(
            range(block, block + 1)
        )
