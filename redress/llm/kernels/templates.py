"""Tokenize pages, build a template from a host's valid equivalence classes, and extract main text."""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from redress.llm.kernels.markup import (
    CONTAINER_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    child_role,
)

ROOT = 0
# Text is weighted up where the markup declares it main content, and down in repeated records
# such as comments and teasers.
DECLARED_WEIGHT = 4
RECORD_WEIGHT = 0.1
# Blocks sharing a role are treated as a menu if less than this fraction of their text is unlinked.
MIN_UNLINKED_SHARE = 0.25


class Token(NamedTuple):
    """An element or text in a given role, with the prose score of the text it directly contains."""

    token: int
    parent: int
    tag: str | None
    position: int
    count: int
    prose: int
    vector: int = 0
    repeats: bool = False


class Template(NamedTuple):
    """Roles of the ``fixed`` boilerplate, the content ``slots`` (best first) and repeated ``records``."""

    fixed: Collection[int]
    slots: Sequence[int]
    records: Collection[int]


def extract_tokens(elements: list[Element], blocks: list[Block]) -> list[Token]:
    """Return a page's distinct tokens, elements before texts, in order of first occurrence."""
    entries: dict[int, list] = {}
    for element in elements:
        parent = element.parent.role if element.parent else ROOT
        entries.setdefault(
            element.role, [element.role, parent, element.tag, len(entries), 0, 0]
        )[4] += 1
    for block in blocks:
        role = block.element.role
        score = _prose_score(block)
        token = child_role(role, f" {block.text}")
        entry = entries.setdefault(token, [token, role, None, len(entries), 0, 0])
        entry[4] += 1
        entry[5] += score
        entries[role][5] += score
    return [Token(*entry) for entry in entries.values()]


def _prose_score(block: Block) -> int:
    if block.element.is_chrome:
        return 0
    return block.unlinked * (DECLARED_WEIGHT if block.element.is_declared_main else 1)


def build_template(tokens: Collection[Token]) -> Template:
    """Build a template by traversing the tokens of valid equivalence classes depth-first from the root.

    A text is fixed if it shares an equivalence class with an ancestor, as it then co-occurs with the
    markup. All other prose is content, and scores for the slot of the nearest non-repeating container.
    """
    children_by_parent: dict[int, list[Token]] = {}
    for token in tokens:
        if token.token != ROOT:
            children_by_parent.setdefault(token.parent, []).append(token)
    fixed, scores, records = [], Counter(), []
    ancestor_classes = Counter()
    stack = [(token, ROOT, 1.0, False) for token in tokens if token.token == ROOT]
    while stack:
        element, slot, weight, is_exit = stack.pop()
        ancestor_classes[element.vector] += -1 if is_exit else 1
        if is_exit:
            continue
        children = children_by_parent.get(element.token, [])
        child_elements = [child for child in children if child.tag]
        fixed_texts = [
            child
            for child in children
            if not child.tag and ancestor_classes[child.vector]
        ]
        if element.tag in CONTAINER_TAGS and not element.repeats:
            slot = element.token
        elif (
            element.repeats
            and element.tag in ("div", "li", "article")
            and child_elements
        ):
            weight = RECORD_WEIGHT
            records += [element.token] * (element.tag != "li")
        fixed += [text.token for text in fixed_texts]
        scores[slot] += weight * (
            element.prose - sum(text.prose for text in fixed_texts)
        )
        stack += [
            (element, slot, weight, True),
            *((child, slot, weight, False) for child in child_elements),
        ]
    slots = sorted(
        (slot for slot in scores if scores[slot] > 0), key=lambda s: (-scores[s], s)
    )
    return Template(fixed, slots, records)


def extract_main_text(
    elements: list[Element], blocks: list[Block], host_template: Template | None
) -> str:
    """Extract the page's article text, excluding fixed text, chrome, menus and trailing records.

    If the host template is missing or does not fit, fall back to one built from this page alone.
    """
    blocks = [block for block in blocks if not block.element.is_chrome]
    if host_template:
        fixed = set(host_template.fixed)
        blocks = [
            b for b in blocks if child_role(b.element.role, f" {b.text}") not in fixed
        ]
    selected = (
        _extract_slot_blocks(elements, blocks, host_template) if host_template else []
    )
    has_best_slot = selected and any(
        element.role == host_template.slots[0] for element in elements
    )
    if not has_best_slot and sum(map(_prose_score, selected)) <= RECORD_WEIGHT * sum(
        map(_prose_score, blocks)
    ):
        page_tokens = [
            t._replace(repeats=t.count > 1)
            for t in extract_tokens(elements, blocks)
            if t.tag
        ]
        selected = _extract_slot_blocks(elements, blocks, build_template(page_tokens))
    return "\n\n".join(block.text for block in selected)


def _extract_slot_blocks(
    elements: list[Element], blocks: list[Block], template: Template
) -> list[Block]:
    subtree_scores = Counter()
    for block in blocks:
        subtree_scores[block.element] += _prose_score(block)
    for element in reversed(elements[1:]):
        subtree_scores[element.parent] += subtree_scores[element]
    slot_ranks = {slot: rank for rank, slot in enumerate(template.slots)}
    candidates = [
        element
        for element in elements
        if element.role in slot_ranks and subtree_scores[element]
    ]
    if not candidates:
        return []
    article = best = min(
        candidates,
        key=lambda element: (slot_ranks[element.role], -subtree_scores[element]),
    )
    while article and article.tag != "article":
        article = article.parent
    # Containers with the same name belong to the same text, as do those used as paragraphs.
    # Other anonymous containers share a role only by coincidence.
    is_paragraph = best.tag == "div" and all(
        element.parent is not best for element in elements
    )
    is_single_region = article or (best.is_anonymous and not is_paragraph)
    regions = (
        [article or best]
        if is_single_region
        else [e for e in candidates if e.role == best.role]
    )

    # Map each element in the regions to whether it is inside a record.
    in_record, records = dict.fromkeys(regions, False), set(template.records)
    for element in elements:
        if element.parent in in_record:
            in_record[element] = in_record[element.parent] or element.role in records
    block_indices = [i for i, block in enumerate(blocks) if block.element in in_record]
    if not article:
        parts = _find_other_article_parts(
            elements, blocks, block_indices, best, records
        )
        in_record = dict.fromkeys(parts, False) | in_record
        block_indices = [
            i for i, block in enumerate(blocks) if block.element in in_record
        ]
    selected = _remove_menus([blocks[i] for i in block_indices])
    body_indices = [
        i
        for i, b in enumerate(selected)
        if b.element.tag == "p" and not in_record[b.element]
    ]
    end = body_indices[-1] if len(body_indices) > 1 else len(selected)
    selected[end:] = [block for block in selected[end:] if not in_record[block.element]]
    has_headline = any(block.element.tag == "h1" for block in selected)
    return (
        selected
        if has_headline
        else _find_last_headline(blocks[: block_indices[0]]) + selected
    )


def _find_other_article_parts(
    elements: list[Element],
    blocks: list[Block],
    block_indices: list[int],
    best: Element,
    records: set[int],
) -> set[Element]:
    """Return non-record elements of article parts under the common ancestor of the headline and ``best``.

    ``block_indices`` locates the blocks of the best slot. A container with only bare text is treated
    as a sidebar, unless it lies between the headline and the slot or inside ``<main>``. Containers
    that repeat after the slot are treated as records, even if every page has the same number of them.
    """
    headlines = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and block.unlinked
    ]
    in_slot = set(block_indices).intersection(headlines)
    headline = (
        min(in_slot)
        if in_slot
        else max((i for i in headlines if i < block_indices[0]), default=None)
    )
    ancestors = set(_self_and_ancestors(best))
    start = best if headline is None else blocks[headline].element
    common_ancestor = next(
        element for element in _self_and_ancestors(start) if element in ancestors
    )
    if common_ancestor is best and best.parent and best.parent.tag == "main":
        common_ancestor = best.parent

    part_by_element = {common_ancestor: common_ancestor}
    for element in elements:
        if (
            element.parent in part_by_element
            and element.role not in records
            and element.tag != "article"
        ):
            is_part = element.tag in CONTAINER_TAGS and element.parent in ancestors
            part_by_element[element] = (
                element if is_part else part_by_element[element.parent]
            )
    in_main = any(
        element.tag == "main" for element in _self_and_ancestors(common_ancestor)
    )
    lead_indices = range(
        block_indices[0] if headline is None else headline, block_indices[0]
    )
    div_counts = Counter(
        element.role for element in part_by_element if element.tag == "div"
    )
    parts = {
        part_by_element[block.element]
        for i, block in enumerate(blocks)
        if block.element in part_by_element
        and block.unlinked > MIN_UNLINKED_SHARE * len(block.text)
        and (in_main or i in lead_indices or block.element.tag not in CONTAINER_TAGS)
        and (
            i <= block_indices[-1]
            or div_counts[part_by_element[block.element].role] < 2
        )
    }
    return {element for element, part in part_by_element.items() if part in parts}


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_last_headline(blocks: list[Block]) -> list[Block]:
    """Return the last ``<h1>`` with unlinked text and the sibling prose blocks that follow it."""
    headlines = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and block.unlinked
    ]
    if not headlines:
        return []
    parent = blocks[headlines[-1]].element.parent
    candidates = blocks[headlines[-1] :]
    return [
        b
        for b in candidates
        if b.element.parent is parent and b.element.tag in PROSE_TAGS
    ]


def _remove_menus(blocks: list[Block]) -> list[Block]:
    unlinked_margin = Counter()
    for block in blocks:
        unlinked_margin[
            block.element.role
        ] += block.unlinked - MIN_UNLINKED_SHARE * len(block.text)
    return [
        b
        for b in blocks
        if b.element.tag in PROSE_TAGS or unlinked_margin[b.element.role] >= 0
    ]
