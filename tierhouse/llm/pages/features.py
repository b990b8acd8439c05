"""Per-node features for the page structure model. Feature weights are learned during training."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from tierhouse.llm.pages.dom import TEXT_TAG, Node, Page

# Keywords and prefixes commonly found in the class, id and role attributes of each element category.
_NAME_HINTS = {
    "article": r"article|blog|body|content|entry|main|post|prose|story|text",
    "title": r"headline|heading|title",
    "header": r"banner|brand|head|hdr|logo|masthead|top",
    "menu": r"bread|crumb|links|menu|nav|pager|pagina|search|skip|tags?\b|toc\b|toolbar",
    "side": r"aside|complementary|more|popular|rail|recommend|related|side|teaser|trending|widget",
    "footer": r"bottom|colophon|contentinfo|copyright|foot|ftr|legal",
    "notice": r"alert|consent|cookie|dialog|disclaimer|gdpr|modal|notice|notif|overlay|paywall|popup|privacy",
    "advert": r"ads?\b|adsense|adslot|advert|promo|sponsor",
    "appeal": r"cta\b|form\b|login|newsletter|shar|signup|social|subscri",
    "comment": r"comment|discuss|disqus|feedback|reaction|repl[iy]|respon[ds]e?s?\b|thread",
    "byline": r"author|byline|date|meta",
}
_NAME_HINT_PATTERN = re.compile(
    "|".join(
        rf"\b(?P<{hint}>{pattern})" for hint, pattern in reversed(_NAME_HINTS.items())
    )
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_STATE_CLASS_PATTERN = re.compile(r"\S*\b(?:has|no|with)[-_]\S+")

# Phrases commonly found in short boilerplate blocks.
_BOILERPLATE_PATTERN = re.compile(
    "©|advertis|comment|cookie|copyright|newsletter|privacy|read more|related|reply|rights reserved|share|sign in"
    "|sponsor|subscribe"
)
_SHORT_BLOCK_THRESHOLD = 200
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "footer", "nav"}
_BOILERPLATE_HINTS = {"menu", "side", "footer", "notice", "advert", "appeal", "comment"}


@dataclass
class _SubtreeStats:
    """Aggregate counts for a node's subtree.

    `end` is the exclusive end index. `mass` counts the non-link characters in the node's own paragraphs.
    """

    end: int
    chars: int
    link_chars: int
    blocks: int
    controls: int
    mass: int = 0


def extract_node_features(page: Page) -> list[list[str]]:
    """Return each node's features, covering markup, text length and position relative to the page landmarks."""
    nodes = page.nodes
    subtrees = _compute_subtree_stats(page.nodes)
    hints = [_extract_name_hints(node.names) if node.names else set() for node in nodes]
    landmarks = _find_landmarks(page, subtrees, hints)
    signatures = [(node.parent, node.tag, *node.names.split()[:1]) for node in nodes]
    signature_counts = Counter(
        signature for signature, stats in zip(signatures, subtrees) if stats.blocks > 1
    )
    record_containers = {
        signature[0] for signature, count in signature_counts.items() if count > 1
    }
    total_non_link_chars = max(subtrees[0].chars - subtrees[0].link_chars, 1)
    node_features = []

    for idx, (node, stats) in enumerate(zip(nodes, subtrees)):
        kind = (
            "text"
            if node.tag == TEXT_TAG
            else ("empty", "line", "group")[min(stats.blocks, 2)]
        )
        size_bucket = min(stats.chars.bit_length(), 10)
        link_bucket = -(-4 * stats.link_chars // max(stats.chars, 1))
        relations = [
            _side(idx, landmark_idx, nodes, subtrees) for landmark_idx in landmarks
        ]
        features = [
            f"{kind} size {size_bucket}",
            f"{kind} links {link_bucket}",
            f"{kind} sides {relations}",
        ]
        features += [
            f"{kind} side {i} {relation}" for i, relation in enumerate(relations)
        ]
        has_landmark = "is" in relations or "around" in relations
        for tag_or_hint in (node.tag, *hints[idx]):
            features += [f"is {tag_or_hint}", f"{kind} is {tag_or_hint} {has_landmark}"]
        if node.tag == TEXT_TAG:
            features += [
                f"in {nodes[node.parent].tag}",
                f"ends a sentence {node.text[-1] in '.!?。'}",
            ]
            if stats.chars < _SHORT_BLOCK_THRESHOLD and _BOILERPLATE_PATTERN.search(
                node.text.lower()
            ):
                features.append(f"phrase {size_bucket > 5}")
        else:
            text_share_bucket = (
                5 * (stats.chars - stats.link_chars) // total_non_link_chars
            )
            starts_with_heading = (
                stats.end > idx + 1 and nodes[idx + 1].tag in _HEADING_TAGS
            )
            features += [
                f"{kind} share {text_share_bucket}",
                f"{kind} named {bool(node.names)} {node.tag == 'p'} {has_landmark}",
                f"{kind} controls {stats.controls > 0} {has_landmark}",
                f"{kind} record {signature_counts[signatures[idx]] > 1} {starts_with_heading}",
                f"{kind} lists records {idx in record_containers} {has_landmark}",
            ]
        node_features.append(features)
    return node_features


def _extract_name_hints(names: str) -> set[str]:
    """Return the categories matching `names`, ignoring classes like "has-sidebar" that describe other elements."""
    normalized = " ".join(
        _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    ).lower()
    return {match.lastgroup for match in _NAME_HINT_PATTERN.finditer(normalized)}


def _compute_subtree_stats(nodes: list[Node]) -> list[_SubtreeStats]:
    subtrees = [
        _SubtreeStats(
            idx + 1,
            len(node.text),
            node.link_chars,
            node.tag == TEXT_TAG,
            node.controls,
        )
        for idx, node in enumerate(nodes)
    ]
    for node, stats in zip(nodes[:0:-1], subtrees[:0:-1]):
        parent_stats = subtrees[node.parent]
        parent_stats.end = max(parent_stats.end, stats.end)
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.blocks += stats.blocks
        parent_stats.controls += stats.controls
        if stats.blocks == 1 or node.tag == "p":
            parent_stats.mass += stats.chars - stats.link_chars
    return subtrees


def _find_landmarks(
    page: Page, subtrees: list[_SubtreeStats], hints: list[set[str]]
) -> list[int | None]:
    """Return indices of the likely headline, the lead paragraph's container and the container with the most prose."""
    nodes = page.nodes
    in_boilerplate = [False]
    containers = [0]
    for idx, node in enumerate(nodes[1:], 1):
        in_boilerplate.append(
            in_boilerplate[node.parent]
            or node.tag in _BOILERPLATE_TAGS
            or bool(hints[idx] & _BOILERPLATE_HINTS)
        )
        containers.append(
            idx
            if subtrees[idx].blocks > 1 and node.tag != "p"
            else containers[node.parent]
        )
    leaf_indices = [idx for idx, node in enumerate(nodes) if node.tag == TEXT_TAG]

    def score_headline(idx: int) -> tuple:
        text = nodes[idx].text
        tag = nodes[nodes[idx].parent].tag
        title_match_len = (
            len(text) if len(text) <= len(page.title) and text in page.title else 0
        )
        return (
            not in_boilerplate[idx],
            2 * title_match_len > len(page.title),
            not nodes[idx].link_chars,
            tag == "h1",
            -idx,
        )

    heading_indices = [
        idx for idx in leaf_indices if nodes[nodes[idx].parent].tag in ("h1", "h2")
    ]
    headline_idx = max(heading_indices, key=score_headline, default=None)
    prose_indices = (
        idx
        for idx in leaf_indices
        if not in_boilerplate[idx]
        and subtrees[idx].chars - subtrees[idx].link_chars >= 40
    )
    lead_idx = next(
        (containers[idx] for idx in prose_indices if idx > (headline_idx or 0)), None
    )
    densest_idx = max(
        set(containers),
        key=lambda idx: (subtrees[idx].mass / (10 if in_boilerplate[idx] else 1), -idx),
    )
    return [headline_idx, lead_idx, densest_idx]


def _side(
    idx: int, landmark_idx: int | None, nodes: list[Node], subtrees: list[_SubtreeStats]
) -> str:
    if landmark_idx is None or landmark_idx == idx:
        return "none" if landmark_idx is None else "is"
    if idx < landmark_idx:
        return "around" if landmark_idx < subtrees[idx].end else "before"
    return (
        "after"
        if idx >= subtrees[landmark_idx].end
        else "child" if nodes[idx].parent == landmark_idx else "within"
    )
