"""Split an HTML page into the leaf text blocks of its DOM tree and extract features for each block."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from functools import lru_cache
from heapq import heappop, heappush
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Element categories, based on the HTML standard.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINERS = frozenset(
    "article aside body center dialog div footer form header main nav section".split()
)
_BLOCKS = _CONTAINERS | frozenset(
    "address blockquote br button caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li menu ol p pre summary table td th tr ul".split()
)
# Elements that a start tag implicitly closes, and the scope elements that bound the search for them.
_IMPLIED_ENDS = {
    tag: peers
    for peers in ({"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in peers
}
_SCOPES = frozenset("dl menu ol table ul".split())

# Tag names and class, id and role keywords that hint at an element's purpose. The model learns each hint's weight.
_HINT_WORDS = {
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc toolbar",
    "header": "banner hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promotion sponsor sponsored",
    "form": "button form login newsletter search signup subscribe",
    "byline": "byline meta share sharing social tags",
    "comment": "cmt comment comments discussion disqus feedback replies reply responses",
    "content": "article content entry main post story",
}
_HINTS = {word: kind for kind, words in _HINT_WORDS.items() for word in words.split()}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" or "tag-social" don't describe the purpose of the element itself.
_MODIFIER_NAME = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")

# Text such as <ann@example.org> parses as an unclosed tag, so inherited features could grow without bound. At this
# limit, unknown tag names are no longer added as features. Their elements still affect hints and visibility.
_MAX_NAME_FEATURES = 512
_KNOWN_TAGS = _BLOCKS | {"a"}

# A boilerplate element, such as a header, with less text than this stays boilerplate even if the page has nothing else.
_MIN_WRAPPED_CHARS = 200


class Block(NamedTuple):
    """The text between block-level tags, with whitespace collapsed."""

    text: str
    features: frozenset[str]


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``container`` is the id (``number``) of the innermost container, ``nesting`` is its depth, and ``look`` is its
    (depth, class) signature if it has a class. ``article`` is the id of the outermost article element, and
    ``furniture`` is the id of the innermost boilerplate element.
    """

    tag: str = ""
    number: int = 0
    marks: frozenset[str] = frozenset()
    hint: str = "none"
    block_tag: str = "body"
    container: int = 0
    nesting: int = 1
    look: tuple[int, str] | None = None
    article: int = 0
    furniture: int = 0
    is_unseen: bool = False


class _Leaf(NamedTuple):
    text: str
    linked_chars: int
    element: _Element


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded. Tolerates malformed HTML."""
    html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    parser, wrappers = _LeafParser(), set()
    leaves = parser.read(html)
    while false_positives := _find_false_boilerplate(leaves, parser.furniture):
        wrappers |= false_positives
        parser = _LeafParser(unhinted=wrappers)
        leaves = parser.read(html)

    # Ignoring anything hinted as boilerplate, find the main article and two reference containers: the one with the
    # most text (core), and the one with the most text among those with an h1 (title).
    content_leaves = [leaf for leaf in leaves if "furniture" not in leaf.element.marks]
    article_leaves = [leaf for leaf in content_leaves if leaf.element.article]
    article_id = _find_element_with_most_text(
        [leaf for leaf in article_leaves if leaf.element.block_tag == "h1"]
        or article_leaves,
        "article",
    )
    candidates = [
        leaf for leaf in article_leaves if leaf.element.article == article_id
    ] or content_leaves
    h1_containers = {
        leaf.element.container for leaf in candidates if leaf.element.block_tag == "h1"
    }
    core_id = _find_element_with_most_text(candidates, "container")
    core_signature = next(
        (leaf.element.look for leaf in candidates if leaf.element.container == core_id),
        None,
    )
    title_id = _find_element_with_most_text(
        [leaf for leaf in candidates if leaf.element.container in h1_containers],
        "container",
    )
    core_positions, title_positions = (
        _relative_positions(leaves, container_id, parser.outer_containers)
        for container_id in (core_id, title_id)
    )
    has_content_hint = any(
        "under:content" in leaf.element.marks for leaf in content_leaves
    )

    blocks = []
    for i, (text, linked_chars, element) in enumerate(leaves):
        zone = _classify_zone(element, article_id, has_content_hint)
        is_headline = element.block_tag == "h1"
        is_like_core = (
            element.container != core_id
            and element.look is not None
            and element.look == core_signature
        )
        features = (
            "any",
            f"tag:{element.block_tag}",
            f"hint:{element.hint}",
            f"zone:{zone}",
            f"core:{core_positions[i]}/{zone}",
            f"title:{title_positions[i]}/{zone}",
            f"place:{core_positions[i]}/{title_positions[i]}",
            f"like_core:{is_like_core}/{title_positions[i]}",
            f"headline:{is_headline}/{element.hint}/{'under:content' in element.marks}",
            f"outer_headline:{is_headline and not h1_containers and core_positions[i] == 'before'}/{zone}",
            f"words:{min(text.count(' ').bit_length(), 7)}",
            f"links:{min(-(-3 * linked_chars // len(text)), 3)}",
            f"ends_sentence:{text[-1] in '.!?。'}",
            f"copyright:{'©' in text}/{element.block_tag == 'p'}",
            f"beyond_title:{title_positions[i] == 'after'}/{'©' in text}",
            f"last:{i == len(leaves) - 1}/{title_positions[i]}",
        )
        blocks.append(Block(text, element.marks.union(features)))
    return blocks


def _find_false_boilerplate(
    leaves: list[_Leaf], boilerplate: Mapping[int, tuple[int, str]]
) -> set[int]:
    """The elements that are hinted to be furniture but wrap the article, as a form or an unclosed menu can.

    They are peeled off from the outside in, the fullest first. That takes one walk of the tree however many there are.
    """
    with_headline = {
        element.furniture for _, _, element in leaves if element.block_tag == "h1"
    }
    with_article = {element.furniture for _, _, element in leaves if element.article}
    content_parents = with_headline | with_article
    if not content_parents or 0 in content_parents:
        return set()

    direct_chars = _count_unlinked_chars(leaves, "furniture")
    subtree_chars = direct_chars.copy()
    child_wrappers = defaultdict(list)
    for element_id, (parent_id, hint) in reversed(boilerplate.items()):
        subtree_chars[parent_id] += subtree_chars[element_id]
        if element_id in with_headline or (
            element_id in with_article and hint != "comment"
        ):
            (with_headline if element_id in with_headline else with_article).add(
                parent_id
            )
            child_wrappers[parent_id].append(element_id)

    wrappers = set()
    candidates = []
    wrapper = 0
    content_chars = direct_chars[0]
    while wrapper not in content_parents:
        for element_id in child_wrappers[wrapper]:
            heappush(candidates, (-subtree_chars[element_id], element_id))
        if not candidates:
            break
        _, wrapper = heappop(candidates)
        if subtree_chars[wrapper] < _MIN_WRAPPED_CHARS or content_chars >= max(
            _MIN_WRAPPED_CHARS, subtree_chars[wrapper] / 2
        ):
            break
        wrappers.add(wrapper)
        content_chars += direct_chars[wrapper]
    return wrappers


def _count_unlinked_chars(leaves: list[_Leaf], group_by: str) -> Counter[int]:
    """Count non-link characters, grouped by the leaves' ``article``, ``container`` or ``furniture`` id."""
    char_counts: Counter[int] = Counter()
    for leaf in leaves:
        char_counts[getattr(leaf.element, group_by)] += (
            len(leaf.text) - leaf.linked_chars
        )
    return char_counts


def _find_element_with_most_text(leaves: list[_Leaf], group_by: str) -> int | None:
    char_counts = _count_unlinked_chars(leaves, group_by)
    return max(char_counts, key=char_counts.get, default=None)


def _classify_zone(
    element: _Element, article_id: int | None, has_content_hint: bool
) -> str:
    if "furniture" in element.marks:
        return "furniture"
    if article_id:
        return "article" if element.article == article_id else "beside_article"
    if has_content_hint:
        return "content" if "under:content" in element.marks else "beside_content"
    return "unmarked"


def _relative_positions(
    leaves: list[_Leaf], container_id: int | None, outer_containers: Mapping[int, int]
) -> list[str]:
    """Return the position of each leaf relative to a container."""
    direct_indices = [
        i for i, leaf in enumerate(leaves) if leaf.element.container == container_id
    ]
    subtree_ids = {container_id}
    for child_id, parent_id in outer_containers.items():
        if parent_id in subtree_ids:
            subtree_ids.add(child_id)

    def classify_position(index: int, element: _Element) -> str:
        if container_id == element.container:
            return "in"
        if element.container in subtree_ids:
            return (
                "nested"
                if container_id == outer_containers[element.container]
                else "deep"
            )
        return (
            "before"
            if index < direct_indices[0]
            else "after" if index > direct_indices[-1] else "amid"
        )

    return [
        classify_position(i, leaf.element) if direct_indices else "none"
        for i, leaf in enumerate(leaves)
    ]


class _LeafParser(HTMLParser):
    """An HTML parser that tracks open elements and starts a new leaf at every block-level tag.

    ``outer_containers`` maps each container to its parent container. ``furniture`` maps each boilerplate element to its
    nearest boilerplate ancestor and its own hint. Both are in document order.
    """

    def __init__(self, unhinted: Collection[int] = ()) -> None:
        super().__init__()
        self.outer_containers: dict[int, int] = {}
        self.furniture: dict[int, tuple[int, str]] = {}
        self._unhinted = unhinted
        self._leaves: list[_Leaf] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._numbers = count(1)
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._owner: _Element | None = None

    def read(self, html: str) -> list[_Leaf]:
        self.feed(html)
        self.close()
        self._end_leaf()
        return self._leaves

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_leaf()
            if tag not in ("br", "button") and self._open[-1].block_tag == "p":
                self._close({"p"})
            if tag in _IMPLIED_ENDS:
                self._close(_IMPLIED_ENDS[tag], _SCOPES)
        if tag not in _VOID:
            self._depths[tag].append(len(self._open))
            self._open.append(self._child(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_leaf()
        self._close({tag})

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        self._pieces.append(data)
        if "in:a" in element.marks:
            self._linked_chars += len(data.strip())
        # Use the element with the fewest features, so that one inline link or label doesn't define a whole paragraph.
        if not data.isspace() and (
            self._owner is None or len(element.marks) < len(self._owner.marks)
        ):
            self._owner = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        element_id = next(self._numbers)
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        features, hint = (
            (parent.marks, None)
            if element_id in self._unhinted
            else _extract_ancestor_features(parent.marks, tag, names)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        boilerplate_id = parent.furniture * ("furniture" in features)
        if hint not in (None, "content"):
            self.furniture[element_id] = (boilerplate_id, hint)
            boilerplate_id = element_id
        container_id = parent.container
        depth = parent.nesting
        signature = parent.look
        # A table cell acts as a container only for block-level children, as in table-based page layouts.
        if parent.tag == "td" and tag in _BLOCKS:
            self.outer_containers[parent.number] = container_id
            container_id = parent.number
            depth = depth + 1
            signature = None
        if tag in _CONTAINERS:
            self.outer_containers[element_id] = container_id
            container_id, depth = element_id, depth + 1
            signature = (
                (depth, attributes["class"]) if attributes.get("class") else None
            )
        return _Element(
            tag,
            element_id,
            features,
            hint or parent.hint,
            tag if tag in _BLOCKS else parent.block_tag,
            container_id,
            depth,
            signature,
            article=parent.article or element_id * (tag == "article"),
            furniture=boilerplate_id,
            is_unseen=parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or (is_hidden and tag not in ("html", "body")),
        )

    def _close(self, tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        depth = self._innermost(tags)
        if depth > self._innermost(scopes):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _end_leaf(self) -> None:
        if self._owner is not None and (
            text := " ".join("".join(self._pieces).split())
        ):
            self._leaves.append(_Leaf(text, self._linked_chars, self._owner))
        self._pieces, self._linked_chars, self._owner = [], 0, None


@lru_cache(maxsize=4096)
def _extract_ancestor_features(
    inherited: frozenset[str], tag: str, names: str
) -> tuple[frozenset[str], str | None]:
    """Return the ancestor features that apply inside an element, and the element's own hint, if any."""
    if tag in ("html", "head", "body"):
        return inherited, None
    if tag == "main":
        # Ancestors of the main element are page wrappers, not boilerplate.
        return frozenset({"in:main", "under:content"}), "content"
    words = [tag, *map(str.lower, _NAME_WORD.findall(_MODIFIER_NAME.sub("", names)))]
    hints = sorted(
        {_HINTS[word] for word in words if word in _HINTS},
        key=lambda kind: (kind == "content", kind),
    )
    tag_features = (
        [f"in:{tag}"]
        if tag in _KNOWN_TAGS or len(inherited) < _MAX_NAME_FEATURES
        else []
    )
    own_features = {*tag_features, *(f"under:{kind}" for kind in hints[:1])}
    features = inherited if own_features <= inherited else inherited | own_features
    if not hints:
        return features, None
    return (features if hints[0] == "content" else features | {"furniture"}), hints[0]
