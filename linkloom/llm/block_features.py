"""Extract ancestor, text and position features for the blocks of a page."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

from linkloom.llm.html_blocks import HEADINGS, Block, Element, Page
from linkloom.llm.page_tree import PageTree, find_block_ancestor

# Tags that identify boilerplate (non-article) regions of a page.
_REGION_BY_TAG = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "dialog": "notice",
}

# Keywords in class, id and role attributes that identify each region.
REGION_NAMES = {
    "comments": "comment comments commentlist reply replies discussion responses feedback thread",
    "advert": "ad ads advert adverts advertisement advertising adslot sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert popup modal disclaimer paywall",
    "form": "form newsletter subscribe signup login search",
    "links": "share sharing social related recommended popular trending tags pagination",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs toolbar",
    "sidebar": "sidebar side aside widget rail complementary",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead banner topbar logo",
    "byline": "byline meta dateline",
}
ARTICLE_NAMES = "article content main post entry story text body prose"

_REGION_BY_NAME = {
    name: region for region, names in REGION_NAMES.items() for name in names.split()
}
_ARTICLE_NAMES = frozenset(ARTICLE_NAMES.split())
_STRUCTURAL_TAGS = frozenset(
    "article main section ul ol dl table blockquote figure".split()
)
_EMBEDDED_CONTENT_TAGS = HEADINGS | frozenset(
    "li dd dt th pre blockquote figcaption".split()
)
_ARTICLE_TEXT_TAGS = _EMBEDDED_CONTENT_TAGS | {"p", "td"}

# Class prefixes to ignore: `has-sidebar` or `tag-social` does not identify the element's role.
_QUALIFIERS = frozenset("has with no tag category".split())

_NAME = re.compile("[a-z]+")
_BOILERPLATE_PHRASE = re.compile(
    "©|copyright|rights reserved|cookies|privacy|subscribe|newsletter|sign in|log in|advertisement"
    "|sponsored|comments|reply|posted by|says:|wrote:|read more|share this"
)

# Headings that end the article. The rest of their container is treated as boilerplate.
CLOSING_HEADINGS = (
    "comments, reader comments, replies, responses, leave a comment, leave a reply, kommentare,"
    " commentaires, comentarios, related articles, related posts, related stories, read next"
).split(", ")

# Weight applied to text in the headline's container when locating the article body.
_STORY_WEIGHT = 4

# Number of block-to-block transition types that `steps` distinguishes.
NUM_TRANSITION_TYPES = 12


class PageOutline:
    """The DOM context of each block on a page, and the location of the article's containers.

    The *story* (article container) is the smallest element containing the headline and the first
    prose block after it. The *bulk* (article body) is the element whose children with the same tag
    path contain the most text, with text inside the story weighted higher.
    """

    def __init__(self, page: Page):
        self._blocks = page.blocks
        self._tree = PageTree(page)
        self._headline = _headline(page)
        self._ancestry = [frozenset[str]()]
        self._parts: list[Element | None] = [None]
        for element in page.elements[1:]:
            features, is_boilerplate = self._marks(element)
            inherited = self._ancestry[element.parent.number]
            self._ancestry.append(inherited.union(features) if features else inherited)
            self._parts.append(
                element if is_boilerplate else self._parts[element.parent.number]
            )
        self._close_after_headings()

        candidates = [
            block for block in self._blocks if not self._parts[block.element.number]
        ]
        self._opening, self._story = self._find_story(candidates)
        self._paragraphs = self._find_bulk(candidates)
        self._bulk = self._tree.home(self._paragraphs[0]) if self._paragraphs else None
        self._usual_paths = Counter(
            map(self._tree.named_path, self._paragraphs)
        ).most_common(1)

        # For each element, the child of the story or bulk that contains it.
        self._branches: list[Element | None] = [None]
        for element in page.elements[1:]:
            ancestor = find_block_ancestor(element)
            is_branch = ancestor is self._story or self._is_bulk(ancestor)
            self._branches.append(
                element if is_branch else self._branches[ancestor.number]
            )

    def features(self) -> list[list[str]]:
        """Return the names of the active features for each block."""
        block_types = list(map(_classify_block, self._blocks))
        groups = [self._group(block.element) for block in self._blocks]
        type_counts: dict[Element, Counter[str]] = defaultdict(Counter)
        for group, block_type in zip(groups, block_types):
            type_counts[group][block_type] += 1
        return [
            [
                *self._of_markup(block, block_type, type_counts[group]),
                *_extract_text_features(block),
            ]
            for block, block_type, group in zip(self._blocks, block_types, groups)
        ]

    def steps(self) -> list[int]:
        """Return each block's transition type, based on its DOM proximity to the previous block.

        The first block has no predecessor and gets 0.
        """
        tree = self._tree

        def classify_transition(prev: Element, curr: Element) -> int:
            prev_container = tree.home(prev)
            container = tree.home(curr)
            if prev_container is container:
                distance = int(tree.named_path(prev) != tree.named_path(curr))
            else:
                distance = (
                    2
                    if {prev_container, tree.home(prev_container)}
                    & {container, tree.home(container)}
                    else 3
                )
            if self._parts[prev.number] is not self._parts[curr.number]:
                return distance + 4
            crosses_story = tree.holds(self._story, prev) != tree.holds(
                self._story, curr
            )
            return distance + 8 * crosses_story

        elements = [block.element for block in self._blocks]
        return [0] * bool(elements) + [
            classify_transition(*pair) for pair in pairwise(elements)
        ]

    def marked_labels(self) -> list[bool] | None:
        """Label main-text blocks from the headline's `<article>`. Return None if inconclusive."""
        article = self._headline and self._headline.element
        while article and article.tag != "article":
            article = article.parent
        elements = [block.element for block in self._blocks]
        labels = [
            self._tree.holds(article, e) and not self._parts[e.number] for e in elements
        ]
        is_unambiguous = (
            block.element.tag in _ARTICLE_TEXT_TAGS
            and block.link_share < 0.8
            and find_block_ancestor(block.element).tag != "div"
            for block, is_main in zip(self._blocks, labels)
            if is_main
        )
        return labels if sum(labels) > 1 and all(is_unambiguous) else None

    def _marks(self, element: Element) -> tuple[list[str], bool]:
        """Return an element's inheritable features and whether it is a boilerplate region."""
        classes = filter(None, map(_NAME.findall, element.names.split()))
        classes = [words for words in classes if words[0] not in _QUALIFIERS]
        names = [word for words in classes for word in words]
        regions = {_REGION_BY_TAG.get(element.tag)}
        # An unambiguous article class such as `article-body` overrides the other classes.
        if not any(
            len(words) > 1 and _ARTICLE_NAMES.issuperset(words) for words in classes
        ):
            regions.update(map(_REGION_BY_NAME.get, names))
        regions.discard(None)
        # Exempt elements containing the headline, such as a page-wide form or the article's header.
        if regions and not (
            self._headline and self._tree.holds(element, self._headline.element)
        ):
            return [f"in {region}" for region in regions], True
        features = [f"in <{element.tag}>"] if element.tag in _STRUCTURAL_TAGS else []
        return (
            features + ["in named article"] * (not _ARTICLE_NAMES.isdisjoint(names)),
            False,
        )

    def _close_after_headings(self) -> None:
        """Mark each closing heading and what follows as boilerplate, as it may have no wrapper."""
        heading = None
        for block in self._blocks:
            element = block.element
            if block is self._headline:
                heading = None
            elif not (
                heading and self._tree.holds(find_block_ancestor(heading), element)
            ):
                heading = element if _is_closing_heading(block) else None
            if heading and not self._parts[element.number]:
                self._parts[element.number] = heading

    def _find_story(
        self, candidates: list[Block]
    ) -> tuple[Element | None, Element | None]:
        """Return the first prose element after the headline, and the story element."""
        if not self._headline:
            return None, None
        story = self._headline.element
        following = (
            block for block in candidates if block.element.number > story.number
        )
        first_prose = next(
            (block.element for block in following if _is_prose(block)), None
        )
        while first_prose and not self._tree.holds(story, first_prose):
            story = find_block_ancestor(story)
        return first_prose, story if first_prose else self._tree.home(story)

    def _find_bulk(self, candidates: list[Block]) -> list[Element]:
        """Return the body paragraphs: the top-scoring group with the same container and path."""
        groups: dict[tuple[Element, int], list[Block]] = defaultdict(list)
        for block in candidates:
            if (
                block.element.tag not in _EMBEDDED_CONTENT_TAGS
                and block is not self._headline
            ):
                groups[
                    self._tree.home(block.element), self._tree.path(block.element)
                ].append(block)

        def score_group(blocks: list[Block]) -> float:
            weight = (
                _STORY_WEIGHT if self._tree.holds(self._story, blocks[0].element) else 1
            )
            return weight * sum(
                len(block.text) * (1 - block.link_share) for block in blocks
            )

        return [
            block.element for block in max(groups.values(), key=score_group, default=[])
        ]

    def _is_bulk(self, element: Element) -> bool:
        """Check whether the element is the bulk, or a story section with the same named path."""
        tree, bulk = self._tree, self._bulk
        if element is bulk or bulk is None:
            return element is bulk
        has_same_path = tree.named_path(element) == tree.named_path(bulk)
        return has_same_path and tree.holds(self._story, element)

    def _group(self, element: Element) -> Element:
        return self._branches[element.number] or self._tree.home(element)

    def _place(self, element: Element, reference: Element | None) -> str:
        if reference is None:
            return "none"
        if self._tree.holds(reference, element):
            if reference in (element, find_block_ancestor(element)):
                return "child"
            return "wrapped" if reference is self._tree.home(element) else "within"
        side = "before" if element.number < reference.number else "after"
        return (
            f"just {side}"
            if self._tree.holds(self._tree.home(reference), element)
            else side
        )

    def _likeness(self, element: Element) -> str:
        """Classify how closely the element's DOM path matches that of the body paragraphs."""
        if not self._paragraphs or element.tag != self._paragraphs[0].tag:
            return "unlike"
        if self._tree.path(element) != self._tree.path(self._paragraphs[0]):
            return "same tag"
        ((most_common_path, count),) = self._usual_paths
        if self._tree.named_path(element) == most_common_path:
            return "same names" if count > 1 else "first names"
        return "odd names" if count > 1 else "same path"

    def _stretch(self, element: Element) -> str:
        if self._headline and element.number < self._headline.element.number:
            return "above the headline"
        if not self._paragraphs or element.number < self._paragraphs[0].number:
            return "ahead of the bulk"
        return (
            "past the bulk"
            if element.number > self._paragraphs[-1].number
            else "amid the bulk"
        )

    def _of_markup(
        self, block: Block, block_type: str, type_counts: Counter[str]
    ) -> list[str]:
        element = block.element
        if block is self._headline:
            return ["headline", f"headline {element.tag}"]
        ancestor_features = sorted(self._ancestry[element.number])
        if self._parts[element.number]:
            return [*ancestor_features, "aside"]
        branch = self._branches[element.number]
        section = (
            find_block_ancestor(branch)
            if branch and self._is_bulk(find_block_ancestor(branch))
            else self._bulk
        )
        story_position = self._place(element, self._story)
        bulk_position = self._place(element, section)
        story_relation = (
            "inside"
            if self._tree.holds(self._story, element)
            else story_position.removeprefix("just ")
        )
        similarity = self._likeness(element)
        page_position = self._stretch(element)
        group_types = (
            "+".join(sorted(type_counts)) if type_counts.total() > 1 else "nothing"
        )
        is_first_prose_sibling = self._opening is not None and find_block_ancestor(
            self._opening
        ) is find_block_ancestor(element)
        return [
            *ancestor_features,
            "free",
            f"tag {element.tag}",
            f"under {find_block_ancestor(element).tag}",
            f"story {story_position}",
            f"bulk {bulk_position}",
            similarity,
            page_position,
            f"with the opening {is_first_prose_sibling}",
            f"{story_relation}, bulk {bulk_position}",
            f"{story_relation}, tag {element.tag}",
            f"{story_relation}, {similarity}, {block_type}",
            f"{story_relation}, {similarity}, beside {group_types}",
            f"{story_relation}, branch {branch and branch.tag}, named {bool(branch and branch.names)}",
            f"{page_position}, {block_type}",
            f"{block_type}, after a rule {block.follows_rule}",
            f"{block_type} under {find_block_ancestor(element).tag}, like the bulk {similarity != 'unlike'}",
            f"{page_position}, bulk {bulk_position}, {similarity}",
        ]


def _headline(page: Page) -> Block | None:
    """Find the headline: a heading matching the title, the longest `<h1>`, or other title text."""
    title = page.title[:400]

    def score_block(block: Block) -> tuple[int, bool, bool, int, int]:
        tag, prefix = block.element.tag, block.text[:40]
        is_in_title = prefix in title
        # A match on only a small part of the title is more likely the site name.
        match_length = (
            len(prefix) if is_in_title and 3 * len(block.text) >= len(title) else 0
        )
        is_heading = tag in HEADINGS
        is_matching_h2 = is_in_title and tag == "h2"
        return (
            match_length * is_heading,
            tag == "h1",
            is_matching_h2,
            match_length,
            len(block.text),
        )

    # Skip short link text, which is assumed to be the site logo.
    candidates = (
        block
        for block in page.blocks
        if block.link_share < 0.9 or block.text.count(" ") > 2
    )
    best = max(candidates, key=score_block, default=None)
    return best if best and any(score_block(best)[:-1]) else None


def _is_closing_heading(block: Block) -> bool:
    is_heading = block.element.tag in HEADINGS
    return (
        is_heading and " ".join(_NAME.findall(block.text.lower())) in CLOSING_HEADINGS
    )


def _is_prose(block: Block) -> bool:
    return block.link_share < 0.6 and (
        len(block.text) >= 60 or block.text.endswith(".")
    )


def _classify_block(block: Block) -> str:
    if block.link_share >= 0.6:
        return "link"
    if len(block.text) < 300 and _BOILERPLATE_PHRASE.search(block.text.lower()):
        return "stock phrase"
    if block.element.tag in HEADINGS:
        return "heading"
    return "prose" if _is_prose(block) else "label"


def _extract_text_features(block: Block) -> list[str]:
    text = block.text
    length_bucket = min((text.count(" ") + 1).bit_length(), 7)
    link_bucket = 0 if not block.link_share else 1 + int(block.link_share * 2.9)
    return [
        f"words {length_bucket}",
        f"links {link_bucket}",
        f"sentence {text[-1] in '.!?。'}",
    ]
