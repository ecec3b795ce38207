"""Data augmentation for main-text extraction: render a page's text in synthetic layouts.

Only pages with clean markup can be labelled automatically, and a model trained on those alone would
just learn to look for `<article>`. This module surrounds the same text with menus, adverts and
comments, using semantic tags, descriptive class names or random class names. Labels are known by
construction. Boilerplate is sampled from the page's own words so the model cannot rely on vocabulary.
"""

import re
from html import escape
from itertools import chain
from random import Random
from string import ascii_lowercase

from linkloom.llm.block_features import ARTICLE_NAMES, CLOSING_HEADINGS, REGION_NAMES
from linkloom.llm.html_blocks import parse_page

# A (markup, is_main_text) pair. The markup starts and ends on block boundaries.
_Fragment = tuple[str, bool]

# Block features saturate by this length, so longer paragraphs can be truncated.
_MAX_PARAGRAPH_LENGTH = 1_500

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}

# Wrappers that older or simpler pages use instead of a container with a CSS class.
_GENERIC_CONTAINERS = [
    ("<div>", "</div>"),
    ("<section>", "</section>"),
    ("<table><tr><td>", "</td></tr></table>"),
]
_ANONYMOUS_CONTAINER = re.compile('<div class="x[a-z]+">(.*)</div>')


def generate_synthetic_page(
    paragraphs: list[str], rng: Random
) -> tuple[str, list[bool]]:
    """Return the HTML and per-block labels of a page whose article is sampled from `paragraphs`."""
    fragments = _LayoutGenerator(paragraphs, rng).page()
    labels = [
        is_main for markup, is_main in fragments for _ in parse_page(markup).blocks
    ]
    return "".join(markup for markup, _ in fragments), labels


def _table(rows: list[list[list[_Fragment]]]) -> list[_Fragment]:
    """Build a table-based layout in which cells replace anonymous containers."""
    fragments = [("<table>", False)]
    for row in rows:
        fragments.append(("<tr>", False))
        for cell in row:
            if len(cell) == 1 and (
                container_match := _ANONYMOUS_CONTAINER.fullmatch(cell[0][0])
            ):
                cell = [(container_match[1], False)]
            fragments += [("<td>", False), *cell, ("</td>", False)]
    return [*fragments, ("</table>", False)]


class _LayoutGenerator:
    def __init__(self, paragraphs: list[str], rng: Random):
        self._random = rng
        sampled = rng.choices(paragraphs, k=rng.choice([1, 1, 2, 3, 5, 8, 12]))
        self._paragraphs = [text[-_MAX_PARAGRAPH_LENGTH:] for text in sampled]
        self._vocabulary = [word for text in self._paragraphs for word in text.split()]
        # Main text can also contain boilerplate keywords such as "copyright" or "cookies".
        if self._chance(0.15):
            keyword_sentence = rng.choice(
                ["Copyright ", "Cookies ", "Privacy "]
            ) + self._sentence(1, 20)
            self._paragraphs.insert(rng.choice([0, 1, len(sampled)]), keyword_sentence)
        self._style = rng.choice(["semantic", "named", "anonymous"])
        self._clutter = rng.choice([0, 0.5, 1, 1, 1, 1, 1.5])

    def page(self) -> list[_Fragment]:
        headline = self._words(3, 10)
        site = self._words(1, 2)
        title = self._random.choice(
            [headline, f"{headline} | {site}", self._words(2, 6)]
        )
        header = self._head(headline, is_in_title=title.startswith(headline))
        body = (
            self._bare_page(header) if self._chance(0.1) else self._boxed_page(header)
        )
        return [(f"<title>{title}</title>", False), *body]

    def _bare_page(self, header: list[_Fragment]) -> list[_Fragment]:
        """Build a page with no container separating the article from the boilerplate."""
        menu = f"<p>{self._links()}</p>"
        notice = f"<hr><p>Copyright {self._sentence(2, 8)}</p>"
        footer = self._random.sample([menu, notice], self._random.randint(1, 2))
        footer += [self._bare_comments()] * self._chance(0.2)
        return [(menu, False), *header, *self._body(), ("".join(footer), False)]

    def _boxed_page(self, header: list[_Fragment]) -> list[_Fragment]:
        header, banner = ([], header) if self._chance(0.12) else (header, [])
        main = self._article(header) + self._some(0.4, "links", "form", "comments")
        columns = [self._wrapped(main, "main")]
        for _ in range(self._random.choice([0, 1, 1, 2])):
            columns.insert(
                self._random.randint(0, len(columns)), self._some(1, "sidebar")
            )
        above = self._some(0.6, "notice", "header", "menu", "advert")
        below = self._some(0.3, "comments", "advert", "form") + self._some(
            0.9, "footer"
        )
        below += self._some(0.2, "notice")
        if self._chance(0.15):
            top_rows, bottom_rows = (
                [[[region]] for region in regions] for regions in (above, below)
            )
            return _table([*top_rows, [banner], columns, *bottom_rows])
        middle = banner + self._wrapped(list(chain(*columns)), "div")
        return above + self._wrapped(middle, "div", 0.3) + below

    def _head(self, headline: str, is_in_title: bool) -> list[_Fragment]:
        # A headline in a low-level heading or a div is only detectable by matching the page title.
        tag = self._random.choice(
            ["h1"] * 8 + ["h2", None] + ["h2", "h3", "div"] * is_in_title
        )
        class_attr = ' class="title"' * self._chance(0.3)
        header = [(f"<{tag}{class_attr}>{headline}</{tag}>", True)] if tag else []
        return self._wrapped(
            header + self._some(0.2, "byline", told_apart=True), "header", 0.25
        )

    def _article(self, header: list[_Fragment]) -> list[_Fragment]:
        body = self._wrapped(self._wrapped(self._body(), "div", 0.35), "div", 0.2)
        footer = self._some(0.2, "footer", told_apart=True) + self._some(
            0.2, "links", "comments"
        )
        if self._chance(0.08):
            footer.append((self._bare_comments(), False))
        return self._wrapped(header + body + footer, "article", 0.8)

    def _body(self) -> list[_Fragment]:
        """Render the paragraphs as a flat sequence or grouped into sections."""
        tag = self._random.choice(["p", "p", "p", "p", "div", None])
        class_attr = self._random.choice(["", "", f' class="{self._anonymous()}"'])
        half = (len(self._paragraphs) + 1) // 2
        section_size = self._random.choice([0, 0, 0, 0, 0, 1, 2, half, half])
        body = []
        # Lead paragraphs often precede the first section.
        has_lead = self._chance(0.3)
        section_open, section_close = self._wrapped([], "section", 1)
        # Some site builders generate a unique class for every container.
        use_unique_classes = self._style == "anonymous" and self._chance(0.6)
        for offset in range(0, len(self._paragraphs), section_size or 1):
            if use_unique_classes:
                class_attr = f' class="{self._anonymous()}"'
                section_open = (f'<div class="{self._anonymous()}">', False)
            texts = map(
                self._linked, self._paragraphs[offset : offset + (section_size or 1)]
            )
            prefix, suffix = (
                (f"<{tag}{class_attr}>", f"</{tag}>") if tag else ("", "<br><br>")
            )
            section = [(prefix + text + suffix, True) for text in texts]
            if self._chance(0.2):
                section.insert(self._random.randint(0, 1), (self._insert(), True))
            is_wrapped = section_size and (offset or not has_lead)
            body += [section_open, *section, section_close] if is_wrapped else section
            # Anonymous boilerplate would be indistinguishable from paragraphs in generic containers.
            needs_marker = tag == "div" or section_size > 0
            body += self._some(0.1, "advert", told_apart=needs_marker)
            body += self._some(
                0.03, "links", "form", "sidebar", told_apart=needs_marker
            )
            if self._chance(0.2 if section_size > 1 else 0.03):
                body.append((self._declared_advert(), False))
        return body

    def _linked(self, text: str) -> str:
        """Escape a paragraph and turn a random fraction of its words, possibly none, into links."""
        link_density = self._random.choice([0, 0, 0, 0, 0, 0, 0.05, 0.3])
        words = escape(text).split()
        return " ".join(
            f'<a href="/">{w}</a>' if self._chance(link_density) else w for w in words
        )

    def _bare_comments(self) -> str:
        heading_tag = self._random.choice(["h2", "h3"])
        heading = self._random.choice(CLOSING_HEADINGS)
        return f"<{heading_tag}>{heading}</{heading_tag}>{self._comments()}"

    def _declared_advert(self) -> str:
        content = self._random.choice(["", self._link(8), self._sentence(2, 12)])
        return f'<div class="{self._anonymous()}">Advertisement {content}</div>'

    def _insert(self) -> str:
        """Generate main text other than a regular paragraph, such as a list, quote or table."""
        items = [self._words(1, 12) for _ in range(self._random.randint(2, 4))]
        list_tag = self._random.choice(["ul", "ol"])
        heading_tag = self._random.choice(["h2", "h3", "h4"])
        rows = "".join(f"<tr><td>{item}<td>{self._words(1, 2)}" for item in items)
        return self._random.choice(
            [
                f"<{heading_tag}>{self._words(1, 7)}</{heading_tag}><p>{self._sentence(4, 60)}</p>",
                f"<{list_tag}><li>{'<li>'.join(items)}</{list_tag}>",
                f"<blockquote><p>{self._sentence(4, 40)}</p></blockquote>",
                f"<blockquote>{self._sentence(4, 40)}</blockquote>",
                f"<hr><p>{self._sentence(4, 60)}</p>",
                f"<pre>{self._words(3, 20)}</pre>",
                f"<p>{self._words(1, 4)}</p>",
                f"<figure><figcaption>{self._words(3, 12)}</figcaption></figure>",
                f"<table><tr><th>{self._words(1, 2)}<th>{self._words(1, 2)}{rows}</table>",
            ]
        )

    def _some(
        self, probability: float, *regions: str, told_apart: bool = False
    ) -> list[_Fragment]:
        """Generate each boilerplate region with `probability`, scaled by the clutter factor.

        If `told_apart` is set, each region gets a descriptive class name or a semantic tag.
        """
        sampled = [
            region for region in regions if self._chance(probability * self._clutter)
        ]
        return [(self._part(region, told_apart), False) for region in sampled]

    def _part(self, region: str, told_apart: bool) -> str:
        is_anonymous = not told_apart and (
            self._style == "anonymous" or self._chance(0.25)
        )
        class_name = (
            self._anonymous()
            if is_anonymous
            else self._random.choice(REGION_NAMES[region].split())
        )
        tag = "div"
        if self._style == "semantic":
            tag = _SEMANTIC_TAGS.get(region) or self._random.choice(["div", "section"])
        class_attr = "" if tag in _SEMANTIC_TAGS.values() else f' class="{class_name}"'
        return f"<{tag}{class_attr}>{self._content(region)}</{tag}>"

    def _content(self, region: str) -> str:
        heading_tag = self._random.choice(["h2", "h3", "h4"])
        heading = (
            f"<{heading_tag}>{self._words(1, 3)}</{heading_tag}>"
            if self._chance(0.6)
            else ""
        )
        line = self._sentence(2, 40)
        tag = self._random.choice(["p", "p", "p", "div"])
        lines = (
            self._sentence(6, 70)
            for _ in range(self._random.choice([1, 1, 1, 2, 3, 5]))
        )
        prose = "".join(f"<{tag}>{text}</{tag}>" for text in lines)
        if region == "comments":
            return heading + (
                prose if heading and self._chance(0.3) else self._comments()
            )
        variants = {
            "menu": [self._links()],
            "links": [heading + self._links()],
            "sidebar": [
                heading + self._links(),
                heading + prose + self._links(),
                prose,
                line,
            ],
            "header": [
                line,
                self._link(),
                f"<h1>{self._link()}</h1><p>{self._words(3, 8)}</p>",
            ],
            "advert": [line, prose, self._link(20), f"<p>Advertisement</p>{prose}"],
            "notice": [f"We use cookies. {line} {self._link()}", prose, line],
            "form": [
                f"<form>{heading}{prose}<label>{self._words(1, 3)}</label><input></form>"
            ],
            "footer": [f"&copy; {line}", line, prose, self._links() + prose],
            "byline": [f"{self._words(1, 4)} {self._link()}", self._words(2, 6)],
        }
        return self._random.choice(variants[region])

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        has_author = self._chance(0.7)
        has_link = self._chance(0.4)
        comments = "".join(
            f'<{tag} class="{self._anonymous()}">'
            + f"<div>{self._words(1, 3)}</div>" * has_author
            + f"<p>{self._sentence(3, 90)}</p>{self._link() * has_link}</{tag}>"
            for _ in range(self._random.randint(1, 5))
        )
        return f"<ol>{comments}</ol>" if tag == "li" else comments

    def _wrapped(
        self, fragments: list[_Fragment], tag: str, probability: float = 0.6
    ) -> list[_Fragment]:
        if not self._chance(probability):
            return fragments
        if self._style == "semantic":
            return [(f"<{tag}>", False), *fragments, (f"</{tag}>", False)]
        if self._chance(0.25):
            open_tag, close_tag = self._random.choice(_GENERIC_CONTAINERS)
            return [(open_tag, False), *fragments, (close_tag, False)]
        class_names = (
            ARTICLE_NAMES.split() if self._style == "named" else [self._anonymous()]
        )
        return [
            (f'<div class="{self._random.choice(class_names)}">', False),
            *fragments,
            ("</div>", False),
        ]

    def _links(self) -> str:
        max_words = self._random.choice([1, 3, 10])
        links = [self._link(max_words) for _ in range(self._random.randint(2, 5))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.9)

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._vocabulary, k=self._random.randint(min_words, max_words)
        )
        return escape(" ".join(word[:30] for word in words))

    def _anonymous(self) -> str:
        return "x" + "".join(self._random.choices(ascii_lowercase, k=3))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
