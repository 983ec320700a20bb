"""Generate labelled training examples from unlabelled pages.

Pages with explicit article markup provide their own labels, but only cover layouts that need no model. Their words are
therefore also used to fill synthetic layouts, whose sections have semantic tags, descriptive class names, or neither.
"""

import random
import string
from collections.abc import Sequence
from html import escape
from typing import NamedTuple

from tollbook.llm.html import markup
from tollbook.llm.html.blocks import Block, parse_blocks
from tollbook.llm.html.markup import PageSection

# Private-use character that marks the main text of a synthetic page until its labels are extracted.
_MAIN_TEXT_MARKER = "\ue000"
# Probability of inserting each boilerplate section after a passage within an article.
_INSERT_PROBABILITIES = {
    markup.ADVERT: 0.08,
    markup.SIDEBAR: 0.06,
    markup.NOTICE: 0.05,
    markup.FORM: 0.03,
    markup.SHARING: 0.02,
}
_GENERIC_TAGS = ("div", "div", "div", "section")


class Example(NamedTuple):
    """A page's blocks and their labels, where True means main text."""

    blocks: list[Block]
    labels: list[bool]


def marked_example(blocks: list[Block]) -> Example | None:
    """Label a page from its markup if its article element contains the title or most of the prose, else return None."""
    title_flags = [
        block.element.in_article and block.element.tag == "h1" for block in blocks
    ]
    labels = [
        block.element.in_article and not block.element.in_boilerplate
        for block in blocks
    ]
    prose_lengths = [len(block.text) * (1 - block.linked) for block in blocks]
    main_length = sum(
        length for length, label in zip(prose_lengths, labels, strict=True) if label
    )
    if main_length and (any(title_flags) or 2 * main_length > sum(prose_lengths)):
        return Example(
            blocks,
            [
                label or is_title
                for label, is_title in zip(labels, title_flags, strict=True)
            ],
        )
    return None


def generate_example(words: Sequence[str], seed: int) -> Example:
    """Generate a labelled page with a random layout, filling every section with spans sampled from `words`."""
    blocks = parse_blocks(_PageGenerator(words, seed).page())
    clean_blocks = [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ]
    return Example(clean_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks])


class _PageGenerator:
    """Generates one synthetic page. Tag and class name probabilities are sampled once, as a site has one style."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.random = random.Random(seed)
        self.words = words or [self._opaque_name() for _ in range(200)]
        self.by_tag, self.by_name = self.random.choice(
            [(0.95, 0.3), (0.8, 0.9), (0.3, 0.8), (0, 1), (0, 0.6), (0, 0)]
        )
        self.paragraph_tag = "div" if self._chance(0.12) else "p"

    def page(self) -> str:
        top = self._some(
            {
                markup.NOTICE: 0.3,
                markup.HEADER: 0.6,
                markup.MENU: 0.7,
                markup.ADVERT: 0.35,
            }
        )
        article = "" if self._chance(0.04) else self._article()
        below_article = self._some(
            {
                markup.SHARING: 0.2,
                markup.SIDEBAR: 0.3,
                markup.COMMENTS: 0.5,
                markup.FORM: 0.25,
            }
        )
        columns = [
            self._maybe_wrapped(article + below_article, main=True),
            self._some({markup.SIDEBAR: 0.55}),
        ]
        self.random.shuffle(columns)
        bottom = self._some(
            {markup.ADVERT: 0.2, markup.FOOTER: 0.85, markup.NOTICE: 0.2}
        )
        if article and self._chance(0.06):
            return article
        if self._chance(0.1):
            if self._chance(0.5):
                top, bottom = self._remark(markup.HEADER, 10), self._remark(
                    markup.FOOTER, 30
                )
            rows = (
                "".join(f"<td>{cell}" for cell in cells)
                for cells in ([top], columns, [bottom])
            )
            return self._line("table", "".join(f"<tr>{row}" for row in rows))
        return self._maybe_wrapped(
            top + self._maybe_wrapped("".join(columns), main=self._chance(0.2)) + bottom
        )

    def _article(self) -> str:
        title = self._line(
            self.random.choice(["h1", "h1", "h1", "h2"]),
            _MAIN_TEXT_MARKER + self._text(1, 14),
        ) * self._chance(0.9)
        if self._chance(0.15):
            title = self._box(
                markup.TITLE, title + self._some({markup.SHARING: 0.4}, marked=True)
            )
        body = "".join(self._passage() for _ in range(self._count(1, 16)))
        if self._chance(0.3):
            body = self._box(markup.ARTICLE._replace(tags=()), body)
        footer = self._some(
            {markup.SHARING: 0.15, markup.FOOTER: 0.08, markup.COMMENTS: 0.15},
            marked=True,
        )
        return (
            title + body
            if self._chance(0.15)
            else self._box(markup.ARTICLE, title + body + footer)
        )

    def _passage(self) -> str:
        def render(tag: str, most: int, max_words: int) -> str:
            return "".join(
                self._line(tag, _MAIN_TEXT_MARKER + self._prose(max_words))
                for _ in range(self._count(1, most))
            )

        generator_weights = {
            lambda: render(self.paragraph_tag, 1, 200): 30,
            lambda: render(self.random.choice(["h2", "h3", "h4"]), 1, 10)
            + render(self.paragraph_tag, 2, 120): 4,
            lambda: self._line(
                self.random.choice(["ul", "ol"]), render("li", 6, 40)
            ): 2,
            lambda: self._line(
                "blockquote",
                (
                    render("p", 2, 80)
                    if self._chance(0.5)
                    else _MAIN_TEXT_MARKER + self._prose(80)
                ),
            ): 2,
            lambda: self._line(
                "section", render("h2", 1, 10) + render(self.paragraph_tag, 4, 120)
            ): 1,
            lambda: self._line(
                "table",
                "".join(
                    self._line("tr", render(tag, 3, 12)) for tag in ("th", "td", "td")
                ),
            ): 1,
            lambda: self._line(
                "pre", self._line("code", _MAIN_TEXT_MARKER + self._text(3, 40))
            ): 1,
            lambda: self._line("dl", render("dt", 1, 5) + render("dd", 2, 40)): 0.5,
            lambda: self._line("figure", "<img>" + render("figcaption", 1, 20)): 0.5,
        }
        (generate_passage,) = self.random.choices(
            list(generator_weights), list(generator_weights.values())
        )
        return generate_passage() + self._some(_INSERT_PROBABILITIES, marked=True)

    def _some(
        self, probabilities: dict[PageSection, float], marked: bool = False
    ) -> str:
        """Render each section with its probability. Inside an article, sections must be `marked` to be identifiable."""
        return "".join(
            self._part(section, marked)
            for section, prob in probabilities.items()
            if self._chance(prob)
        )

    def _part(self, section: PageSection, marked: bool) -> str:
        """Render a section as a container with typical content, or sometimes as a single line of text."""
        if self._chance(0.5 if marked else 0.7):
            return self._box(section, self._filling(section), marked)
        line = (
            self._links(section, 3)
            if section is markup.MENU
            else self._remark(section, 10) + " " + self._prose(100)
        )
        return self._box(
            section,
            line,
            marked,
            ("div", "p") if marked and section is not markup.MENU else ("div",),
        )

    def _filling(self, section: PageSection) -> str:
        heading = self._line(
            self.random.choice(["h2", "h3", "h4"]), self._remark(section, 4)
        ) * self._chance(0.6)
        note = self._remark(section, 50)
        note = self._line("p", note) if self._chance(0.5) else note
        match section:
            case markup.MENU | markup.SHARING:
                return (
                    self._links(section, 3)
                    if section is markup.MENU or self._chance(0.6)
                    else self._remark(section, 8)
                )
            case markup.HEADER:
                site_name = self._line(
                    self.random.choice(["h1", "div", "a", "p"]), self._text(1, 4)
                )
                tagline = self._line("p", self._remark(section, 12)) * self._chance(0.4)
                return site_name + tagline + self._some({markup.MENU: 0.5})
            case markup.SIDEBAR:
                teasers = "".join(
                    self._entry(section, 40) for _ in range(self._count(1, 4))
                )
                return heading + self.random.choice(
                    [
                        self._links(section, 10),
                        teasers,
                        note + self._links(section, 6),
                        note,
                    ]
                )
            case markup.COMMENTS:
                return heading + "".join(
                    self._entry(section, 100) for _ in range(self._count(1, 6))
                )
            case markup.FORM:
                return (
                    heading
                    + note * self._chance(0.5)
                    + self._line("label", self._remark(section, 4))
                    + "<input>"
                )
            case markup.FOOTER:
                return self._links(section, 3) * self._chance(0.5) + note
        return note + self._line("a", self._remark(section, 4)) * self._chance(0.4)

    def _entry(self, section: PageSection, max_words: int) -> str:
        """Render a comment or teaser: a short label, often a link, followed by prose."""
        label = self._line(
            self.random.choice(["a", "b", "span"]), self._remark(section, 4)
        )
        label = self._line(
            self.random.choice(["div", "h4", "p", "span"]), label
        ) * self._chance(0.75)
        entry = label + "".join(
            self._line("p", self._prose(max_words)) for _ in range(self._count(1, 2))
        )
        return (
            self._box(section._replace(tags=("article", "div", "div", "li")), entry)
            if self._chance(0.85)
            else entry
        )

    def _links(self, section: PageSection, max_words: int) -> str:
        links = [
            self._line("a", self._remark(section, max_words))
            for _ in range(self._count(2, 8))
        ]
        if self._chance(0.7):
            return self._line("ul", "".join(self._line("li", link) for link in links))
        return self.random.choice([" ", " | ", " > "]).join(links)

    def _box(
        self,
        section: PageSection,
        content: str,
        marked: bool = False,
        generic_tags: Sequence[str] = _GENERIC_TAGS,
    ) -> str:
        use_semantic_tag = bool(section.tags) and self._chance(self.by_tag)
        tag = self.random.choice(section.tags if use_semantic_tag else generic_tags)
        class_names = []
        if (
            self._chance(self.by_name)
            or not use_semantic_tag
            and (marked or self._chance(self.by_tag))
        ):
            class_names = self.random.sample(section.names, self._count(1, 2))
            class_names += self.random.sample(
                markup.LAYOUT.names + markup.ARTICLE.names, self._chance(0.3)
            )
        class_names += [self._opaque_name()] * self._chance(
            0.15 if class_names or use_semantic_tag else 0.75
        )
        return f'<{tag} class="{"-".join(class_names)}">{content}</{tag}>'

    def _maybe_wrapped(self, content: str, main: bool = False) -> str:
        if main and self._chance(0.4):
            content = self._box(PageSection(("main",), ("content", "main")), content)
        if self._chance(0.04):
            return f"<table><tr><td>{content}</td></tr></table>"
        return self._box(markup.LAYOUT, content) if self._chance(0.3) else content

    def _line(self, tag: str, content: str) -> str:
        class_attr = f' class="{self._opaque_name()}"' if self._chance(0.08) else ""
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _prose(self, max_words: int) -> str:
        text = self._text(
            1 if self._chance(0.15) else max(1, max_words // 20), max_words
        ) + "." * self._chance(0.7)
        if self._chance(0.2):
            inline_element = self._line(
                self.random.choice(["a", "a", "b", "em"]), self._text(1, 4)
            )
            text += f" {inline_element} {self._text(2, 20)}"
        return text

    def _remark(self, section: PageSection, max_words: int) -> str:
        return f"{self.random.choice(section.phrases)} " * self._chance(
            0.35
        ) + self._text(1, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        return escape(
            " ".join(self.words[start : start + self._count(min_words, max_words)])
        ).replace(_MAIN_TEXT_MARKER, "?")

    def _opaque_name(self) -> str:
        return "".join(
            self.random.choices(string.ascii_lowercase, k=self.random.randint(1, 7))
        )

    def _count(self, least: int, most: int) -> int:
        """Sample an integer log-uniformly from the inclusive range, favouring small values."""
        return int(least * ((most + 1) / least) ** self.random.random())

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
