"""Synthetic labelled pages that help the extractor generalize beyond one crawl's templates.

Layouts vary, marking page sections with semantic tags, with class names, or not at all. Text is
built from random syllables, so the model can learn only from page structure and text statistics.
"""

import random

from footfall.llm.html_blocks import ROLE_KEYWORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_SYLLABLES = "ba de fi go ku la me ni po ra se ti vo zu an er in on".split()


def generate_synthetic_pages(num_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``num_pages`` pairs of page HTML and expected main text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(500)]
    return [_SyntheticPage(rng, words).compose() for _ in range(num_pages)]


class _SyntheticPage:
    def __init__(self, rng: random.Random, words: list[str]):
        self._chance, self._words = rng, words
        self._style = rng.choice(["tags", "names", "bare"])
        self._main: list[str] = []

    def compose(self) -> tuple[str, str]:
        boilerplate_builders = [
            self._sidebar,
            self._advert,
            self._comments,
            self._menu,
            self._form,
        ]
        outer_title = self._kept("h1", 2, 10) if self._happens(0.15) else ""
        middle = outer_title + self._article(not outer_title)
        if self._happens(0.5):
            wrappers = {"tags": "main", "names": 'div id="main"', "bare": "div"}
            middle = self._wrap(
                wrappers[self._style], middle + self._some(boilerplate_builders, 0.3)
            )
        # Some sites mark up the article but use uninformative names for everything else.
        if self._happens(0.35):
            self._style = "bare"
        top = self._some([self._header, self._menu], 0.8)
        top += self._some([self._notice, self._advert, self._sidebar], 0.35)
        bottom = self._some(boilerplate_builders, 0.25) + self._some(
            [self._footer], 0.9
        )
        body = top + middle + bottom + self._some([self._notice], 0.2)
        if self._happens(0.1):
            side_text = self._text(3, 20)
            footer_text = self._text(3, 20)
            body = f"<table><tr><td>{top}<tr><td>{middle}<td>{side_text}<tr><td>{bottom}{footer_text}</table>"
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main)

    def _article(self, has_title: bool) -> str:
        title = self._kept("h1", 1, 12) if has_title and self._happens(0.9) else ""
        if self._happens(0.2):
            title = self._part("header", title + self._some([self._byline], 0.5))
        inline_builders = [
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
        ]
        trailing_builders = [self._comments, self._footer, self._menu, self._sidebar]
        if self._style == "bare":
            inline_builders = [self._menu]
            trailing_builders = [self._menu]
        paragraph_tag = "div" if self._happens(0.15) else "p"
        body = ""
        for _ in range(self._chance.choice([1, 2, 4, 6, 10])):
            body += self._passage(paragraph_tag) + self._some(inline_builders, 0.03)
        if self._happens(0.3):
            body = self._wrap(
                "div" if self._style == "bare" else 'div class="entry-content"', body
            )
        return self._part("content", title + body + self._some(trailing_builders, 0.15))

    def _passage(self, paragraph_tag: str) -> str:
        """Generate a paragraph with an optional heading and trailing block, such as a list."""
        heading = (
            self._kept(self._chance.choice(["h2", "h3"]), 1, 7)
            if self._happens(0.15)
            else ""
        )
        passage = heading + self._kept(
            paragraph_tag, *self._chance.choice([(1, 8), (8, 40), (30, 120)])
        )
        if self._happens(0.25):
            outer_tags, inner_tag, max_words = self._chance.choice(
                [
                    (["ul"], "li", 14),
                    (["ol"], "li", 14),
                    (["dl"], "dd", 14),
                    (["tr", "table"], "td", 4),
                    (["blockquote"], "p", 40),
                    (["figure"], "figcaption", 12),
                    ([], "blockquote", 40),
                    ([], "pre", 20),
                ]
            )
            extra_html = "".join(
                self._kept(inner_tag, 1, max_words)
                for _ in range(self._chance.randint(1, 4))
            )
            for tag in outer_tags:
                extra_html = self._wrap(tag, extra_html)
            passage += extra_html
        if self._happens(0.4 if heading else 0.1):
            return self._wrap(self._chance.choice(["section", "div"]), passage)
        return passage

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._text(
            min_words, max_words, is_sentence=tag[0] != "h" or self._happens(0.3)
        ).split()
        if self._happens(0.03):
            words.insert(
                0,
                self._chance.choice(["Cookies", "Copyright", "Comments", "Subscribe"]),
            )
        self._main.append(" ".join(words))
        if self._happens(0.15):
            start = self._chance.randrange(len(words))
            words[start : start + 3] = [self._link(" ".join(words[start : start + 3]))]
        return self._wrap(tag, " ".join(words))

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        site_name = self._wrap(
            self._chance.choice(["h1", "div", "p"]), self._text(1, 3, False)
        )
        return self._part(
            "header", site_name + self._some([self._blurb, self._menu, self._form], 0.4)
        )

    def _byline(self) -> str:
        return self._wrap("p", f"By {self._text(2, 4, False)}")

    def _footer(self) -> str:
        copyright_notice = self._prose(f"&copy; {self._text(2, 16)}")
        return self._part(
            "footer", self._some([self._menu, self._blurb], 0.4) + copyright_notice
        )

    def _sidebar(self) -> str:
        heading = self._wrap(
            self._chance.choice(["h2", "h3", "h4"]), self._text(1, 3, False)
        )
        teaser = self._wrap("h3", self._link(self._text(3, 9, False))) + self._blurb()
        teasers = self._wrap("article", teaser) * self._chance.choice([0, 0, 2])
        links = self._links(9) if self._style == "bare" or self._happens(0.6) else ""
        return self._part(
            "sidebar", heading + self._some([self._blurb] * 2, 0.4) + teasers + links
        )

    def _advert(self) -> str:
        text = self._text(2, 30)
        if self._style == "bare" or self._happens(0.3):
            text = self._chance.choice([self._link(text), f"Advertisement {text}"])
        return self._part("advert", self._prose(text))

    def _notice(self) -> str:
        prefix = "We use cookies. " * self._happens(0.4)
        button = "<button>OK</button>" * self._happens(0.5)
        return self._part("notice", self._prose(prefix + self._text(4, 40)) + button)

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 3, False)}</label><input><button>Go</button>"
        form = self._some([self._blurb], 0.5) + fields
        return (
            self._wrap("form", form)
            if self._style == "bare"
            else self._part("form", form)
        )

    def _comments(self) -> str:
        thread = self._wrap(
            "h3", self._chance.choice(["Comments", self._text(0, 2, False)])
        )
        tag = self._chance.choice(["article", "div"])
        has_author = self._happens(0.5)
        for _ in range(self._chance.randint(1, 4)):
            comment = self._wrap("div", self._text(1, 3, False)) * has_author
            comment += self._prose(self._text(3, 70))
            comment += self._wrap("p", self._link("Reply")) * has_author
            thread += self._wrap(tag, comment)
        return self._part("comments", thread)

    def _blurb(self) -> str:
        return self._wrap("p", self._text(4, 50))

    def _links(self, max_words: int) -> str:
        num_links = self._chance.randint(2, 6)
        links = [
            self._link(self._text(1, max_words, self._happens(0.1)))
            for _ in range(num_links)
        ]
        if self._happens(0.3):
            return self._prose(" | ".join(links))
        return self._wrap("ul", "".join(self._wrap("li", link) for link in links))

    def _part(self, role: str, inner_html: str) -> str:
        """Wrap a page section in the markup for its role and the current layout style."""
        if self._style == "bare" or role == "content" and self._happens(0.15):
            return self._wrap("div", inner_html)
        if self._style == "tags" and role in _SEMANTIC_TAGS:
            return self._wrap(_SEMANTIC_TAGS[role], inner_html)
        css_class = self._chance.choice(ROLE_KEYWORDS[role].split())
        return self._wrap(
            f'{self._chance.choice(["div", "div", "section"])} class="{css_class}"',
            inner_html,
        )

    def _some(self, builders: list, probability: float) -> str:
        selected = [builder for builder in builders if self._happens(probability)]
        return "".join(
            builder() for builder in self._chance.sample(selected, len(selected))
        )

    def _text(self, min_words: int, max_words: int, is_sentence: bool = True) -> str:
        words = self._chance.choices(
            self._words, k=self._chance.randint(min_words, max_words)
        )
        return " ".join(words).capitalize() + "." * (
            is_sentence and self._happens(0.85)
        )

    def _prose(self, text: str) -> str:
        return self._wrap("p", text) if self._happens(0.5) else text

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'

    @staticmethod
    def _wrap(opening_tag: str, inner_html: str) -> str:
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
