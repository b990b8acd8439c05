"""Generate synthetic training pages from common layouts and placeholder text, for use when no labelled data exists.

The model relies on structure rather than wording, so it generalises to real pages. Components are marked up with
semantic tags, descriptive class names or neither, which keeps the model from overfitting to a single signal.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page component to its candidate tags and common class names.
_LAYOUT_COMPONENTS = {
    "frame": (
        "div main section",
        "container wrapper page layout row content main has-sidebar",
    ),
    "header": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "nav navbar main-menu breadcrumbs pagination tags"),
    "notice": ("div dialog aside", "cookie-banner consent notice alert modal"),
    "advert": ("div aside", "ad ads advert ad-slot sponsored promo"),
    "side": ("aside", "sidebar widget rail related-posts more-stories recommended"),
    "appeal": ("form div", "newsletter subscribe share-tools social signup"),
    "comments": ("section div", "comments comment-list discussion responses replies"),
    "comment": ("article div li", "comment reply comment-body item"),
    "footer": ("footer", "footer site-footer bottom legal post-footer"),
    "article": (
        "article article main section",
        "article post entry story content main-content",
    ),
    "heading": ("header div", "entry-header article-head post-title"),
    "byline": ("div p footer", "byline post-meta author date"),
    "body": ("div section", "entry-content article-body story-text prose"),
}

# Opening phrases for each boilerplate component.
_PHRASES = {
    "notice": ["We use cookies.", "Your privacy matters."],
    "advert": ["Advertisement", "Sponsored:"],
    "side": ["Related", "Read more"],
    "appeal": ["Subscribe to our newsletter", "Share this", "Sign in"],
    "comments": ["Comments", "Leave a reply"],
    "footer": ["©", "Copyright", "All rights reserved."],
}


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate `count` pages with `html` and `main_text` columns. The output is deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [_PageGenerator(f"{seed} {page_id}").page() for page_id in batch["id"]]
            )

    return spark.range(count, numPartitions=count // 200 + 1).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    """Generates one random page and records its article lines as ground truth."""

    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._pick, self._between = self._random.choice, self._random.randint
        self._semantic, self._named = self._pick(
            [(1, 0), (1, 0.5), (1, 1), (0.5, 0.7), (0, 1), (0, 0), (0, 0)]
        )
        self._coded, self._worded = self._chance(0.6), self._chance(0.4)
        self._paragraph = self._pick(
            ["<p>{}</p>"] * 5
            + ["<p>{}", "<div>{}</div>", "{}<br>", '<p class="t">{}</p>']
        )
        self._lines: list[str] = []

    def page(self) -> dict[str, str]:
        headline = self._words(2, 12) + self._pick(["", "", "."])
        site = self._words(1, 3)
        main_column = self._some(0.25, self._menu, self._advert) + self._maybe(
            0.96, self._article, headline
        )
        main_column += self._some(
            0.3, self._side, self._advert, self._appeal
        ) + self._maybe(0.45, self._comments)
        columns = [self._framed(main_column), self._maybe(0.6, self._side)]
        self._random.shuffle(columns)
        table = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        middle = table if self._chance(0.1) else self._framed("".join(columns))
        top = (
            self._maybe(0.3, self._notice)
            + self._maybe(0.7, self._header, site)
            + self._maybe(0.6, self._menu)
        )
        bottom = self._maybe(0.9, self._footer) + self._maybe(0.2, self._notice)
        body = top + self._maybe(0.15, self._notice) + middle + bottom
        body = (
            f"<form><input>{body}</form>" if self._chance(0.04) else self._framed(body)
        )
        title = self._pick(
            [headline, headline, f"{headline} | {site}", site, self._words(2, 8)]
        )
        return {
            "html": f"<title>{title}</title>{body}",
            "main_text": "\n".join(self._lines),
        }

    def _article(self, headline: str) -> str:
        tag = self._pick(["h1"] * 6 + ["h2", "h2", "div", ""])
        header = ""
        if tag:
            header = f"<{tag}>{self._kept(headline)}</{tag}>" + self._maybe(
                0.25, self._byline
            )
            header = self._part("heading", header) if self._chance(0.2) else header
        sections = [self._section(idx) for idx in range(self._pick([1, 1, 1, 2, 3, 4]))]
        if len(sections) > 1 and self._chance(0.5):
            wrapper = self._part("body", "{}")
            sections = [
                wrapper.format(section) + self._maybe(0.3, self._advert)
                for section in sections
            ]
        body = (
            self._part("body", "".join(sections))
            if self._chance(0.35)
            else "".join(sections)
        )
        body += self._some(0.1, self._appeal, self._menu, self._side) + self._maybe(
            0.12, self._comments
        )
        return (
            header + self._part("article", body)
            if self._chance(0.1)
            else self._part("article", header + body)
        )

    def _section(self, section_idx: int) -> str:
        tag = self._pick(["h2", "h3"])
        html = (
            f"<{tag}>{self._kept(self._words(1, 7))}</{tag}>"
            if section_idx and self._chance(0.7)
            else ""
        )
        for _ in range(self._pick([1, 1, 2, 3, 4, 6, 10])):
            html += self._paragraph.format(self._kept(self._prose()))
            html += self._maybe(0.12, self._inset) + self._maybe(0.05, self._advert)
            html += self._some(0.025, self._side, self._appeal, self._notice)
        return html

    def _inset(self) -> str:
        """Generate a list, table, blockquote, code block or captioned figure for the article."""
        wrapper, item_template, max_items, max_words = self._pick(
            [
                ("<ul>{}</ul>", "<li>{}</li>", 5, 12),
                ("<ol>{}</ol>", "<li>{}</li>", 5, 20),
                ("<dl>{}</dl>", "<dt>{}<dd>{}", 3, 8),
                ("<table>{}</table>", "<tr><td>{}<td>{}", 4, 3),
                ("<table><tbody>{}</table>", "<tr><th>{}<td>{}", 4, 3),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 40),
                ("<blockquote>{}</blockquote>", "{}", 1, 40),
                ("<pre>{}</pre>", "{}", 1, 20),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 12),
            ]
        )
        generate_cells = lambda: [
            self._kept(self._words(1, max_words))
            for _ in range(item_template.count("{}"))
        ]
        return wrapper.format(
            "".join(
                item_template.format(*generate_cells())
                for _ in range(self._between(1, max_items))
            )
        )

    def _kept(self, line: str) -> str:
        """Record `line` as main text and return it, occasionally wrapping a few words in a link."""
        self._lines.append(line)
        words = line.split(" ")
        if len(words) > 3 and self._chance(0.25):
            link_start = self._between(0, len(words) - 3)
            words[link_start] = f"<a>{words[link_start]}"
            words[link_start + self._between(0, 2)] += "</a>"
        return " ".join(words)

    def _byline(self) -> str:
        return self._part(
            "byline", f"By <a>{self._words(2, 2)}</a> <time>{self._words(1, 2)}</time>"
        )

    def _header(self, site: str) -> str:
        logo = self._pick(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
        ).format(site)
        tagline = self._maybe(0.4, self._blurb, "header")
        return self._part(
            "header", logo + tagline + self._some(0.4, self._menu, self._appeal)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb("notice")
            + self._pick(["", "<button>OK</button>", "<a>More</a>"]),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._pick(["{}", "{} <a>Buy</a>", "<a>{}</a>"]).format(
                self._blurb("advert")
            ),
        )

    def _appeal(self) -> str:
        controls = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        action = self._pick([controls, controls, self._links(1)])
        return self._part("appeal", self._maybe(0.7, self._blurb, "appeal") + action)

    def _side(self) -> str:
        template = self._pick(
            [
                "<article><h2><a>{}</a></h2><p>{}</p></article>",
                "<div><a>{}</a><p>{}</p></div>",
            ]
        )
        teasers = "".join(
            template.format(self._words(3, 9), self._prose(30))
            for _ in range(self._between(1, 4))
        )
        about = self._blurb("side") + self._maybe(0.7, self._links, 3)
        inner_html = self._pick([teasers, self._links(9), self._links(9), about])
        return self._part("side", self._maybe(0.7, self._caption, "side") + inner_html)

    def _comments(self) -> str:
        wrapper = self._part("comment", "{}")
        author = self._pick(
            ["<div><a>{}</a></div>", "<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        template = (
            author
            + self._pick(["<p>{text}</p>", "<div>{text}</div>"])
            + self._pick(["", "<a>Reply</a>"])
        )
        comments = (
            template.format(self._words(1, 4), text=self._prose())
            for _ in range(self._between(1, 6))
        )
        comments_html = self._pick(["{}", "{}", "<ol>{}</ol>"]).format(
            "".join(map(wrapper.format, comments))
        )
        heading = self._maybe(0.7, self._caption, "comments")
        return self._part(
            "comments", heading + comments_html + self._maybe(0.3, self._appeal)
        )

    def _footer(self) -> str:
        legal_text = self._blurb("footer") + self._maybe(0.3, self._blurb, "")
        return self._part("footer", self._maybe(0.5, self._links, 3) + legal_text)

    def _caption(self, component: str) -> str:
        tag = self._pick(["h2", "h3", "h3", "h4", "div"])
        return f"<{tag}>{self._pick(_PHRASES[component]) if self._worded else self._words(1, 3)}</{tag}>"

    def _blurb(self, component: str) -> str:
        prefix = self._pick(_PHRASES.get(component, [""])) if self._worded else ""
        return self._pick(["{} {}", "<p>{} {}</p>"]).format(prefix, self._prose(45))

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>" for _ in range(self._between(2, 5))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._pick([" ", " | ", "<br>"]).join(links)

    def _framed(self, html: str) -> str:
        for _ in range(self._pick([0, 0, 1, 1, 2])):
            html = self._part("frame", html)
        return html

    def _part(self, component: str, inner_html: str) -> str:
        tags, names = (choices.split() for choices in _LAYOUT_COMPONENTS[component])
        tag = self._pick(tags) if self._chance(self._semantic) else "div"
        name = (
            self._pick(names)
            if self._chance(self._named)
            else f"x{self._between(0, 999)}" if self._coded else ""
        )
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def _prose(self, max_words: int = 120) -> str:
        return self._words(1, self._pick([6, 25, max_words, max_words])) + self._pick(
            [".", ".", ".", ""]
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 9), k=self._between(min_words, max_words)
        )
        return " ".join(
            self._pick(string.ascii_lowercase) * length for length in lengths
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(self._maybe(probability, builder) for builder in builders)

    def _maybe(self, probability: float, builder: Callable[..., str], *args) -> str:
        return builder(*args) if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
