"""Generate labelled synthetic pages in common layouts, for training when no real labels exist.

The text is random, so the model learns structure only: where articles sit among menus, adverts,
sidebars and comments, whether those are marked by semantic tags, by class names or not at all.
"""

import random
from collections.abc import Iterator

# Maps each page section to its semantic HTML tag (div if none) and its common CSS class names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead top banner head"),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumbs pagination links",
    ),
    "notice": ("div", "cookie-banner consent notice alert popup gdpr disclaimer"),
    "advert": ("aside", "ad ads ad-slot advertisement sponsored promo"),
    "sidebar": ("aside", "sidebar side widget-area rail secondary"),
    "related": ("aside", "related related-posts recommended share tags more"),
    "signup": ("form", "newsletter subscribe signup search"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies post-comments",
    ),
    "comment": ("article", "comment reply comment-body item message"),
    "footer": ("footer", "footer site-footer bottom legal copyright colophon"),
    "frame": ("main", "main content container wrapper page row has-sidebar"),
    "article": ("article", "article post entry story content main-content"),
    "body": ("div", "article-body entry-content post-text prose copy"),
    "heading": ("header", "entry-header title-block article-head"),
}
# Some sites wrap all or some of their paragraphs in a container element.
_WRAPPER_TEMPLATES = (
    ('<div class="block">{}</div>',),
    ("{}", "{}", "<div>{}</div>", "<section>{}</section>"),
)
_LOGO_TEMPLATES = (
    '<h1><a href="/">{}</a></h1>',
    "<h1>{}</h1>",
    "<h2>{}</h2>",
    "{}",
    "",
)
_SYLLABLES = "ba co den el fi gor hu in ja kel lo mun ni or pa ri so tan ul ve".split()
_WORDS = [first + second for first in _SYLLABLES for second in _SYLLABLES]


class _PageBuilder:
    """Builds one page in a randomly chosen markup style and records its main text blocks."""

    def __init__(self, rng: random.Random):
        self.rng, self.main_text = rng, []
        self.semantic = rng.choice((0, 0, 0.6, 1))
        self.named = rng.choice((0, 0.7, 1, 1))
        self.prose_tag = rng.choice(
            ("p",) * 7 + ("div", f'div class="{self.words(1)}"', "br")
        )
        self.prose_boxes = rng.choice((("{}",),) * 8 + _WRAPPER_TEMPLATES)
        self.prose_words = rng.choice((8, 25, 60, 120))

    def maybe(self, probability: float, generate) -> str:
        return generate() if self.rng.random() < probability else ""

    def some(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self.rng.randint(min_count, max_count))
        )

    def words(self, max_words: int, min_words: int = 1) -> str:
        return " ".join(
            self.rng.choices(_WORDS, k=self.rng.randint(min_words, max_words))
        )

    def sentence(self, max_words: int) -> str:
        return self.words(max_words).capitalize() + self.rng.choice((".",) * 5 + ("",))

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(max_words)}</a> '

    def part(self, name: str, inner_html: str) -> str:
        return self.wrapper(name).format(inner_html)

    def wrapper(self, name: str) -> str:
        tag, class_names = _PAGE_SECTIONS[name]
        tag = tag if self.rng.random() < self.semantic else "div"
        class_name = self.maybe(
            self.named, lambda: self.rng.choice(class_names.split())
        )
        class_name = class_name or self.maybe(0.6, lambda: self.words(1))
        return f'<{tag} class="{class_name}">{{}}</{tag}>'

    def links(self, max_words: int = 2) -> str:
        template = self.rng.choice(
            ("<li>{}</li>",) * 2 + ("{} | ", "<div>{}</div>", "<p>{}</p>")
        )
        items = self.some(2, 7, lambda: template.format(self.link(max_words)))
        return f"<ul>{items}</ul>" if "<li>" in template else items

    def blurb(self, max_words: int = 40) -> str:
        text = self.sentence(max_words) + " " + self.maybe(0.3, self.link)
        return self.rng.choice(
            ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}")
        ).format(text)

    def label(self, default: str) -> str:
        tag = self.rng.choice(("h2", "h3", "h4", "div"))
        return self.maybe(
            0.7, lambda: f"<{tag}>{self.rng.choice((default, self.words(3)))}</{tag}>"
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def notice(self) -> str:
        text = self.rng.choice(
            (self.blurb(), f"<p>We use cookies. {self.sentence(25)}</p>")
        )
        return self.part(
            "notice", text + self.maybe(0.5, lambda: "<button>OK</button>")
        )

    def advert(self) -> str:
        ad_html = self.rng.choice((self.blurb(20), self.blurb(90), self.link(12)))
        return self.part(
            "advert", self.maybe(0.3, lambda: self.label("Advertisement")) + ad_html
        )

    def related(self) -> str:
        teasers = self.some(
            2, 4, lambda: f"<div><h4>{self.link(8)}</h4>{self.blurb(30)}</div>"
        )
        inner_html = self.label("Related") + self.rng.choice((self.links(9), teasers))
        return self.part("related", inner_html)

    def signup(self) -> str:
        fields = f"<label>{self.words(2)}</label><input><button>Go</button>"
        return self.part("signup", self.maybe(0.7, self.blurb) + fields)

    def insert(self) -> str:
        return self.rng.choice(
            (self.advert, self.advert, self.related, self.signup, self.notice)
        )()

    def about(self) -> str:
        return self.label("About") + self.some(1, 3, lambda: self.blurb(70))

    def sidebar(self) -> str:
        about = self.maybe(0.6, self.about)
        return self.part("sidebar", about + self.some(not about, 2, self.insert))

    def comments(self) -> str:
        comment_template = self.rng.choice(
            (self.wrapper("comment"),) * 3 + ("<li>{}</li>",)
        )
        author_template = self.rng.choice(
            ("<b>{}</b>", "<div>{} says:</div>", '<a href="/">{}</a>', "")
        )

        def build_comment() -> str:
            text = self.some(1, 2, lambda: f"<p>{self.sentence(90)}</p>")
            return comment_template.format(author_template.format(self.words(2)) + text)

        thread = (
            self.label("3 comments")
            + self.some(1, 7, build_comment)
            + self.maybe(0.3, self.signup)
        )
        return self.part("comments", thread)

    def small_print(self) -> str:
        notice = self.rng.choice(("<p>&copy; {}</p>", "&copy; {}")).format(
            self.sentence(15)
        )
        return self.maybe(0.5, self.links) + self.rng.choice(
            (notice, notice, self.blurb(60))
        )

    def footer(self) -> str:
        return self.part("footer", self.small_print())

    def kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        first_word, space, rest = text.partition(" ")
        if rest and self.rng.random() < 0.25:
            text = f'<a href="/">{first_word}</a>{space}{rest}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag.split()[0]}>"

    def paragraph(self) -> str:
        tag = self.maybe(0.03, lambda: "div") or self.prose_tag
        paragraph = self.kept(tag, self.sentence(self.prose_words))
        return self.rng.choice(self.prose_boxes).format(paragraph)

    def row(self) -> str:
        return f"<tr>{self.some(3, 3, lambda: self.kept('td', self.words(3)))}</tr>"

    def passage(self) -> str:
        builders = (
            lambda: self.kept(self.rng.choice(("h2", "h3")), self.words(7)),
            lambda: f"<ul>{self.some(1, 5, lambda: self.kept('li', self.sentence(30)))}</ul>",
            lambda: f"<blockquote>{self.kept('p', self.sentence(40))}</blockquote>",
            lambda: self.kept(self.rng.choice(("pre", "blockquote")), self.words(30)),
            lambda: f"<table>{self.some(2, 3, self.row)}</table>",
            lambda: f"<figure><img>{self.kept('figcaption', self.sentence(10))}</figure>",
            self.insert,
            self.paragraph,
        )
        return self.rng.choices(builders, (3, 2, 1, 1, 1, 0.5, 2, 24))[0]()

    def section(self) -> str:
        return f"<section>{self.kept('h2', self.words(6))}{self.body(4)}</section>"

    def body(self, max_passages: int) -> str:
        return self.paragraph() + self.some(0, max_passages, self.passage)

    def article(self, title: str) -> str:
        heading = self.maybe(
            0.75, lambda: self.kept(self.rng.choice(("h1", "h1", "h2")), title)
        )
        heading += self.maybe(
            0.2, lambda: f'<p class="byline meta">{self.words(5)}</p>'
        )
        heading = self.maybe(0.25, lambda: self.part("heading", heading)) or heading
        body = self.body(self.rng.choice((2, 8, 16)))
        body += self.maybe(0.12, lambda: self.some(1, 3, self.section))
        wrapper = self.maybe(0.4, lambda: self.wrapper("body")) or "{}"
        body = wrapper.format(body) + self.maybe(
            0.25, lambda: self.advert() + wrapper.format(self.body(5))
        )
        trailing_html = self.maybe(0.25, self.insert) + self.maybe(0.2, self.comments)
        inner_html = heading + body + trailing_html + self.maybe(0.05, self.footer)
        return self.maybe(0.9, lambda: self.part("article", inner_html)) or inner_html

    def page(self) -> str:
        title = self.words(10, 2).capitalize()
        site = self.words(2)
        logo = self.rng.choice(_LOGO_TEMPLATES)
        header = (
            logo.format(site) + self.maybe(0.3, self.blurb) + self.maybe(0.6, self.menu)
        )
        top = [
            self.maybe(0.7, lambda: self.part("header", header)),
            self.maybe(0.6, self.menu),
        ]
        top += [self.maybe(0.4, self.notice), self.maybe(0.4, self.advert)]
        main_column = self.maybe(0.2, self.menu) + self.article(title)
        main_column += self.maybe(0.3, self.insert) + self.maybe(0.5, self.comments)
        columns = [
            self.maybe(0.4, lambda: self.part("frame", main_column)) or main_column
        ]
        columns.insert(self.rng.randint(0, 1), self.maybe(0.6, self.sidebar))
        self.rng.shuffle(top)
        body = self.maybe(0.15, lambda: self.table("".join(top), columns))
        body = body or self.flow(top, columns)
        wrapper = self.rng.choice(
            ("{}",) * 5 + ("<div>{}</div>",) * 3 + ("<form>{}</form>",)
        )
        head = self.rng.choice((title, f"{title} | {site}", f"{site}: {title}", site))
        return f"<html><head><title>{head}</title></head><body>{wrapper.format(body)}</body></html>"

    def flow(self, top: list[str], columns: list[str]) -> str:
        content = self.maybe(
            0.5, lambda: self.part("frame", "".join(columns))
        ) or "".join(columns)
        return (
            "".join(top)
            + content
            + self.maybe(0.85, self.footer)
            + self.maybe(0.2, self.notice)
        )

    def table(self, top: str, columns: list[str]) -> str:
        content_row = [
            self.maybe(0.6, self.links),
            *columns,
            self.maybe(0.4, self.blurb),
        ]
        top = self.rng.choice((top, self.words(4)))
        rows = [[top], content_row, [self.maybe(0.8, self.small_print)]]
        cells = ("".join(f"<td>{cell}</td>" for cell in row if cell) for row in rows)
        return f"<table><tr>{'</tr><tr>'.join(cells)}</tr></table>"


def sample_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield an ``(html, main_text)`` pair for each synthetic page."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        builder = _PageBuilder(rng)
        yield builder.page(), "\n".join(builder.main_text)
