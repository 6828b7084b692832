"""Default training data for the block classifier: synthetic pages whose main text is known by construction.

The classifier ignores the text of a block, so the pages use only two placeholder words. They vary the features it
does use: paragraph lengths, the boilerplate sections around the article, and whether sections are identified by
semantic tags, by CSS classes or not at all.
"""

from random import Random

_MAIN_WORD, _FRAME_WORD = "story", "frame"

# Maps each page section to its (semantic tag, CSS class).
_PAGE_SECTIONS = {
    "advert": ("div", "ad"),
    "article": ("article", "post"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "share": ("div", "share"),
    "sidebar": ("aside", "sidebar"),
    "teasers": ("section", "more"),
    "wrapper": ("main", "content"),
}


def generate_synthetic_pages(
    num_pages: int = 800, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate `(html, main_text)` pairs for training."""
    rng = Random(seed)
    return [
        _SyntheticPage(rng, ("tags", "classes", "bare", "bare")[i % 4]).page()
        for i in range(num_pages)
    ]


class _SyntheticPage:
    def __init__(self, rng: Random, markup: str):
        self._random = rng
        self._markup = markup
        self._main_blocks = []

    def page(self) -> tuple[str, str]:
        header_html = self._some(0.7, "notice", "header", "menu", "advert")
        content = self._part("article", self._article()) + self._some(
            0.5, "share", "comments", "sidebar", "form"
        )
        content += self._some(0.2, "teasers")
        if self._random.random() < 0.4:
            content = self._part("wrapper", content)
        return (
            f"<body>{header_html}{content}{self._some(0.9, 'footer')}</body>",
            "\n\n".join(self._main_blocks),
        )

    def _part(self, section: str, inner_html: str, always_named: bool = False) -> str:
        tag, class_name = _PAGE_SECTIONS[section]
        is_named = (
            always_named
            or section in ("article", "wrapper")
            or self._random.random() < 0.85
        )
        if self._markup == "bare" or not is_named:
            return f"<div>{inner_html}</div>"
        tag = tag if self._markup == "tags" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _article(self) -> str:
        rng = self._random
        paragraph_tag = "p" if rng.random() < 0.85 else "div"
        title = self._main("h1", rng.randint(1, 14)) if rng.random() < 0.9 else ""
        blocks = [title if rng.random() < 0.7 else f"<div>{title}</div>"]
        for _ in range(rng.choice((1, 2, 3, 5, 8, 12, 20))):
            draw = rng.random()
            if draw < 0.08:
                blocks.append(self._main("h2", rng.randint(1, 8)))
            elif draw < 0.14:
                blocks.append(
                    f"<ul>{''.join(self._main('li', rng.randint(1, 15)) for _ in range(3))}</ul>"
                )
            elif draw < 0.2:
                section = rng.choice(("advert", "share"))
                blocks.append(
                    self._part(section, self._frame(section), always_named=True)
                )
            elif draw < 0.24:
                blocks.append(
                    self._main("p", num_words := rng.randint(1, 8), linked=num_words)
                )
            blocks.append(
                self._main(paragraph_tag, round(rng.lognormvariate(3.3, 1.1)) + 1)
            )
        if self._markup == "bare" and rng.random() < 0.3:
            blocks.insert(rng.choice((0, len(blocks))), self._frame("menu"))
        elif rng.random() < 0.2:
            blocks.insert(
                rng.choice((0, len(blocks))), f"<div>{self._frame('menu')}</div>"
            )
        return "".join(blocks)

    def _main(self, tag: str, num_words: int, linked: int = 0) -> str:
        self._main_blocks.append(" ".join([_MAIN_WORD] * num_words))
        if not linked and self._random.random() < 0.25:
            linked = min(self._random.randint(1, 5), num_words // 2)
        return self._block(tag, num_words, linked, _MAIN_WORD)

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._part(name, self._frame(name))
            for name in sections
            if self._random.random() < probability
        )

    def _frame(self, section: str) -> str:
        randint, block = self._random.randint, self._block
        text_tag = self._random.choice(("p", "span"))
        match section:
            case "menu" | "share":
                return self._links(randint(3, 8), 2)
            case "header":
                return block(
                    self._random.choice(("h1", "div")), 2, randint(0, 1) * 2
                ) + block(text_tag, randint(2, 9))
            case "notice":
                return block(text_tag, randint(8, 40), randint(0, 3))
            case "advert":
                return block(
                    text_tag,
                    num_words := randint(2, 20),
                    self._random.choice((0, 2, num_words)),
                )
            case "sidebar":
                return (
                    block("h3", randint(1, 4))
                    + self._links(randint(2, 6), 9)
                    + block("p", randint(5, 35))
                )
            case "form":
                return block(text_tag, randint(4, 20)) + block("label", randint(1, 3))
            case "teasers":
                tag = "div" if self._markup == "bare" else "article"
                teasers = [
                    block("h3", 4, 4) + block("p", randint(5, 20))
                    for _ in range(randint(2, 4))
                ]
                return "".join(f"<{tag}>{teaser}</{tag}>" for teaser in teasers)
            case "comments":
                replies = [
                    block("div", randint(2, 6), 1) + block("p", randint(2, 60))
                    for _ in range(randint(1, 5))
                ]
                return block("h3", randint(1, 3)) + "".join(
                    f"<div>{reply}</div>" for reply in replies
                )
            case _:
                return self._links(randint(0, 5), 3) + block(
                    text_tag, randint(3, 25), randint(0, 2)
                )

    def _links(self, num_links: int, max_words: int) -> str:
        word_counts = [self._random.randint(1, max_words) for _ in range(num_links)]
        tag = self._random.choice(("li", "span"))
        return f"<ul>{''.join(self._block(tag, num_words, num_words) for num_words in word_counts)}</ul>"

    @staticmethod
    def _block(
        tag: str, num_words: int, linked: int = 0, word: str = _FRAME_WORD
    ) -> str:
        return f'<{tag}>{f"{word} " * (num_words - linked)}<a href="/">{f"{word} " * linked}</a></{tag}>'
