"""Labelled web pages to train the main-text model on.

The pages are composed at random from the parts that sites are made of, with invented words, so
that the model learns from structure. Every block of main text begins with MARK.
"""

from __future__ import annotations

from random import Random

#: Begins a block of main text. It is no character of any text.
MARK = "\x01"

_SYLLABLES = "an be ca do er fi go ha in ja ko li mo ne or pa qui re si tu un va wo xi yo za".split()
#: How sites name the part that holds the article.
_ARTICLE = "content article post entry story text body main single prose article-body post-content entry-content main-content page-content story-body"
#: How sites name everything around it, by kind.
_AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs top-menu main-nav pagination pager toc skip",
    "header": "header masthead site-header top topbar logo branding banner-top",
    "footer": "footer site-footer bottom copyright legal colophon footer-links",
    "aside": "sidebar aside widget related recommended popular trending more-stories side rail secondary",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion banner adsense ad-slot ad-container partner",
    "notice": "notice cookie cookies consent alert popup modal gdpr cookie-banner message paywall disclaimer warning",
    "form": "form newsletter subscribe signup login search search-form contact-form subscription",
    "share": "share social sharing share-buttons follow tags tools toolbar",
    "comments": "comments comment comment-list responses replies reply discussion respond disqus reader-comments user-comments",
}


class _Writer:
    def __init__(self, seed: int) -> None:
        self.r = Random(seed)

    def some(self, least: int, most: int) -> str:
        words = ["".join(self.r.choices(_SYLLABLES, k=self.r.randint(1, 4))) for _ in range(self.r.randint(least, most))]
        return " ".join(words).capitalize()

    def prose(self) -> str:
        count = self.r.choice([1, 1, 2, 3, 5, 8])
        return " ".join(self.some(*self.r.choice([(1, 3), (4, 12), (10, 30)])) + self.r.choice(".....!?") for _ in range(count))

    def named(self, names: str) -> str:
        name = self.r.choice(names.split())
        return f' {self.r.choice(["class", "class", "id"])}="{name}{self.r.choice(["", "", "", " wide", " col-8", "-1"])}"'

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.some(1, 5)}</a>' for i in range(self.r.randint(2, 9))]
        form = self.r.randint(0, 2)
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if form == 0 else (" | " if form == 1 else "</p><p>").join(items).join(("<p>", "</p>"))

    def around(self, kind: str) -> str:
        """A part that is no main text, in its own element, in a named one, or both."""
        own = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind)
        tag = own if own and self.r.random() < 0.6 else self.r.choice(["div", "div", "section", "aside" if kind == "ad" else "div"])
        name = self.named(_AROUND[kind]) if tag != own or self.r.random() < 0.5 else ""
        prose = f"<p>{self.prose()}</p>"
        inside = {
            "nav": self.links,
            "header": lambda: self.r.choice([f"<h1>{self.some(1, 4)}</h1>", f"<a href='/'>{self.some(1, 3)}</a>"]) + self.r.choice(["", self.links(), f"<p>{self.some(3, 8)}</p>"]),
            "footer": lambda: self.r.choice([f"&copy; {self.some(1, 4)} &middot; {self.prose()}", prose, self.links() + prose, f"<p>&copy; 2024 {self.some(1, 3)}</p>"]),
            "aside": lambda: f"<h3>{self.some(1, 4)}</h3>" + self.r.choice([self.links(), prose, prose + prose]),
            "ad": lambda: self.r.choice([self.prose(), prose, f"<a href='/buy'>{self.prose()}</a>", f"<h4>{self.some(2, 5)}</h4>{prose}"]),
            "notice": lambda: self.r.choice([self.prose(), prose]) + self.r.choice(["", f"<button>{self.some(1, 2)}</button>"]),
            "form": lambda: f"<label>{self.some(1, 4)}</label><input name='q'><button>{self.some(1, 2)}</button>" + self.r.choice(["", prose]),
            "share": lambda: self.links(),
            "comments": lambda: f"<h3>{self.some(1, 3)}</h3>" + "".join(
                f"<{t}{self.named('comment comment-body reply')}><b>{self.some(1, 2)}</b><p>{self.prose()}</p></{t}>" for t in self.r.choices(["div", "li", "article"], k=self.r.randint(1, 5))
            ),
        }[kind]()
        return f"<{tag}{name}>{inside}</{tag}>"

    def main_text(self) -> str:
        title = f"<h1>{MARK}{self.some(2, 10)}</h1>"
        parts = [self.r.choice([title, title, f"<header>{title}</header>", ""])]
        for _ in range(self.r.randint(1, 14)):
            kind = self.r.random()
            if kind < 0.72:
                text = self.prose()
                link = f' <a href="/x">{self.some(1, 3)}</a> {self.some(1, 5)}.' if self.r.random() < 0.2 else ""
                parts.append(self.r.choice([f"<p>{MARK}{text}{link}</p>", f"<p>{MARK}{text}{link}</p>", f"<p><b>{MARK}{text}<br>", f"<div>{MARK}{text}</div>"]))
            elif kind < 0.8:
                parts.append(f"<h2>{MARK}{self.some(1, 7)}</h2>")
            elif kind < 0.86:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.some(1, 12)}</li>" for _ in range(self.r.randint(2, 5))) + "</ul>")
            elif kind < 0.9:
                parts.append(self.r.choice([f"<blockquote>{MARK}{self.prose()}</blockquote>", f"<pre>{MARK}{self.some(3, 9)}</pre>", f"<table><tr><td>{MARK}{self.some(1, 4)}</td><td>{MARK}{self.some(1, 4)}</td></tr></table>"]))
            else:
                parts.append(self.around(self.r.choice(["ad", "share", "aside", "form", "notice", "nav"])))
        if self.r.random() < 0.2:
            parts.append(self.around("comments"))
        tag = self.r.choice(["article", "article", "main", "div", "section"])
        name = self.named(_ARTICLE) if tag in ("div", "section") or self.r.random() < 0.4 else ""
        return f"<{tag}{name}>{''.join(parts)}</{tag}>"

    def page(self) -> str:
        before = self.r.sample(["header", "nav", "ad", "notice", "form"], self.r.randint(0, 4))
        after = self.r.sample(["comments", "aside", "ad", "share", "form", "notice", "footer"], self.r.randint(0, 5))
        body = "".join(map(self.around, before)) + self.main_text() + "".join(map(self.around, after))
        if self.r.random() < 0.4:
            body = f"<div{self.named('wrapper page container site layout root app')}>{body}</div>"
        return f"<html><head><title>{self.some(2, 8)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 1000, seed: int = 1) -> list[str]:
    """`count` different pages; the same ones for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
