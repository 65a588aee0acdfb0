"""Labelled pages for fitting the main-text model: common layouts, filled with made-up words.

Each layout part is an HTML fragment with the label of its text: 1 for the main
text, 0 for everything around it.
"""

from __future__ import annotations

import random

SYLLABLES = "ba co de fi gu ha jo ka le mi no pa ro se ti vu".split()

# Containers of main text; %s takes headings, paragraphs and lists.
MAIN = (
    "<article>%s</article>",
    "<main>%s</main>",
    "<main><article>%s</article></main>",
    '<div class="article-body">%s</div>',
    '<div id="content">%s</div>',
    '<div class="post entry-content">%s</div>',
    '<div role="main">%s</div>',
    "<section>%s</section>",
    "<div>%s</div>",
    "%s",
)
# Parts around the main text; %s takes menu items, a sentence or both.
AROUND = (
    "<nav>%s</nav>",
    "<header>%s</header>",
    '<div class="header">%s</div>',
    '<div id="menu" class="nav navigation">%s</div>',
    "<footer>%s</footer>",
    '<div class="footer copyright">%s</div>',
    "<aside>%s</aside>",
    '<div class="sidebar widget">%s</div>',
    '<div class="related recommended links">%s</div>',
    '<div class="ad">%s</div>',
    '<div class="ads advert advertisement banner">%s</div>',
    '<div class="promo sponsored sponsor">%s</div>',
    '<div class="cookie notice consent">%s</div>',
    '<div class="alert message popup modal">%s</div>',
    '<div class="newsletter subscribe signup">%s</div>',
    '<div class="share social breadcrumb breadcrumbs">%s</div>',
    "<form>%s</form>",
    "<form><label>%s</label><select><option>%s</option></select><button>%s</button></form>",
    '<section class="comments">%s</section>',
    '<div id="comments"><div class="comment">%s</div></div>',
    '<ol class="comment-list replies reply">%s</ol>',
)


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize()


def _main_part(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.1:
        return "<ul>" + "".join(f"<li>{_words(rng, 2, 12)}</li>" for _ in range(3)) + "</ul>"
    if kind < 0.2:
        return f"<h2>{_words(rng, 1, 8)}</h2>"
    if kind < 0.25:
        return f"<blockquote>{_words(rng, 4, 30)}.</blockquote>"
    if kind < 0.3:
        return f'<p><a href="#">{_words(rng, 1, 5)}</a></p>'
    return f"<p>{_words(rng, 1, 80)}.</p>"


def _side_text(rng: random.Random) -> str:
    menu = "<ul>" + "".join(f'<li><a href="#">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(1, 6))) + "</ul>"
    return rng.choice((menu, f"{_words(rng, 2, 30)}.", f"<p>{_words(rng, 2, 60)}.</p>", f"&copy; {_words(rng, 2, 12)}."))


def labelled_pages(count: int, seed: int = 7) -> list[list[tuple[str, int]]]:
    """Pages as lists of (fragment, label); joined in order, the fragments are the page's HTML."""
    rng = random.Random(seed)

    def around() -> list[tuple[str, int]]:
        parts = [rng.choice(AROUND) for _ in range(rng.randint(0, 3))]
        return [(part % tuple(_side_text(rng) for _ in range(part.count("%s"))), 0) for part in parts]

    pages = []
    for _ in range(count):
        opening, closing = rng.choice(MAIN).split("%s")
        body: list[tuple[str, int]] = [(opening, 1), (f"<h1>{_words(rng, 2, 12)}</h1>", 1)]
        for _ in range(rng.randint(1, 8)):
            body.append((_main_part(rng), 1))
            if rng.random() < 0.1:
                body += around()
        title = (f"<html><head><title>{_words(rng, 2, 12)}</title></head><body>", 0)
        pages.append([title, *around(), *body, (closing, 1), *around(), ("</body></html>", 0)])
    return pages
