"""Labelled web pages for training the page extractor.

Pages are put together at random from the parts that sites are made of.  Elements of
the main text carry the attribute ``data-main``; everything else is boilerplate.  The
words are made up: the extractor must tell blocks apart by their place and shape.
"""

from __future__ import annotations

import random

#: Elements that hold an article, as opening and closing tags.
ARTICLES = (
    ("<article>", "</article>"), ("<article class='post'>", "</article>"),
    ("<article><header data-main><h1>{title}</h1></header>", "</article>"),
    ("<main>", "</main>"), ("<main id='main'><article>", "</article></main>"),
    ("<main class='content'><div class='wrapper'>", "</div></main>"),
    ("<div class='content'>", "</div>"), ("<div id='content'><div class='post'>", "</div></div>"),
    ("<div class='article-body'>", "</div>"), ("<div class='entry-content'>", "</div>"),
    ("<div class='post-body text'>", "</div>"), ("<section class='story'>", "</section>"),
    ("<section itemprop='articleBody'>", "</section>"), ("<div id='main'>", "</div>"),
    ("<table><tr><td class='body'>", "</td></tr></table>"), ("<div>", "</div>"),
    ("<div id='page'><div id='article'>", "</div></div>"), ("<div role='main'>", "</div>"),
)

#: Blocks of an article; {text} is a paragraph, {short} a few words.
PARAGRAPHS = (
    "<p data-main>{text}</p>", "<p data-main>{text}</p>", "<p data-main>{text}</p>", "<p data-main>{short}</p>",
    "<p data-main><b>{text}</b></p>", "<p data-main>{text} <a href='/x'>{short}</a> {text}</p>",
    "<h2 data-main>{short}</h2><p data-main>{text}</p>", "<h3 data-main>{short}</h3>",
    "<ul data-main><li>{text}</li><li>{short}</li><li>{short}</li></ul>", "<ol data-main><li>{text}</li></ol>",
    "<blockquote data-main><p>{text}</p></blockquote>", "<pre data-main>{text}</pre>",
    "<div data-main>{text}</div>", "<figure data-main><figcaption>{short}</figcaption></figure>",
    "<table data-main><tr><th>{short}</th><td>{short}</td></tr></table>",
)

#: Parts that may stand before, inside and after an article.
BEFORE = (
    "<nav><ul>{links}</ul></nav>", "<nav class='menu'>{inline}</nav>", "<header><h1>{short}</h1><p>{short}</p></header>",
    "<header class='site-header'><a href='/'>{short}</a><ul>{links}</ul></header>", "<div id='header'>{short}</div>",
    "<div class='header'><p>{text}</p></div>", "<ul class='menu nav'>{links}</ul>", "<div class='navbar'>{inline}</div>",
    "<div class='breadcrumb breadcrumbs'>{inline}</div>", "<div id='navigation'><ul>{links}</ul></div>",
    "<div class='top-bar banner'>{short}</div>", "<div role='navigation'>{inline}</div>", "<div role='banner'>{short}</div>",
)
INSIDE = (
    "<div class='ad'>{text}</div>", "<div class='ads advert advertisement'>{short}</div>", "<div class='adsbygoogle'>{short}</div>",
    "<div class='sponsored promo'><p>{text}</p></div>", "<aside><h3>{short}</h3><p>{text}</p></aside>",
    "<aside class='sidebar'><ul>{links}</ul></aside>", "<div id='sidebar' class='widget'><p>{text}</p></div>",
    "<div class='cookie cookies notice'><p>{text}</p><button>{short}</button></div>",
    "<div class='cookie-banner consent'>{text}</div>", "<div class='notice alert'>{text}</div>", "<div role='alert'>{text}</div>",
    "<div class='gdpr privacy popup modal overlay'><p>{text}</p></div>", "<div class='paywall subscribe'><p>{text}</p></div>",
    "<form><label>{short}</label><p>{text}</p><button>{short}</button></form>",
    "<form class='newsletter signup search'><p>{text}</p><select><option>{short}</option></select></form>",
    "<div class='share social'>{inline}</div>", "<div class='related recommended more'><h3>{short}</h3><ul>{links}</ul></div>",
    "<div class='newsletter'><p>{text}</p></div>", "<div role='complementary'><p>{text}</p></div>",
    "<div class='tags'>{inline}</div>", "<dialog><p>{text}</p></dialog>", "<noscript><p>{text}</p></noscript>",
)
AFTER = (
    "<section class='comments'><h2>{short}</h2><article class='comment'><p>{text}</p></article></section>",
    "<div id='comments'><div class='comment'><p>{text}</p><p>{text}</p></div></div>", "<ol class='comment-list'><li>{text}</li></ol>",
    "<div class='comments'><p>{text}</p><div class='reply'>{text}</div></div>", "<div id='disqus_thread' class='discussion'><p>{text}</p></div>",
    "<footer>&copy; {short} &middot; {text}</footer>", "<footer><p>{text}</p><ul>{links}</ul></footer>",
    "<div id='footer'><p>&copy; {text}</p></div>", "<div class='footer site-footer'>{text}</div>",
    "<div class='copyright legal'>{text}</div>", "<div role='contentinfo'>{text}</div>",
)

_SYLLABLES = "an de er in la mo ne or ta ti us we".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    """Prose, lists without full stops, capitals or marks: text alone must not decide."""
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    style = rng.random()
    if style < 0.1:
        return "!! ".join(words).upper()
    if style < 0.2:
        return "*** ".join(words)
    return " ".join(words).capitalize() + ("." if style < 0.8 else "")


def labelled_page(seed: int) -> str:
    """One page with its main text marked; the same seed gives the same page."""
    rng = random.Random(seed)
    short = lambda: _words(rng, 1, 6)

    def filled(part: str) -> str:
        while "{" in part:
            at = part.index("{")
            end = part.index("}", at)
            part = part[:at] + {
                "text": lambda: _words(rng, 1, 8) if rng.random() < 0.3 else _words(rng, 8, 90),
                "title": short, "short": short,
                "links": lambda: "".join(f"<li><a href='/{i}'>{short()}</a></li>" for i in range(rng.randint(2, 6))),
                "inline": lambda: " | ".join(f"<a href='/{i}'>{short()}</a>" for i in range(rng.randint(2, 6))),
            }[part[at + 1:end]]() + part[end + 1:]
        return part

    some = lambda parts, most: [filled(p) for p in rng.sample(parts, rng.randint(0, most))]
    start, stop = rng.choice(ARTICLES)
    body = [filled(rng.choice(PARAGRAPHS)) for _ in range(rng.randint(1, 12))]
    if rng.random() < 0.7 and "{title}" not in start:
        body.insert(0, filled("<h1 data-main>{title}</h1>"))
    for part in some(INSIDE, 2) + (some(AFTER[:5], 1) if rng.random() < 0.3 else []):
        body.insert(rng.randint(1, len(body)), part)
    outside = some(INSIDE, 2)
    cut = rng.randint(0, len(outside))
    return "".join(["<html><body>", *some(BEFORE, 3), *outside[:cut], filled(start), *body, stop,
                    *outside[cut:], *some(AFTER, 3), "</body></html>"])
