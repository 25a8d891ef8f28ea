"""Made-up web pages whose blocks are labelled, to train the block labeller on.

Layout, names of containers and words are drawn at random, so what a model can
learn is what they have in common with real pages: which parts a page has.
"""

from __future__ import annotations

import random

MAIN = ["<article>", "<main>", "<article class={}>", "<div class={}>", "<section id={}>", "<div id={}>", "<main><article>", "<main id={}><div class={}>"]
MAIN_NAMES = "content article post entry story body text main article-body post-content entry-content page-content".split()
WRAPS = ["", "", "<div>", "<div class=wrap>", "<div id=page>", "<div class=container><div class=row>"]
#: Parts around the article: containers, and words that are typical of them.
PARTS = {
    "menu": (["<nav>", "<div class=menu>", "<ul class=nav>", "<div id=navigation>", "<nav class=breadcrumb>", "<div role=navigation>"], "home about contact products news archive login search"),
    "header": (["<header>", "<div id=header>", "<div class=masthead>", "<div class=top-bar>"], "welcome daily site official"),
    "footer": (["<footer>", "<div id=footer>", "<div class=site-footer>", "<div role=contentinfo>"], "© copyright · rights reserved privacy terms imprint"),
    "sidebar": (["<aside>", "<div class=sidebar>", "<div id=side>", "<div class=related>", "<div class=widget>", "<aside class=links>"], "related popular recent more tags"),
    "notice": (["<div class=cookie>", "<div class=notice>", "<div id=consent>", "<div class=cookie-banner>", "<div class=alert>", "<div role=dialog>", "<div class=popup>"], "cookies accept consent we use settings"),
    "advert": (["<div class=ad>", "<div class=ads>", "<div id=advert>", "<div class=sponsored>", "<div class=promo>", "<aside class=ad>", "<div class=advertisement>", "<div class=banner>"], "buy now sale sponsored offer"),
    "form": (["<form>", "<form class=search>", "<form id=subscribe>", "<div class=newsletter><form>"], "email subscribe send name search"),
    "comments": (["<section class=comments>", "<div id=comments>", "<div class=comment>", "<ol class=comment-list>", "<section id=comments><article class=comment>", "<div class=responses>", "<div class=discussion>"], "reply says great thanks comment"),
    "share": (["<div class=share>", "<div class=social>", "<ul class=tags>", "<div class=pagination>", "<div class=author-bio>"], "share tweet next previous"),
}

#: What these parts say on pages whose containers have no telling names.
PHRASES = {
    "menu": ["Home", "About us", "Contact", "News", "Products", "Archive", "Blog", "Login", "Help", "Start", "Kontakt", "Accueil", "Inicio"],
    "header": ["Welcome to our site", "The official site", "Daily news", "Skip to content"],
    "footer": ["© {year} {name}", "© {year} {name}. All rights reserved.", "Copyright {year} {name}", "All rights reserved.", "Privacy policy", "Terms of use", "Imprint", "Impressum"],
    "sidebar": ["Related articles", "Related", "Most read", "Popular posts", "Recent posts", "Read more", "See also", "Tags"],
    "notice": ["We use cookies", "This site uses cookies to {name}.", "We use cookies to {name}. Accept or change settings.", "Accept", "Accept all cookies", "I agree"],
    "advert": ["Advertisement", "Sponsored", "Advertisement: {name}", "Sponsored by {name}", "Buy now", "Anzeige", "Publicité"],
    "form": ["Subscribe", "Subscribe to our newsletter", "Sign up for our newsletter", "Sign up for the {name} newsletter", "Your email", "Search", "Send", "Name"],
    "comments": ["{name} says: {talk}", "{name} says: thanks, {talk}", "{name} wrote: {talk}", "{name} says: great {talk}", "Reply"],
    "share": ["Share", "Tweet", "Share this", "Share on {name}", "Print", "Previous", "Next"],
}
#: Words that articles and the parts around them have in common.
SHARED = "a all and at by for from in is it more of on our the this to us was we with your der die und in zu de la le et el y en news name site articles use read start see home help change print".split()
COMMENTS = ["Comments", "{n} comments", "Leave a comment", "Leave a reply", "Responses"]
PLAIN = ["<div>", "<div>", "<div class={}>", "<section>", "<table><tr><td>", "<div><div>"]


def close(opened: str) -> str:
    return "".join(f"</{x.split()[0].rstrip('>')}>" for x in reversed(opened.split("<")[1:]))


def sample_page(rng: random.Random, plain: bool = False) -> tuple[str, set[str]]:
    """A page, and the texts of its article's blocks. Every such text is its own.

    The containers of a ``plain`` page have no telling names, so only its words,
    links and order say what is what.
    """
    made = 0
    sounds = [rng.choice("bcdfghklmnprstvwzñçß") + rng.choice("aeiouéèäöüóí") + rng.choice(["", "n", "r", "s", "nt"]) for _ in range(30)]

    def words(n: int, typical: str = "") -> str:
        nonlocal made
        made += 1
        own = [rng.choice(SHARED) if plain and rng.random() < 0.3 else "".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(n)]
        if typical and rng.random() < 0.6:
            own[: rng.randint(1, 4)] = rng.sample(typical.split(), k=min(3, len(typical.split())))
        return " ".join([*own, f"q{made}."])

    def plain_part(kind: str) -> str:
        name = lambda n: " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(n))
        said = rng.choices(PHRASES[kind], k=rng.choice([1, 1, 2, 3, 6]))
        if kind == "comments":
            said.insert(0, rng.choice(COMMENTS))
        said = [x.format(name=name(rng.randint(1, 3)).title(), talk=name(rng.randint(2, 30)), year=rng.randint(1998, 2030), n=rng.randint(1, 99)) for x in said]
        linked = kind in ("menu", "share") and rng.random() < 0.8
        form = rng.choice(["<div>{}</div>", "<p>{}</p>", "<li>{}</li>", "<td>{}</td>"]).format("<a href=/x>{}</a>" if linked else "{}")
        out = [form.format(x) for x in said]
        if kind == "sidebar":
            out[1:] = [f"<li><a href=/x>{name(rng.randint(2, 8))}</a></li>" for _ in range(rng.randint(1, 6))]
        inner = "".join(out)
        inner = f"<table><tr>{inner}</tr></table>" if "<td>" in inner else inner
        box = rng.choice(PLAIN).format(name(1))
        return f"{box}{inner}{close(box)}" if len(said) > 1 or rng.random() < 0.7 else inner

    def part(kind: str) -> str:
        if plain and rng.random() < 0.8:
            return plain_part(kind)
        boxes, typical = PARTS[kind]
        box, out = rng.choice(boxes), []
        for _ in range(rng.choice([1, 1, 2, 4, 8])):
            long = kind in ("comments", "advert", "notice", "sidebar") and rng.random() < 0.6
            text = words(rng.randint(4, 60) if long else rng.randint(1, 8), typical)
            form = ["<p>{}</p>", "<div>{}</div>"] if long else ["<li><a href=/x>{}</a></li>", "<a href=/x>{}</a>", "<p>{}</p>", "{}", "<h3>{}</h3>", "<label>{}</label>"]
            out.append(rng.choice(form).format(text))
        inner = "".join(out)
        inner = f"<ul>{inner}</ul>" if "<li>" in inner else inner
        return f"{box}{inner}{close(box)}"

    body, texts = [], set()
    for i in range(rng.choice([1, 2, 3, 5, 8, 14, 40])):
        typical = rng.choice(list(PARTS.values()))[1] if not plain and rng.random() < 0.3 else ""  # an article may use these words as well
        texts.add(text := words(rng.choice([1, 3, 10, 30, 80]), typical))
        form = "<h1>{}</h1>" if not i and rng.random() < 0.8 else rng.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<p><a href=/y>{}</a></p>", "<table><tr><td>{}</td></tr></table>"])
        body.append(form.format(text))
        if rng.random() < (0.15 if plain else 0.06):
            body.append(part(rng.choice(["advert", "sidebar", "share", "form", "notice"])))
    box = rng.choice(PLAIN if plain else MAIN)
    box = box.format(*(rng.sample(sounds if plain else MAIN_NAMES, 2)))
    if rng.random() < 0.15:
        body.append(part("comments"))
    before = [part(k) for k in ("menu", "header", "notice", "advert", "sidebar", "form") if rng.random() < 0.4]
    after = [part(k) for k in ("comments", "share", "sidebar", "advert", "form", "notice", "menu", "footer") if rng.random() < 0.4]
    rng.shuffle(before)
    wrap = rng.choice(WRAPS)
    head = f"<html><head><title>{words(5)}</title></head><body>"
    return head + wrap + "".join([*before, box, *body, close(box), *after]) + close(wrap) + "</body></html>" * (rng.random() < 0.9), texts
