"""Cutting a web page into text blocks with the path of tags above each."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Comments, elements whose content is no text, tags and declarations; what lies between them is text.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements within a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: Elements that end when another of their group begins beside them.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"option"}, {"tr"}, {"td", "th"}]


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def blocks(html: str | None) -> list[Block]:
    """The texts between block tags, in page order, with references decoded and white space made single.

    A path entry is a tag, followed by the words of its class, id and role.
    Unclosed and stray tags, and pages cut off in the middle, are taken as they come.
    """
    html, out, stack, text, linked, in_link, at = html or "", [], [], [], 0, False, 0

    def end_block() -> None:
        nonlocal text, linked
        if text and (words := unescape("".join(text)).split()):
            out.append(Block(tuple(x for _, names in stack for x in names), " ".join(words), linked))
        text, linked = [], 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m["close"]
            elif tag in ("br", "img"):
                text.append(" ")
        elif tag:
            end_block()
            in_link = False
            if m["close"]:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in VOID:
                group = next((g for g in SIBLINGS if tag in g), {"p"} if tag != "p" else set())
                if stack and (stack[-1][0] in group or stack[-1][0] == "p"):
                    stack.pop()
                names = " ".join(a or b or c for a, b, c in NAMED.findall(m["attrs"] or ""))
                stack.append((tag, (tag, *("." + w for w in re.findall(r"[a-z]+", names.lower())))))
    text.append(html[at:])
    end_block()
    return out
