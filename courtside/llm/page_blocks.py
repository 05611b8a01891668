"""Blocks of text in a web page, and what part of the page each belongs to."""

from __future__ import annotations

import html
import re

# What a block belongs to; the last two are text that a page marks as its own.
FURNITURE, LOOSE, MAIN, ARTICLE = range(4)

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|svg|annotation|annotation-xml|textarea|select|iframe|object|title"
#: Elements around a page's text, and those that belong to the text if an article holds them.
AROUND = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header"}
IN_ARTICLE = {"header"}
COMMENTS = {"comment", "comments"}
#: Words in a class or id, and roles, that name such elements.
AROUND_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that go with them in such names, as in "share-buttons"; "share-price" in an article is text.
FIXTURES = set(
    "area bar block body box btn button buttons container content form group icons inner item items link links list outer panel "
    "section signup slot unit wrap wrapper".split()
)
AROUND_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Elements that run on with the text around them, and those that end where the next of their kind begins.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mrow ms msqrt mstyle msub msubsup msup mtext munder semantics".split()
)
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())

TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*)?/>|<({RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|itemprop|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)


def _names_furniture(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if attributes.get("role") in AROUND_ROLES:
        return True
    names = [
        set(re.split(r"[-_\d]+", name)) - {""}
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        if not re.match(r"(no|has|with|without)[-_]", name)
    ]
    if tag in ("html", "body", "main", "article"):
        return tag == "article" and any(name & COMMENTS for name in names)
    if in_article:
        return any(name & (AROUND_NAMES - IN_ARTICLE) and name <= AROUND_NAMES | FIXTURES for name in names)
    return any(name & AROUND_NAMES for name in names)


def blocks(page: str) -> list[tuple[int, int, str]]:
    """Non-empty blocks in page order: what each belongs to, the number of the ``article`` or ``main`` around it, and its text.

    Character references are decoded and white space is folded to one space.
    An ``article`` inside another is part of it.
    """
    found: list[tuple[int, int, str]] = []
    parts: list[str] = []
    depth = {"article": 0, "main": 0}
    opened = {"article": 0, "main": 0}
    leaving: tuple[str, bool] | None = None  # the element around the text that is open, and whether only its names tell so
    inside = at = 0
    seen_article = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            kind = FURNITURE if leaving else ARTICLE if depth["article"] else MAIN if depth["main"] else LOOSE
            found.append((kind, opened["article" if kind == ARTICLE else "main"], text))

    for match in TAG.finditer(page):
        parts.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        closes = bool(match[2])
        if tag not in INLINE:
            end_block()
        if leaving:
            if tag == "article" and not closes and leaving[1] and not seen_article:
                end_block()
                leaving = None  # what holds the first article isn't furniture, whatever its name
            elif tag == leaving[0]:
                inside += -1 if closes or tag in SELF_ENDING else 1
                if inside <= 0:
                    end_block()
                    leaving = None
                    if closes:
                        continue
            if leaving:
                continue
        if closes:
            if tag in depth:
                depth[tag] = max(0, depth[tag] - 1)
            continue
        known = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(match[4])} if match[4].strip(" /") else {}
        by_tag = tag in AROUND and not (depth["article"] and tag in IN_ARTICLE)
        if tag not in VOID and (by_tag or known and _names_furniture(tag, known, depth["article"] > 0)):
            end_block()
            leaving, inside = (tag, not by_tag and not re.search(r"\bcomments?\b", f"{known.get('class')} {known.get('id')}")), 1
        elif tag in depth:
            opened[tag] += not depth[tag]
            depth[tag] += 1
            seen_article |= tag == "article"
    parts.append(page[at:])
    end_block()
    return found
