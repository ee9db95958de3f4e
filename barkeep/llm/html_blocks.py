"""Flat text blocks of an HTML page, with what the block classifier looks at."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:"[^"]*"|'[^']*'|[^"'>])*+)>
    | <[!?/][^>]*(?:>|\Z) | <[a-zA-Z][^>]*(?:>|\Z)""",
    re.VERBOSE | re.DOTALL,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never page text. Those of the first line hide the rest of the page if nothing ends them.
RAW = set("script style noscript template title textarea iframe".split())
HIDDEN = RAW | set("annotation annotation-xml button canvas object select svg".split())
#: Elements that stay inside their block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements that say where their blocks stand; others need not be closed properly.
CONTAINERS = set("article aside body dialog div footer form header main menu nav ol section table ul".split())
FURNITURE = set("aside dialog footer form menu nav".split())
_MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?main\b""", re.IGNORECASE)
#: A class, id or role name marks page furniture if it holds one of these words and otherwise only PLACE_WORDS.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted recommended related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how something stands, not what it is about: `site-footer`, `related-posts`, `ad_slot_2`.
PLACE_WORDS = set(
    "area articles aside bar block body bottom box btn button buttons card cards center column container content div email "
    "fixed form global group header inline inner item items js left letter links list main mobile news outer page panel "
    "policy post posts primary reader readers region right row secondary section side site slot small sticky stories story "
    "sub tag text the thread top unit user users wrap wrapper zone".split()
)


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    n_words: int
    link_density: float
    in_furniture: bool
    in_article: bool


@dataclass(eq=False)
class Container:
    """An open or closed container element; `named` says that only its names (or a form) make it furniture."""

    name: str
    parent: Container | None
    furniture: bool = False
    named: bool = False
    article: bool = False
    is_main: bool = False
    free: bool = False  # encloses the page's main part, so its names do not count
    in_furniture: bool = False
    in_named: bool = False
    n_words: int = 0


def read_blocks(page: str) -> list[Block]:
    """Cut a page into its non-empty text blocks, in page order. Broken markup never fails."""
    blocks: list[tuple[Block, Container]] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    open_elements = [Container("", None)]
    containers = open_elements[:]

    def end_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            density = min(1.0, linked / len(words))
            blocks.append((Block(" ".join(words), len(words), density, False, False), open_elements[-1]))
        parts.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = html.unescape(page[at : tag.start() if tag else len(page)])
        parts.append(text)
        linked += len(text.split()) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name, closes = (tag["name"] or "").lower(), bool(tag["close"])
        if not name:
            continue
        if name in HIDDEN and not closes and not tag["rest"].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page) if name in RAW else at
        elif name == "a":
            in_link = not closes
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_block()
            in_link = False
            if name in CONTAINERS:
                _move(open_elements, containers, name, closes, tag["rest"])
    end_block()
    _place(blocks, containers)
    return [block for block, _ in blocks]


def _move(open_elements: list[Container], containers: list[Container], name: str, closes: bool, rest: str) -> None:
    """Enter or leave a container; a closing tag without its opening one changes nothing."""
    if closes:
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].name == name:
                del open_elements[depth:]
                break
        return
    parent = open_elements[-1]
    names = " ".join(label.strip("\"'") for label in _LABELS.findall(rest)).split() if rest else []
    article = parent.article or name in ("article", "main") or any("main" in _words(n) for n in names)
    furniture = (name in FURNITURE and name != "form") or (name == "header" and not parent.article)
    named = name != "body" and (name == "form" or any(map(_names_furniture, names)))
    is_main = name == "main" or bool(rest and _MAIN_ROLE.search(rest))
    open_elements.append(Container(name, parent, furniture, named, article, is_main))
    containers.append(open_elements[-1])


@lru_cache(maxsize=10_000)
def _words(name: str) -> frozenset[str]:
    """The lower-case words of a class name such as `site-footer`, `ad_slot` or `relatedPosts`."""
    return frozenset(word.lower() for word in _WORD.findall(name))


def _names_furniture(name: str) -> bool:
    words = _words(name)
    return bool(words & FURNITURE_NAMES) and words <= FURNITURE_NAMES | PLACE_WORDS


def _place(blocks: list[tuple[Block, Container]], containers: list[Container]) -> None:
    """Say of each block whether it stands in furniture and in an article.

    Names such as `has-sidebar` do not count on what encloses a main element, or the longest article if that would
    be lost and has more words than the articles that stay. Articles that are named as furniture, such as comments,
    are passed over unless nothing else is left.
    """
    for container in containers:
        if container.is_main:
            _free(container)
    _settle(blocks, containers)
    articles = [c for c in containers if c.name == "article"]
    if articles and any(b.in_furniture for b, _ in blocks):
        for block, container in blocks:
            container.n_words += block.n_words
        for container in reversed(containers):
            if container.parent:
                container.parent.n_words += container.n_words
        kept = sum(b.n_words for b, _ in blocks if b.in_article and not b.in_furniture)
        lost = [c for c in articles if c.in_named and not c.in_furniture]
        lost = [c for c in lost if not c.named] or ([] if kept else lost)
        longest = max(lost, key=lambda c: c.n_words, default=None)
        if longest and longest.n_words > kept:
            _free(longest)
            _settle(blocks, containers)


def _free(container: Container | None) -> None:
    while container and not container.free:
        container.free = True
        container = container.parent


def _settle(blocks: list[tuple[Block, Container]], containers: list[Container]) -> None:
    """Pass furniture on to what it encloses; a container stands after the one around it."""
    for at in containers:
        at.in_furniture = at.furniture or bool(at.parent and at.parent.in_furniture)
        at.in_named = (at.named and not at.free) or bool(at.parent and at.parent.in_named)
    for block, at in blocks:
        block.in_furniture, block.in_article = at.in_furniture or at.in_named, at.article
