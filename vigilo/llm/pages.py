"""Main text of web pages, from templates deduced for each host.

The tokens of a page are its elements, named by their path of tags, and its blocks of text at their place. Over the pages
of a host, tokens with the same occurrence vector (how often each page has them) form an equivalence class; a class that
most pages have belongs to the template. The template's elements are nested by their paths, and the innermost one that
holds all text outside the template is the slot of the article. A page's text is what stands in that slot, without the
template's texts and without parts whose tag or class says that they are something else.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.staging import staged
from vigilo.sources.tables import read_table

FEW_PAGES = 5  # hosts with fewer pages use the template of all pages
TEMPLATE_SHARE = 0.5  # of a host's pages that have a class of the template
ALL_HOSTS = "*"
ELEMENT = 0  # stands for the text of a token that is an element

# Quotes count only after an equals sign; without their partner they are characters like others.
_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?|["'])*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-z][a-z0-9-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
                    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CHROME_TAGS = {"head", "nav", "header", "footer", "aside", "button", "select", "textarea", "iframe", "dialog", "menu"}
_CHROME_NAMES = re.compile(r"ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|cookies?|consent|notice|"
                           r"popup|modal|comments?|disqus|share|social|related|newsletter|subscribe|login|search|pagination", re.IGNORECASE)
# Words that leave the meaning of such a name as it is: "related-posts" is none of the article, "related-work" may be.
_LAYOUT_NAMES = re.compile(r"site|main|top|bottom|left|right|box|bar|side|wrap\w*|container|content|section|lists?|items?|links?|posts|articles|"
                           r"widgets?|area|blocks?|panel|inner|outer|form|icons?|buttons?|primary|secondary|global|group|row|col\w*|slot|unit|\d*", re.IGNORECASE)
_OWN_NAMES = re.compile(r"post|article|entry|page", re.IGNORECASE)  # with these, a header or footer is the article's own
_TEXT_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}  # their ids are anchors
_REPEATED = re.compile(r"/(?:p|li|td|h\d)(?:\.|/|$)")
_WRAPPERS = {"html", "body", "main", "article"}  # hold the article, whatever they are called
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
_CLOSED_BY = {"p": {"p", "div", "ul", "ol", "table", "section", "article", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"},
              "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
              "option": {"option"}}


class Element:
    __slots__ = ("tag", "path", "parent", "named", "chars", "articles", "chrome", "owned")

    def __init__(self, tag: str, path: str, parent: Element | None, named: bool):
        self.tag, self.path, self.parent, self.named = tag, path, parent, named
        self.chars, self.articles, self.chrome = 0, int(tag in ("main", "article")), False
        self.owned = False  # stands in an article


def _is_chrome_name(name: str) -> bool:
    words = re.split(r"[_-]+", name)
    if _CHROME_NAMES.fullmatch("".join(words)):
        return True
    chrome = [word for word in words if _CHROME_NAMES.fullmatch(word)]
    own = not {word.lower() for word in chrome} & {"header", "footer", "banner"}
    return bool(chrome) and all(word in chrome or _LAYOUT_NAMES.fullmatch(word) or own and _OWN_NAMES.fullmatch(word) for word in words)


def _open(stack: list[Element], tag: str, attributes: str) -> Element:
    for k in range(len(stack) - 1, 0, -1):
        if tag in _CLOSED_BY.get(stack[k].tag, ()):
            del stack[k:]
            break
        if stack[k].tag not in _INLINE:
            break
    given = [(kind.lower(), (a or b or c).split()) for kind, a, b, c in _NAMED.findall(attributes)] if "=" in attributes else []
    names = [name.replace("/", "_") for _, held in given for name in held]
    named = tag == "form" or tag not in _WRAPPERS and any(
        _is_chrome_name(name) for kind, held in given if kind != "id" or tag not in _TEXT_TAGS for name in held)
    stack.append(Element(tag, f"{stack[-1].path}/{tag}{''.join('.' + name for name in names)}", stack[-1], named))
    return stack[-1]


def blocks(page: str) -> list[tuple[Element | None, Element, str]]:
    """The elements of a page as they open, and its blocks of text with the element that each begins in.

    Inline elements belong to the block around them; any other tag ends the block. An element is chrome by its tag, or by
    its names unless it holds most of the page's text and every article, and so is all inside it. A form counts by the
    latter rule, as some pages stand in one as a whole, and the header of an article is a part of it.
    """
    made = [Element("", "", None, False)]
    read = list(_read(page, made))
    for _, element, text in read:
        element.chars += len(text)
    for element in made[1:]:
        element.owned = element.tag in ("main", "article") or element.parent.owned
    chrome = {element for element in made if element.tag in _CHROME_TAGS and not (element.tag == "header" and element.owned)}
    for element in reversed(made[1:]):
        if element not in chrome:
            element.parent.chars += element.chars
            element.parent.articles += element.articles
    for element in made[1:]:
        element.chrome = (element.parent.chrome or element in chrome
                          or element.named and (2 * element.chars <= made[0].chars or element.articles < made[0].articles))
    return read


def _read(page: str, made: list[Element]) -> Iterator[tuple[Element | None, Element, str]]:
    stack = made[:1]
    held: list[str] = []
    holder, at = stack[0], 0

    def flush():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        return text

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            if not held:
                holder = stack[-1]
            held.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE and held and (text := flush()):
            yield None, holder, text
        if token[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID:
            made.append(_open(stack, tag, token[4]))
            if tag not in _INLINE:
                yield stack[-1], stack[-1], ""
    if at < len(page):
        if not held:
            holder = stack[-1]
        held.append(page[at:])
    if held and (text := flush()):
        yield None, holder, text


def _host(url: str | None) -> str:
    found = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\s]*)", url or "", re.IGNORECASE)
    return found[1].rpartition("@")[2].lower() if found else ""


def _token(path: str, text: str) -> int:
    """A number for a block of text at its place."""
    return int.from_bytes(hashlib.blake2b(f"{path} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and token: pages that have it, a sum that tells occurrence vectors apart, and its text that isn't chrome.

    Tokens are elements, with all text inside them, and blocks of text. The root, an empty path, is on every page.
    """
    for batch in batches:
        seen: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
        for page_id, url, page in zip(batch["page_id"], batch["url"], batch["html"]):
            times, chars = defaultdict(int, {("", ELEMENT): 1}), defaultdict(int)
            inside: dict[str, int] = defaultdict(int)
            for opened, element, text in blocks(page or ""):
                if opened:
                    times[element.path, ELEMENT] += 1
                elif not element.chrome:
                    token = element.path, _token(element.path, text)
                    times[token] += 1
                    chars[token] += len(text)
                    inside[element.path] += len(text)
            for path, size in inside.items():
                for holder in _holders(path):
                    chars[holder, ELEMENT] += size
            host = _host(url)
            for token, count in times.items():
                mark = zlib.crc32(f"{page_id} {count}".encode())
                for key in ((host, *token), (ALL_HOSTS, *token)):
                    sums = seen[key]
                    sums[0] += 1
                    sums[1] += mark
                    sums[2] += chars[token]
        yield pd.DataFrame([(*key, *sums) for key, sums in seen.items()], columns=["host", "path", "text", "pages", "vector", "chars"])


def _holders(path: str) -> Iterator[str]:
    """An element's path and those of all elements around it, up to the root."""
    while path:
        yield path
        path = path.rpartition("/")[0]
    yield ""


def template_classes(pages: DataFrame) -> DataFrame:
    """Per host, the equivalence classes of tokens that enough of its pages have: `host`, `held` pages and `tokens`."""
    surveyed = staged(pages.mapInPandas(_survey, "host string, path string, text long, pages long, vector long, chars long")
                      .groupBy("host", "path", "text")
                      .agg(F.sum("pages").alias("pages"), F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector"),
                           F.sum("chars").alias("chars"))
                      .where(f"pages > 1 OR text = {ELEMENT}"), "page_tokens")
    hosts = surveyed.where("path = ''").where(F.col("text") == ELEMENT).select("host", F.col("pages").alias("held"))
    return (surveyed.join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("held"))
            .groupBy("host", "held", "pages", "vector").agg(F.collect_list(F.struct("path", "text", "chars")).alias("tokens")))


def _text_inside(classes: list[list[tuple[str, int, int]]], without: Collection[int] | None) -> dict[str, int]:
    """Length of the text in each element, without the given blocks or, for None, without any that a class holds."""
    inside = {path: chars for tokens in classes for path, text, chars in tokens if text == ELEMENT}
    for tokens in classes:
        for path, text, chars in tokens:
            if text != ELEMENT and (without is None or text in without):
                for holder in _holders(path):
                    if holder in inside:
                        inside[holder] -= chars
    return inside


def repeated_texts(classes: list[list[tuple[str, int, int]]]) -> set[int]:
    """The template's blocks of text. Where other text stands in the same elements, a repeated line belongs to the content."""
    left = _text_inside(classes, None)
    return {text for tokens in classes for path, text, _ in tokens
            if text != ELEMENT and not left[next(h for h in _holders(path) if h in left)]}


def main_slot(classes: list[list[tuple[str, int, int]]]) -> str:
    """The path of the template's element that holds the article; empty if the pages have no common one.

    Tokens are path, text and length. An element whose vector no other token shares, such as
    paragraphs, repeats with the content and is no part of the frame.
    """
    inside = _text_inside(classes, repeated_texts(classes))
    frame = {path for tokens in classes if len(tokens) > 1 for path, text, _ in tokens
             if text == ELEMENT and path and not _REPEATED.search(path)}
    slot = ""
    while True:
        best = max((p for p in frame if p.rpartition("/")[0] == slot), key=lambda p: (inside[p], p), default=None)
        if best is None or inside[best] < inside[slot] or not inside[slot]:
            return slot
        slot = best


def main_text(page: str, slot: str, template: Collection[int] = ()) -> str:
    """The blocks in the slot, or in the whole page if it lacks the slot, one a line.

    Blocks of the template are left out, unless the page has no others.
    """
    texts, has_slot = [], False
    for opened, element, text in blocks(page):
        within = element.path == slot or element.path.startswith(slot + "/")
        has_slot |= within
        if not opened and not element.chrome:
            texts.append((within, text, bool(template) and _token(element.path, text) in template))
    held = [(text, repeated) for within, text, repeated in texts if within or not has_slot]
    return "\n".join([text for text, repeated in held if not repeated] or [text for text, _ in held])


def _template(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The slot and the repeated texts of one host."""
    classes = [[(t["path"], t["text"], t["chars"]) for t in tokens] for tokens in rows["tokens"]]
    return pd.DataFrame({"host": key, "slot": main_slot(classes), "repeated": [sorted(repeated_texts(classes))], "pages": rows["held"].max()})


def page_texts(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, the main text and its length for every row. A null page has an empty text.

    Pages without a url share a host of their own. Repeated rows give repeated rows.
    """
    pages = pages.select("page_id", "url", "html")
    templates = staged(template_classes(pages).groupBy("host").applyInPandas(
        _template, "host string, slot string, repeated array<long>, pages long"), "page_templates")
    common = templates.where((F.col("host") == ALL_HOSTS) & (F.col("pages") >= FEW_PAGES)).first()
    common = (common["slot"], frozenset(common["repeated"])) if common else ("", frozenset())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "", *(common if pd.isna(slot) else (slot, frozenset(repeated))))
                     for page, slot, repeated in zip(batch["html"], batch["slot"], batch["repeated"])]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\s]*@)?([^/?#\s@]*)", 1))
    known = templates.where((F.col("pages") >= FEW_PAGES) & (F.col("host") != ALL_HOSTS)).select("host", "slot", "repeated")
    return (pages.withColumn("host", host).join(known, "host", "left").select("page_id", "url", "html", "slot", "repeated")
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))


def web_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_texts(read_table(spark, root, "pages"))
