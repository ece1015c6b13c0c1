"""Main text of web pages by wrapper induction per host.

A few pages of each host serve as patterns. All pages of the host are aligned
with them by simple tree matching, which finds the largest common tree that
keeps the order of siblings. A slot whose text stays the same over nearly all
different pages of the host belongs to the template; slots that vary are
content. Elements that never hold article text (menus, forms, adverts and so
on) are left out by their tag or class, since their text may vary as well.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.graphs import rekey, stored

PATTERNS = 2            # pattern pages per host
LEAST_PAGES = 3         # different pages a host needs before a constant slot counts as template
CONSTANT = 0.8          # share of the host's different pages with the same text in the slot
MOST_TEMPLATE = 0.8     # pages with a larger share of constant text are versions of one text, not of one template

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
# Elements that never hold article text.
ASIDE = frozenset("head nav aside footer form button select dialog menu svg object canvas audio video".split()) | RAW
# Words in a class, id or role that mark such parts.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer gdpr menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split())
# "has-sidebar" and "content-sidebar-wrap" name what surrounds such a part, not the part.
ABOUT_NAMES = frozenset("has no with without".split())
WRAP_NAMES = frozenset("container layout page wrap wrapper".split())
MAIN = frozenset("html body article main".split())
# A start tag closes an open element of these kinds first.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
CLOSE_P = frozenset("address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                    "main nav ol p pre section table ul".split())
SCOPES = frozenset("html body article section main div ul ol dl table td th blockquote aside nav footer header form".split())


class Node:
    """An element: tag, children, and its own pieces of text with the child index they precede."""

    __slots__ = ("tag", "aside", "children", "texts")

    def __init__(self, tag: str, aside: bool = False):
        self.tag, self.aside, self.children, self.texts = tag, aside, [], []


def _is_aside(tag: str, attributes: str, inside: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not inside):
        return True
    if tag in MAIN or "=" not in attributes:
        return False
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = [w.lower() for w in _WORD.findall(name)]
            if words and words[-1] not in WRAP_NAMES and not ABOUT_NAMES & set(words) and ASIDE_NAMES & set(words):
                return True
    return False


def parse(html: str) -> Node:
    """Element tree of a page. Missing end tags are filled in, text of inline elements goes to their block."""
    root = Node("html")
    stack = [root]
    at = 0
    while True:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            stack[-1].texts.append((len(stack[-1].children), text))
        if not tag:
            return root
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name in INLINE:
                continue
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == name:
                    del stack[k:]
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in INLINE:
            continue
        if name in ("br", "hr"):
            stack[-1].texts.append((len(stack[-1].children), " "))
            continue
        if name in VOID or name in ("html", "body"):
            continue
        closing = CLOSES.get(name, ()) + (("p",) if name in CLOSE_P else ())
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in closing:
                del stack[k:]
                break
            if stack[k].tag in SCOPES:
                break
        node = Node(name, stack[-1].aside or _is_aside(name, tag[3], any(n.tag in ("article", "main") for n in stack)))
        stack[-1].children.append(node)
        if not tag[3].endswith("/"):
            stack.append(node)


def blocks(root: Node) -> list[tuple[Node, str]]:
    """The pieces of text outside of asides in page order, with the element that holds each."""
    out, todo = [], [(root, 0, 0)]
    while todo:
        node, text, child = todo.pop()
        if node.aside:
            continue
        own = []
        while text < len(node.texts) and node.texts[text][0] == child:
            own.append(node.texts[text][1])
            text += 1
        joined = _SPACE.sub(" ", unescape("".join(own))).strip() if own else ""
        if joined:
            out.append((node, joined))
        if child < len(node.children):
            todo.append((node, text, child + 1))
            todo.append((node.children[child], 0, 0))
    return out


def pattern_of(node: Node, depth: int = 0) -> list:
    """The shape of a tree as nested lists (tag, children, whether it repeats); alike neighbours, such as rows, are one slot."""
    children: list = []
    for child in node.children if depth < 30 else ():
        shape = pattern_of(child, depth + 1)
        if children and children[-1][:2] == shape[:2]:
            children[-1][2] = True
        else:
            children.append(shape)
    return [node.tag, children, not children]


def common(node: Node, pattern: list, known: dict) -> int:
    """Size of the largest common tree of a page and a pattern that keeps the order of siblings.

    A pattern node that repeats takes a run of alike elements. `known` receives, for
    each pair with children, the sizes from every child of either on.
    """
    rows, columns = node.children, pattern[1]
    if not rows or not columns:
        return 1
    at = id(node), id(pattern)
    if at not in known:
        sizes = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
        for i in range(len(rows) - 1, -1, -1):
            for j in range(len(columns) - 1, -1, -1):
                best = max(sizes[i + 1][j], sizes[i][j + 1])
                if rows[i].tag == columns[j][0]:
                    best = max(best, common(rows[i], columns[j], known) + sizes[i + 1][j + (not columns[j][2])])
                sizes[i][j] = best
        known[at] = sizes
    return 1 + known[at][0][0]


def align(node: Node, pattern: list, path: str = "", slots: dict | None = None, known: dict | None = None) -> dict[int, str]:
    """Slot of each element in the largest common tree of a page and a pattern."""
    slots, known = {} if slots is None else slots, {} if known is None else known
    slots[id(node)] = path
    common(node, pattern, known)
    sizes = known.get((id(node), id(pattern)))
    if sizes is None:
        return slots
    rows, columns = node.children, pattern[1]
    i = j = 0
    while i < len(rows) and j < len(columns):
        after = j + (not columns[j][2])
        if rows[i].tag == columns[j][0] and sizes[i][j] == common(rows[i], columns[j], known) + sizes[i + 1][after]:
            align(rows[i], columns[j], f"{path}/{j}", slots, known)
            i, j = i + 1, after
        elif sizes[i][j] == sizes[i + 1][j]:
            i += 1
        else:
            j += 1
    return slots


def _key(*parts: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest("\0".join(parts)) - 2**63


def slotted(html: str | None, patterns: tuple) -> list[tuple[int, str]]:
    """Text blocks of a page with a hash of slot and text."""
    page = parse(html or "")
    found = blocks(page)
    slots: dict[int, str] = {}
    for pattern in patterns:
        other = align(page, pattern)
        if len(other) > len(slots):
            slots = other
    return [(_key(slots.get(id(node), "-"), text), text) for node, text in found]


def _pattern(column: pa.Array) -> pa.Array:
    return pa.array([json.dumps(pattern_of(parse(h or ""))) for h in column.to_pylist()], pa.string())


@lru_cache(256)
def _loaded(patterns: tuple[str, ...]) -> tuple:
    return tuple(json.loads(p) for p in patterns)


def _slot_keys(html: pa.Array, patterns: pa.Array) -> pa.Array:
    out = []
    for page, known in zip(html, patterns):
        found = slotted(page.as_py(), _loaded(tuple(known.as_py() or ())))
        out.append({"body": _key(*(t for _, t in found)), "slots": [{"slot": k, "chars": len(t)} for k, t in dict(found).items()]})
    return pa.array(out, pa.struct([("body", pa.int64()), ("slots", pa.list_(pa.struct([("slot", pa.int64()), ("chars", pa.int64())])))]))


def _content(html: pa.Array, patterns: pa.Array, template: pa.Array) -> pa.Array:
    out = []
    for page, known, fixed in zip(html, patterns, template):
        drop = set(fixed.as_py() or ())
        out.append(" ".join(t for k, t in slotted(page.as_py(), _loaded(tuple(known.as_py() or ()))) if k not in drop))
    return pa.array(out, pa.string())


def extract_text(pages: DataFrame, least_pages: int = LEAST_PAGES, constant: float = CONSTANT) -> DataFrame:
    """Add the main text of every page as column text, in place of one of that name; needs url and html.

    Null or empty html gives an empty text. Pages without a host are treated as
    one host. The statistics of slots cover all pages; only the pattern trees
    come from PATTERNS pages per host, chosen by a hash. Copies of a page count
    once, so an article that a host repeats is not taken for template; nor is
    one that a host shows in several versions only.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    keyed = pages.select("*", F.xxhash64(host).alias("_host"), F.xxhash64("html").alias("_page"))
    # The least page of each part is found before the shuffle, so one page per part and task travels.
    chosen = keyed.where("html is not null").groupBy("_host", F.pmod("_page", F.lit(PATTERNS)).alias("_part")).agg(
        F.min_by("html", "_page").alias("html"))
    patterns = chosen.select("_host", F.arrow_udf(_pattern, "string")("html").alias("pattern")).groupBy("_host").agg(
        F.array_sort(F.collect_set("pattern")).alias("_patterns"))
    patterns = stored(patterns, "patterns")
    with_patterns = keyed.join(patterns.withColumnRenamed("_host", "_of"), F.col("_host") == F.col("_of"), "left").drop("_of")
    slots = stored(with_patterns.select("_host", F.arrow_udf(_slot_keys, "body long, slots array<struct<slot: long, chars: long>>")("html", "_patterns").alias("_s"))
                   .select("_host", "_s.*").dropDuplicates(["_host", "body"]), "slots")
    chars = F.reduce("slots", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    bodies = slots.groupBy(F.col("_host").alias("_of")).agg(F.count("*").alias("bodies"), F.sum(chars).alias("chars")).where(
        F.col("bodies") >= least_pages)
    template = (slots.select("_host", F.inline("slots")).groupBy("_host", "slot").agg(
        F.count("*").alias("n"), F.sum("chars").alias("fixed")).where(F.col("n") >= constant * least_pages)
                .join(bodies, F.col("_host") == F.col("_of")).where(F.col("n") >= constant * F.col("bodies"))
                .groupBy("_host").agg(F.collect_list("slot").alias("_template"), F.sum("fixed").alias("fixed"), F.first("chars").alias("chars"))
                .where(F.col("fixed") <= MOST_TEMPLATE * F.col("chars")).select("_host", "_template"))
    wrappers = stored(patterns.join(template, "_host", "left").select(rekey("_host").alias("_of"), "_patterns", "_template"), "wrappers")
    text = F.arrow_udf(_content, "string").asNondeterministic()
    return keyed.join(wrappers, F.col("_host") == F.col("_of"), "left").select(
        *[c for c in pages.columns if c != "text"], text("html", "_patterns", "_template").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
