"""Extract the main text of web pages with wrappers learned per host.

A wrapper is a regular expression without unions over a page's tags and texts: a
sequence of elements and texts, each required, optional or repeated, as in
``h1 (p)+ (ul (li)+)?``. Pages of a host are aligned with its wrapper one by one
(Crescenzi et al., 2001). Texts that differ become slots. Neighbouring elements of
one kind become a repeated group. What one side lacks becomes an optional group.

Where a page's elements or their names mark the article, all of it is taken. Elsewhere the
wrapper finds it: what surrounds an article says the same on every page of a host, so the
article stands where the texts differ.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm.common import persisted
from riverbank.llm.html_markup import (
    ARTICLE_NAMES, ENDS_PARAGRAPH, HEADINGS, INLINE, NOT_NESTED, OTHER_TEXTS_NAMES, OUTSIDE, OUTSIDE_NAMES, OUTSIDE_NAMES_IN_ARTICLE, PROSE, RAW, VOID,
)

#: Below this depth, elements leave their texts to the one around them, unless they tell the article from its surroundings.
DEPTH = 60
#: Below this depth, those do so too, but for the first article and main element.
MARKED_DEPTH = 200
#: Wrappers up to this many bytes in all are sent to every executor; beyond, pages and wrappers are shuffled by host.
BROADCAST_BYTES = 64 * 2**20

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*|[^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: An element: its key (tag and names), tag, and children. A text is a string.
Element = tuple[str, str, list]
#: A part of a wrapper: key, whether optional, whether repeated, parts or a text's checksum (None for a slot), and the checksum of all its text, None if pages differ in it.
Part = list


def _marked(tag: str, names: str) -> bool:
    """Whether an element may be the article, a heading, or no part of the article."""
    return tag in OUTSIDE or tag in HEADINGS or tag in ("article", "main", "header") or bool(OUTSIDE_NAMES.search(names) or ARTICLE_NAMES.search(names))


def parse(page: str) -> list:
    """The page as nested elements and block texts with references decoded. Inline elements leave no trace."""
    root: list = []
    # every open element's tag, the list that takes its texts, and that list's depth
    stack: list[tuple[str, list, int]] = [("", root, 1)]
    opened: Counter[str] = Counter()
    text: list[str] = []

    def end_text() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            stack[-1][1].append(block)

    at = 0
    while match := MARKUP.search(page, at):
        text.append(html.unescape(page[at : match.start()]))
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        names = " ".join(n.strip("\"'") for n in NAMES.findall(match[3])).lower() if "=" in match[3] else ""
        if match[1]:
            if tag in INLINE and not opened[tag]:
                continue
            end_text()
            if opened[tag]:
                while (closed := stack.pop()[0]) != tag:
                    opened[closed] -= 1
                opened[tag] -= 1
            continue
        if tag in INLINE and not OUTSIDE_NAMES.search(names):
            continue
        end_text()
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in VOID:
            continue
        if (stack[-1][0] == "p" and tag in ENDS_PARAGRAPH) or (stack[-1][0] == tag and tag in NOT_NESTED):
            opened[stack.pop()[0]] -= 1
        _, around, depth = stack[-1]
        if depth < DEPTH or (depth < MARKED_DEPTH and _marked(tag, names)) or (tag in ("article", "main") and not opened[tag]):
            children: list = []
            key = f"{tag} {re.sub('[0-9]+', '0', names)}" if names else tag
            around.append((key, tag, children))
            stack.append((tag, children, depth + 1))
        else:
            outside = tag in OUTSIDE or OUTSIDE_NAMES.search(names)
            stack.append((tag, [] if outside else around, depth))
        opened[tag] += 1
    text.append(html.unescape(page[at:]))
    end_text()
    return root


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))


def _together(parts: list[Part]) -> int:
    return _checksum(" ".join(f"{p[0]} {p[4]}" for p in parts))


def as_parts(children: list) -> list[Part]:
    """A page's elements as a wrapper that matches only it, but for repeated neighbours."""
    parts: list[Part] = []
    for child in children:
        if isinstance(child, str):
            part = ["", False, False, _checksum(child), _checksum(child)]
        else:
            inner = as_parts(child[2])
            part = [child[0], False, False, inner, _together(inner)]
        if parts and parts[-1][0] == part[0]:
            text = _together([parts[-1], part])
            parts[-1] = merge(parts[-1], part)
            parts[-1][2], parts[-1][4] = True, text
        else:
            parts.append(part)
    return parts


def merge(a: Part, b: Part) -> Part:
    """The part that matches whatever either of two parts with the same key does."""
    if a[0]:
        inner = align(a[3], b[3])
    else:
        inner = a[3] if a[3] == b[3] else None
    return [a[0], a[1] or b[1], a[2] or b[2], inner, a[4] if a[4] == b[4] else None]


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """Align two sequences; at a mismatch, skip to the nearest match and make what was skipped optional."""
    if [p[0] for p in a] == [p[0] for p in b]:
        return [merge(x, y) for x, y in zip(a, b)]
    keys_a, keys_b = [p[0] for p in a], [p[0] for p in b]
    out: list[Part] = []
    i = j = 0

    def skip(parts: list[Part]) -> None:
        out.extend([p[0], True, *p[2:]] for p in parts)

    while i < len(a) and j < len(b):
        if keys_a[i] != keys_b[j]:
            in_a = keys_a.index(keys_b[j], i) if keys_b[j] in keys_a[i:] else None
            in_b = keys_b.index(keys_a[i], j) if keys_a[i] in keys_b[j:] else None
            if in_a is not None and (in_b is None or in_a - i <= in_b - j):
                skip(a[i:in_a])
                i = in_a
            elif in_b is not None:
                skip(b[j:in_b])
                j = in_b
            else:
                skip([a[i], b[j]])
                i, j = i + 1, j + 1
                continue
        out.append(merge(a[i], b[j]))
        i, j = i + 1, j + 1
    skip(a[i:])
    skip(b[j:])
    folded: list[Part] = []
    for part in out:
        if folded and folded[-1][0] == part[0]:
            optional = folded[-1][1] and part[1]
            folded[-1] = merge(folded[-1], part)
            folded[-1][1:3] = [optional, True]
            folded[-1][4] = None
        else:
            folded.append(part)
    return folded


def _matching(part_list: list[Part] | None, key: str, at: int) -> tuple[Part | None, int]:
    """The wrapper's part for the next child with ``key``, searched from ``at`` on and then from the start."""
    for k in (*range(at, len(part_list or ())), *range(0, min(at, len(part_list or ())))):
        if part_list[k][0] == key:
            return part_list[k], k
    return None, at


#: An element found in a page: how many elements named as surroundings hold it, its tag, and its children.
Found = tuple[int, str, list]


def _search(children: list, wanted: Callable[[str, str], bool], barred: re.Pattern | None = None, around: int = 0) -> Iterator[Found]:
    """The outermost elements that are ``wanted``, also inside elements named as surroundings but for those with ``barred`` names."""
    for child in children:
        if isinstance(child, str) or _outside_tag(child[1]):
            continue
        key, tag, below = child
        named = _outside_name(key, tag, False)
        if named and barred and barred.search(key.partition(" ")[2]):
            continue
        if wanted(key, tag):
            yield around + named, tag, below
        else:
            yield from _search(below, wanted, barred, around + named)


def _is_article(key: str, tag: str) -> bool:
    return tag == "article"


def _named_article(key: str, tag: str) -> bool:
    return bool(ARTICLE_NAMES.search(key.partition(" ")[2]))


def _least_surrounded(found: Iterator[Found]) -> list[Found]:
    every = list(found)
    least = min((f[0] for f in every), default=0)
    return [f for f in every if f[0] == least]


def _article(tree: list, wrapper: list[Part]) -> list[Found]:
    """The elements that hold the page's article; where none is marked, what the wrapper tells from its surroundings.

    Layouts are often named after what stands beside the article, as in ``content-sidebar-wrap``, so articles are
    looked for inside such elements too, but those that nothing of the kind surrounds come first.
    """
    articles = _least_surrounded(_search(tree, _is_article, OTHER_TEXTS_NAMES))
    if articles and not articles[0][0]:
        return articles
    if mains := _least_surrounded(_search(tree, lambda key, tag: tag == "main")):
        inner = [f for main in mains for f in _search(main[2], _is_article) if not f[0]]
        return inner or mains
    return articles or [f for f in _search(tree, _named_article) if not f[0]] or [(0, "", _differing(tree, wrapper))]


def _outside_tag(tag: str) -> bool:
    """Whether an element can't hold the article. A form can, as some sites put the whole page in one."""
    return tag in OUTSIDE and tag != "form"


@lru_cache(100_000)
def _outside_name(key: str, tag: str, in_article: bool) -> bool:
    """Whether an element's kind or names say that it is no part of an article. A header found inside an article is part of it."""
    names = OUTSIDE_NAMES_IN_ARTICLE if in_article else OUTSIDE_NAMES
    return tag == "form" or (tag == "header" and not in_article) or (tag not in ("html", "body", "article", "main") and bool(names.search(key.partition(" ")[2])))


def _blocks(tag: str, children: list, place: str) -> Iterator[str]:
    """Texts below an element in page order, without those of other sections.

    ``place`` is ``article``, ``main`` or, for a page in which neither is marked, empty. In a main element, surroundings that hold an article are kept.
    """
    for child in children:
        if isinstance(child, str):
            yield child
            continue
        key = child[0]
        if _outside_tag(child[1]):
            continue
        header = child[1] == "header" and not OUTSIDE_NAMES.search(key.partition(" ")[2])
        if not header and _outside_name(key, child[1], bool(place)):
            if place != "main" or next(_search([child], _is_article, OTHER_TEXTS_NAMES), None) is None:
                continue
        yield from _blocks(child[1], child[2], "article" if child[1] == "article" else place)


def _differing(children: list, parts: list[Part]) -> list:
    """The elements in which a host's pages differ, from the first to the last, and the prose right before and after them.

    If all of that is in one element, the same is done inside it. If pages don't differ, or the host has only one, everything is returned.
    """
    differ, single, at = [], None, 0
    for k, child in enumerate(children):
        part, at = _matching(parts, "" if isinstance(child, str) else child[0], at)
        if (part is None or part[1] or part[4] is None) and next(_blocks("", [child], ""), None) is not None:
            differ.append(k)
            single = part
    if not differ:
        return children
    first, last = differ[0], differ[-1]
    if first == last and not isinstance(children[first], str) and single and not single[2]:
        _, tag, below = children[first]
        if tag not in PROSE and not all(isinstance(c, str) for c in below):
            return _differing(below, single[3])

    def prose(k: int) -> bool:
        return 0 <= k < len(children) and not isinstance(children[k], str) and children[k][1] in PROSE

    while prose(first - 1):
        first -= 1
    while prose(last + 1):
        last += 1
    return children[first : last + 1]


def main_text(page: str, wrapper: list[Part]) -> str:
    """The article of a page. ``wrapper`` was learned from the pages of its host, this one included."""
    tree = parse(page)

    def texts(found: list[Found]) -> str:
        return " ".join(block for _, tag, children in found for block in _blocks(tag, children, "main" if tag == "main" else "article" if tag else ""))

    # if all text is in surroundings, the article is what is marked as one there
    return texts(_article(tree, wrapper)) or texts(_least_surrounded(_search(tree, _named_article, OTHER_TEXTS_NAMES)))


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold pages, or wrappers learned from other pages, into one wrapper per host."""
    wrappers: dict[str, list[Part]] = {}
    for batch in batches:
        for row in batch.itertuples(index=False):
            parts = json.loads(row.wrapper) if "wrapper" in batch else as_parts(parse(row.html or ""))
            known = wrappers.get(row.host)
            wrappers[row.host] = align(known, parts) if known and parts else known or parts
    hosts = list(wrappers)
    for at in range(0, len(hosts), 1000):
        some = hosts[at : at + 1000]
        yield pd.DataFrame({"host": some, "wrapper": [json.dumps(wrappers[h], separators=(",", ":")) for h in some]})


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` for every host, from all its pages (``host, html``). Empty pages change nothing.

    Pages are folded where they are read, and only wrappers are shuffled, in two steps, so a host with a large
    share of all pages is no burden.
    """
    schema = "host string, wrapper string"
    first = pages.select("host", "html").mapInPandas(_learn, schema)
    second = first.repartition("host", F.spark_partition_id() % 32).mapInPandas(_learn, schema)
    return second.repartition("host").mapInPandas(_learn, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id, url, text, n_chars``, a row per input row.

    All text of a marked article is kept, whatever other pages say. A null or empty html gives an empty text. Pages without a url share a wrapper.
    Repeated rows and null ids are extracted each for itself. Other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit("")).alias("host"))
    wrappers = persisted(learn_wrappers(hosted)).withColumnRenamed("host", "wrapper_host")
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0
    joined = hosted.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, F.col("host") == F.col("wrapper_host"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lru_cache(256)(json.loads)
        for batch in batches:
            texts = [main_text(row.html or "", read(row.wrapper)) for row in batch.itertuples(index=False)]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("string"), "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType
    found = joined.select(F.col("page_id").cast("string"), "url", "html", "wrapper").mapInPandas(extract, "page_id string, url string, text string, n_chars long")
    return found.withColumn("page_id", F.col("page_id").cast(kind))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
