"""Main text of web pages, by their markup and by what repeats on their host.

Markup names the candidates: the articles that a page marks, or else all text
that is not marked as menu, advert and the like. The host then decides. The word
streams of all its pages are laid end to end, and a suffix array finds long runs
that stand on distinct pages. An article is kept whole, repeats included, but one
that only repeats other pages, such as a teaser beside the page's own article, goes.
Of text outside marked articles, only runs that are a page's own are kept. A large
host is cut into chunks, and runs that several chunks hold are found by their hashes.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.repeated_passages import run_hashes
from podium.llm.words import slices
from podium.session import ensure_checkpoint_dir

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title|select|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)""", re.I | re.S)
# Elements inside a line of text; all others part blocks.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("html head body article main section div nav header footer aside form menu dialog figure ul ol "
                        "dl table details fieldset button".split())
_ASIDE = frozenset("head nav footer aside menu dialog fieldset button".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind begins.
_ENDED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
# Changed texts of this many characters in all are sent to every task.
_FEW_CHARS = 20_000_000
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
# Whole class names and ids that mark what surrounds an article, such as sidebar, site-footer or share-buttons. Names
# that tell a state or a layout, such as has-comments or with-sidebar, say nothing about the element's own text.
_PLACE = (r"(?:(?:site|page|global|main|primary|secondary|left|right|top|bottom|post|entry|article|blog|user|mobile|sub|"
          r"footer|header|sidebar|social|cookie|newsletter|search|share|comments?|related|ad|nav|login)[-_]+){0,3}")
_PART = (r"(?:[-_]+(?:area|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|list|menu|nav|panel|posts?|articles|"
         r"section|widget|wrap|wrapper|\d+)){0,3}")
_ASIDE_NAME = re.compile(
    _PLACE + r"(?:nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|ads?|advert|adverts|advertisement|sponsor|"
    r"sponsored|promo|banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|newsletter|subscribe|subscription|"
    r"signup|login|search|share|sharing|social|related|recommended|comments?|replies|disqus|respond|pagination|pager|"
    r"copyright|disclaimer|toolbar|widget)" + _PART, re.I)
_PAGE_HEADER = re.compile(_PLACE + "(?:header|topbar)" + _PART, re.I)


def _marks(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes set it aside, and whether they mark the header of a page."""
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    aside = ("hidden" in found or found.get("aria-hidden", "").lower() == "true" or _NO_DISPLAY.search(found.get("style", ""))
             or found.get("role", "").lower() in _ASIDE_ROLES
             or tag not in ("html", "body") and any(map(_ASIDE_NAME.fullmatch, names)))
    return bool(aside), any(map(_PAGE_HEADER.fullmatch, names))


def _region(tag: str, aside: bool, header: bool, above: str) -> str:
    """What an element holds: `aside`, `article`, `main` or `loose` text, or that of a `form`.

    Nothing leaves an aside. A form may wrap a whole page, so an article in it counts.
    """
    if above == "aside" or aside or tag in _ASIDE:
        return "aside"
    if tag in ("html", "body"):
        return above
    inside = above in ("article", "main")
    if not inside and (tag == "header" or header):
        return "aside"
    if tag == "article" or above == "article":
        return "aside" if tag == "form" else "article"
    if tag == "main" or above == "main":
        return "aside" if tag == "form" else "main"
    return "form" if tag == "form" or above == "form" else "loose"


def page_text(page: str) -> tuple[str, list[int]]:
    """A page's candidate text, and the number of words in each article that its markup names.

    There are no such numbers if the markup leaves open what belongs to the article.
    Character references are decoded; white space becomes one space within and
    between blocks.
    """
    texts: dict[str, list[str]] = {"article": [], "main": [], "loose": [], "form": [], "aside": []}
    open_elements, region, at, starts = [], "loose", 0, []
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            texts[region].append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        block = tag not in _INLINE
        if block:
            texts[region].append(" ")
        if not found[2]:
            if block and open_elements and (open_elements[-1][0] == "p" or open_elements[-1][0] == tag and tag in _ENDED_BY_NEXT):
                region = open_elements.pop()[1]
            aside, header = _marks(tag, found[4]) if found[4].strip(" /") and region != "aside" else (False, False)
            # Other elements only matter if they are set aside, or could seem to end one that is.
            if tag in _CONTAINERS or tag not in _VOID and (aside or any(name == tag for name, _ in open_elements)):
                open_elements.append((tag, region))
                region = _region(tag, aside, header, region)
                if region == "article" != open_elements[-1][1]:
                    starts.append(len(texts["article"]))
                if block:
                    texts[region].append(" ")
        elif any(name == tag for name, _ in open_elements):
            while open_elements:
                name, region = open_elements.pop()
                if name == tag:
                    break
    if at < len(page):
        texts[region].append(html.unescape(page[at:]))
    articles = [words for i, j in zip(starts, [*starts[1:], None]) if (words := "".join(texts["article"][i:j]).split())]
    if not articles and (words := "".join(texts["main"]).split()):
        articles = [words]
    if articles:
        return " ".join(w for words in articles for w in words), list(map(len, articles))
    return " ".join("".join(texts["loose"]).split()), []


def own_texts(texts: list[str], articles: list[list[int]], length: int, elsewhere: np.ndarray) -> list[str]:
    """Each text without what stands in another, different text too, in runs of `length` words or more.

    `articles` has the sizes of each text's marked articles. A text without any loses
    those runs. Of marked articles, only those go that consist of such runs from end
    to end. None goes if that holds for the longest one: the page is then a copy.
    `elsewhere` has the hashes of runs that other texts than these hold.

    Sorts the suffixes of all texts by their first `length` words: ranks of
    suffixes double their reach until they cover it.
    """
    distinct = list(dict.fromkeys(texts))
    words = [t.split() for t in distinct]
    sizes = np.array([len(w) for w in words])
    page = np.repeat(np.arange(len(words)), sizes)
    ids: dict[str, int] = {}
    word = np.array([ids.setdefault(w, len(ids)) for ws in words for w in ws], np.int64)
    end = np.repeat(np.cumsum(sizes), sizes)
    rank, reach = word + 1, 1
    while reach < length:
        step = min(reach, length - reach)
        ahead = np.arange(len(rank)) + step
        later = np.where(ahead < end, rank[np.minimum(ahead, len(rank) - 1)], 0) if len(rank) else rank
        rank = np.unique(rank * (len(rank) + len(ids) + 2) + later, return_inverse=True)[1] + 1
        reach += step
    whole = np.flatnonzero(np.arange(len(rank)) + length <= end)
    order = whole[np.argsort(rank[whole], kind="stable")]
    new = np.r_[True, np.diff(rank[order]) != 0] if len(order) else np.empty(0, bool)
    group = np.cumsum(new) - 1
    several = np.zeros(len(order), bool)
    if len(order):
        first = page[order[np.flatnonzero(new)]]
        several = np.bincount(group, page[order] != first[group]).astype(bool)[group]
    start = np.cumsum(sizes) - sizes
    shared = [order[several]]
    if len(elsewhere):
        shared += [s + np.flatnonzero(np.isin(run_hashes(t, length), elsewhere)) for t, s in zip(distinct, start)]
    shared = np.concatenate(shared)
    cover = np.zeros(len(rank) + length + 1, np.int64)
    np.add.at(cover, shared, 1)
    np.add.at(cover, shared + length, -1)
    covered = np.cumsum(cover) > 0
    place = {t: i for i, t in enumerate(distinct)}

    def kept(text: str, sizes: list[int]) -> str:
        i = place[text]
        repeated = covered[start[i]:start[i] + len(words[i])]
        if len(sizes):
            whole = np.minimum.reduceat(repeated, np.cumsum(sizes) - sizes)
            if whole[np.argmax(sizes)] or not whole.any():
                return text
            repeated = np.repeat(whole, sizes)
        return " ".join(w for w, c in zip(words[i], repeated) if not c) if repeated.any() else text

    return list(map(kept, texts, articles))


def extract_pages(pages: DataFrame, length: int = 12, chunk_chars: int = 4_000_000, columns: tuple[str, ...] = ("page_id", "url"),
                  url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: `columns` of the page, and text.

    A null or empty page gives an empty text. All pages of a host are compared in runs
    of `length` words; pages with equal text count as one page there. Pages without a
    marked article lose the runs that other pages hold too, and other pages lose
    articles that consist of such runs, but for their longest. The pages of a host are
    dealt to chunks of about `chunk_chars` characters, so that a large host
    spreads over many tasks; the result does not depend on the chunks. A page
    without an address meets others without one.

    Pages are parsed once to compare them and again for the result, as that takes less
    than to keep all texts in between.
    """
    ensure_checkpoint_dir(pages.sparkSession)

    def parsed(rows: DataFrame, once: bool = False) -> DataFrame:
        """`rows` with text and _articles in place of _html; `once`: equal texts of a host count once in a task."""
        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in slices(batches, 4_000_000):
                text, articles = zip(*map(page_text, batch.column("_html").to_pylist()))
                found = pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(text, pa.string()), pa.array(articles, pa.list_(pa.int32()))],
                                                   names=[*batch.schema.names[1:], "text", "_articles"])
                if once:
                    keys = [hashlib.md5(repr(k).encode("utf-8", "replace")).digest() for k in zip(batch.column("_host").to_pylist(), text, articles)]
                    new = [k not in seen and not seen.add(k) for k in keys]
                    found = found.filter(pa.array(new))
                yield found

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
        return (rows.mapInArrow(parse, f"{schema}, text string, _articles array<int>")
                .withColumn("_key", F.md5(F.concat_ws(" ", F.col("_articles").cast("array<string>"), "text"))))

    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), "^[A-Za-z]+://([^/:?#]+)", 1)).alias("_host")
    source = F.coalesce(html_column, F.lit("")).alias("_html")
    rows = pages.select(source, host)
    # Few hosts are large: at most one for every `chunk_chars` characters.
    large = (rows.groupBy("_host").agg(F.ceil(F.sum(F.length("_html")) / chunk_chars).cast("int").alias("_chunks"))
             .where("_chunks > 1").checkpoint())

    def dealt(hosts: DataFrame, how: str) -> DataFrame:
        found = rows.join(F.broadcast(hosts), "_host", how).select("_html", "_host", F.coalesce("_chunks", F.lit(1)).alias("_chunks"))
        return (parsed(found, once=True).where("text != ''")
                .withColumn("_chunk", F.pmod(F.xxhash64("text"), F.col("_chunks")).cast("int")).drop("_chunks"))

    def runs(group: pd.DataFrame) -> pd.DataFrame:
        found = np.unique(np.concatenate([run_hashes(t, length) for t in group["text"]]))
        return pd.DataFrame({"_host": group["_host"].iloc[0], "_chunk": group["_chunk"].iloc[0], "_run": found.view(np.int64)})

    def cut(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("_key")
        elsewhere = shared["_run"].to_numpy(np.int64).view(np.uint64)
        own = own_texts(group["text"].tolist(), group["_articles"].tolist(), length, elsewhere)
        return group[["_host", "_key"]].assign(_own=own)[group["text"] != own]

    # Chunks only need each other's runs where some page has text to lose: none or several marked articles.
    asking = dealt(large, "inner").where("size(_articles) != 1").select("_host").distinct()
    # Each chunk names a run once, so one that all pages hold makes no more rows than there are chunks.
    shared = (dealt(large.join(asking, "_host", "left_semi").checkpoint(), "inner").groupBy("_host", "_chunk")
              .applyInPandas(runs, "_host string, _chunk int, _run long")
              .groupBy("_host", "_run").agg(F.collect_list("_chunk").alias("_in")).where(F.size("_in") > 1)
              .select("_host", F.explode("_in").alias("_chunk"), "_run"))
    changed = (dealt(large, "left").groupBy("_host", "_chunk").cogroup(shared.groupBy("_host", "_chunk"))
               .applyInPandas(cut, "_host string, _key string, _own string").checkpoint())
    # If few texts changed, these go to every task, and all others stay where they are.
    if (changed.agg(F.sum(F.length("_own") + 100)).first()[0] or 0) <= _FEW_CHARS:
        changed = F.broadcast(changed)
    return (parsed(pages.select(source, *columns, host)).join(changed, ["_host", "_key"], "left")
            .select(*columns, F.coalesce("_own", "text").alias("text")))
