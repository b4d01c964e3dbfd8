"""Main text of web pages, with a style tree per site.

Every page is cut into text blocks that know their place in the DOM. The DOMs
of one host are merged: per place the tree counts on how many pages it occurs,
and how often each layout and each content recurs there. Places whose layout
and content hardly vary from page to page have low importance, and the branch
below them is removed from each page of the host. What marks itself as a menu,
header, footer, sidebar, notice, advert, form or comment section is removed on
every page, but ids and classes never remove the article itself. Inside it only
few names count, and none on headings and paragraphs: its parts may be called
"discussion" or "header" for other reasons. A form around the article, or around
most of the page, is part of how the site works and stays.

Null and empty pages have an empty text. Repeated pages are counted like any
other and each keeps its own row. Pages without a host form one site.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlake.llm.common import free_name, stage, table
from scoutlake.session import ship_package

# Layouts weigh more the more of them a place has; see ``site_noise``.
LAYOUT_DAMPING = 0.9
# A branch goes below this importance, on sites with enough pages to judge.
LEAST_IMPORTANCE = 0.2
LEAST_PAGES = 5

# Elements whose content is never shown as text.
SILENT = "script|style|noscript|template|textarea|select|button|svg|iframe|object|head"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{SILENT})(?=[\s/])[^>]*/>|<({SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|(?=<body\b)|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|</?[a-z][^>]*>|<[!?][^>]*>""", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(id|class|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
section summary table tbody td tfoot th thead tr ul""".split())
# Elements that the start of another one closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("article aside body div dl main nav ol section table ul".split())

NOISE_TAGS = frozenset("nav footer aside form menu dialog".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog alertdialog".split())
# Words that name page furniture in ids and classes.
NOISE_WORDS = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs
comment comments consent cookie cookies copyright disclaimer discussion footer form gdpr header login masthead
menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion related
replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
toolbar widget""".split())
# Those that may also name a part of the article.
ARTICLE_WORDS = frozenset("alert banner copyright disclaimer discussion header login menu notice related search".split())
ARTICLE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 header p".split())
NEGATIONS = frozenset("no has with without hide".split())
# Classes that say what an article is about.
TAXONOMY = re.compile(r"(?:category|tag)-", re.I)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Element:
    """An open element: where it is, and why it may not be part of the article."""

    def __init__(self, tag: str, place: str = "", attributes: dict[str, str] | None = None, parent: Element | None = None):
        self.tag, self.place, self.parent, self.length = tag, place, parent, 0
        self.main = tag in ("article", "main") or (parent is not None and parent.main)
        self.noise = parent is not None and is_noise(tag, attributes, parent.main)
        self.named_noise = parent is not None and has_noise_name(tag, attributes, parent.main)

    def line(self):
        """The element and all that it lies in."""
        while self is not None:
            yield self
            self = self.parent


def is_noise(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether an element's tag, role or style says that it is not part of the article."""
    if tag in NOISE_TAGS or (tag == "header" and not in_main):
        return True
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    return attributes.get("role", "").lower() in NOISE_ROLES


def has_noise_name(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether an element's id or classes name page furniture."""
    if tag in ("html", "body", "main") or (in_main and tag in ARTICLE_TAGS):
        return False
    words = NOISE_WORDS - ARTICLE_WORDS if in_main else NOISE_WORDS
    for name in (attributes.get("class", "") + " " + attributes.get("id", "")).split():
        parts = [p.lower() for p in WORD_PARTS.findall(name)]
        if TAXONOMY.match(name) or NEGATIONS.intersection(parts[:1] + parts[-2:-1]):
            continue
        if parts and (parts[0] in words or parts[-1] in words):
            return True
    return False


def page_blocks(html: str | None) -> list[tuple[str, str, bool, bool]]:
    """Text blocks in page order: place in the DOM, text, noise, in the
    article or main element. Broken markup is read as browsers mostly do."""
    found, text, articles, forms, at = [], [], [], [], 0
    stack = [Element("")]
    html = html or ""

    def flush():
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((stack[-1], line))

    for m in MARKUP.finditer(html):
        text.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p":
            stack.pop()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in CLOSED_BY.get(tag, ()):
                del stack[depth:]
                break
            if stack[depth].tag in SCOPES:
                break
        if tag == "hr":
            continue
        own = {k.lower(): (v or "").strip("\"'") for k, v in ATTRIBUTE.findall(m[4])} if m[4] else {}
        style = ".".join([tag, *sorted(own.get("class", "").split())])
        stack.append(Element(tag, f"{stack[-1].place}/{style}", own, stack[-1]))
        if tag in ("article", "main"):
            articles.append(stack[-1])
        elif tag == "form":
            forms.append(stack[-1])
    text.append(html[at:])
    flush()
    if articles or forms:
        for element, line in found:
            for e in element.line():
                e.length += len(line)
        around = {id(e) for a in articles for e in a.line()}
        for form in forms:
            if id(form) in around or 2 * form.length > stack[0].length:
                form.noise = form.named_noise = False
    articles = [a for a in articles if not any(e.noise for e in a.line())]
    if articles:
        clear_article(articles)
    return [(e.place, line, any(x.noise or x.named_noise for x in e.line()), e.main) for e, line in found]


def clear_article(articles: list[Element]) -> None:
    """Ignore the ids and classes of the page's article and of all that it lies
    in. Comments and teasers are often article elements too: the article is the
    longest one, if possible without such a name of its own."""
    inner = [e for e in articles if e.tag == "article"] or articles
    for e in max(inner, key=lambda e: (not e.named_noise, e.length)).line():
        e.named_noise = False


def article_text(html: str | None, pruned=()) -> str:
    """The article's blocks, one a line. With an article or main element only
    what lies inside counts, else the whole page."""
    pruned = tuple(p + "/" for p in pruned)
    kept = [b for b in page_blocks(html) if not b[2] and not (pruned and (b[0] + "/").startswith(pruned))]
    inside = [b for b in kept if b[3]]
    return "\n".join(b[1] for b in inside or kept)


def _site_counts(frames):
    """Per batch of pages: how often each place of a host occurs with each
    layout and each content."""
    for frame in frames:
        seen: Counter = Counter()
        for host, html in zip(frame["host"], frame["html"]):
            contents: dict[str, list[str]] = {}
            layouts: dict[str, dict] = {}
            for place, line, noise, _ in page_blocks(html):
                if noise:
                    continue
                steps = place.split("/")
                for depth in range(1, len(steps) + 1):
                    branch = "/".join(steps[:depth])
                    contents.setdefault(branch, []).append(line)
                    layouts.setdefault(branch, {})["/".join(steps[depth:depth + 1])] = None
            for branch, lines in contents.items():
                seen[host, branch, "content", hash_text("\n".join(lines))] += 1
                seen[host, branch, "layout", hash_text(" ".join(layouts[branch]))] += 1
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["host", "place", "kind", "feature", "pages"])


def hash_text(text: str) -> int:
    from xxhash import xxh64_intdigest
    return xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def site_noise(pages: DataFrame) -> DataFrame:
    """Branches to remove, per host (columns ``host`` and ``pruned``).

    With m pages at a place, content importance is one less the mean over its
    contents of log(pages with that content) / log(m), and layout importance
    is the entropy of its layouts to the base m. The two are combined as
    (1 - g^l) layout + g^l content for l layouts and damping g. A branch is
    removed if it is a container of low importance on a page whose content
    otherwise varies, however many layouts and pages the site has; where whole
    pages repeat, the repeated article is not noise.
    """
    counts = (pages.select("host", "html").mapInPandas(
        _site_counts, "host string, place string, kind string, feature long, pages long")
        .groupBy("host", "place", "kind", "feature").agg(F.sum("pages").alias("n")))
    is_content = F.col("kind") == "content"
    log_n = F.log(F.col("n").cast("double"))
    nodes = counts.groupBy("host", "place").agg(
        F.sum(F.when(is_content, F.col("n"))).cast("double").alias("m"),
        F.avg(F.when(is_content, log_n)).alias("shared"),
        F.sum(F.when(~is_content, F.col("n") * log_n)).alias("n_log_n"),
        F.count(F.when(~is_content, 1)).alias("layouts"))
    log_m = F.log(F.col("m"))
    fresh = F.pow(F.lit(LAYOUT_DAMPING), F.col("layouts"))
    content = 1 - F.col("shared") / log_m
    nodes = nodes.where(F.col("m") >= LEAST_PAGES).select(
        "host", "place", content.alias("content"), ((1 - fresh) * (log_m - F.col("n_log_n") / F.col("m")) / log_m
                          + fresh * content).alias("importance"))
    parents = nodes.select("host", F.col("place").alias("parent"), F.col("content").alias("around"))
    container = F.regexp_extract("place", r"/([a-z0-9]+)[^/]*$", 1).isin("div", "section", "ul", "ol", "table", "dl")
    low = (nodes.where(container & (F.col("importance") < LEAST_IMPORTANCE))
           .withColumn("parent", F.regexp_replace("place", r"/[^/]*$", ""))
           .join(parents, ["host", "parent"]).where(F.col("around") > 1 - LEAST_IMPORTANCE))
    return low.groupBy("host").agg(F.sort_array(F.collect_set("place")).alias("pruned"))


def extract_text(df: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """Add ``text_col``, the main text of each page.

    The style trees come from a first pass; what it finds per host is stored
    and joined back (broadcast if Spark measures it as small).
    """
    ship_package(df.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    noise = stage(site_noise(df.select(host.alias("host"), F.col(html_col).alias("html"))), "site-noise")

    @F.pandas_udf(T.StringType())
    def main_text(html: pd.Series, pruned: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, () if p is None else p) for h, p in zip(html, pruned)], dtype=object)

    site, pruned = free_name(df, "site"), free_name(df, "pruned")
    joined = df.join(noise.select(F.col("host").alias(site), F.col("pruned").alias(pruned)), host == F.col(site), "left")
    return joined.withColumn(text_col, main_text(F.col(html_col), F.col(pruned))).drop(site, pruned)


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
