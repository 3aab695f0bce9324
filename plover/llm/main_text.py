"""Main text of web pages, by containers that the pages of a host agree on.

Containers are elements such as ``article`` or a ``div`` with its class. One is
named by its generalised path of tags and classes, in which digits don't count.
Each page votes for the innermost container that still holds its running text,
and so for all containers around that one. Spark adds up the votes for each host
and path. A page is then read from the innermost of its containers that has the
votes of at least half of the host's pages with such a container. So each of a
host's templates is judged by its own pages only.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.joins import if_small
from plover.llm.url_filter import host_of

#: Elements whose content is never text.
SILENT = "script|style|template|noscript|svg|iframe|object|textarea|select|title"
TOKEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({SILENT})\b[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*+>|\Z))"
    r"|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[!?/][^>]*+>)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = set("html body div section article main td table center".split())
#: Elements that don't interrupt a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Parts of a page that are not its article, by element and by names in class, id or role.
ASIDE = set("nav header footer aside form button dialog menu".split())
#: A name counts as a whole: ``sidebar`` and ``site-footer`` are such parts, ``has-sidebar`` and ``navy`` are not.
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|top|bottom|post|entry|article)[_-]+)?(?:NAME)(?:[_-]+(?:NAME|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|lists?|"
    r"posts?|section|text|top|bottom|unit|wrap|wrapper|\d+))*(?!\S)".replace(
        "NAME",
        "ads?|advert|adverts|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|menubar|nav|navbar|navigation|navlinks|navmenu|"
        "newsletter|notice|popup|promos?|promotions?|promoted|related|replies|share|sharing|sidebar|social|sponsors?|sponsored|subscribe|toolbar|widget",
    ),
    re.I,
)
#: Elements that can hold the article whatever they are called.
NEVER_ASIDE = set("html body main article".split())


#: Part of the running text that a container must hold to be chosen before the one around it: elements made for the article need just over half.
MOST = 0.95
MADE_FOR_IT = {"main": 0.5, "article": 0.5}


def blocks(page: str | None) -> Iterator[tuple[str, str, bool]]:
    """Text blocks in page order, each with the path of the innermost container around it and whether it lies in a link list.

    The path of the page itself is empty.
    """
    stack: list[tuple[str, bool, str | None]] = []  # tag, not part of the article, path if a container
    parts, at, linked, page = [], 0, 0, page or ""

    def ended() -> Iterator[tuple[str, str, bool]]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not any(aside for _, aside, _ in stack):
            yield text, next((p for _, _, p in reversed(stack) if p), ""), linked > 0
        parts.clear()

    for m in TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                linked = 0 if m[2] else 1
            continue
        yield from ended()
        linked = 0
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                stack.pop()  # its end tag is optional
            named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[4])} if m[4] else {}
            path = None
            if tag in CONTAINERS:
                above = next((p for _, _, p in reversed(stack) if p), "")
                path = f"{above}/{tag}"
                if tag not in NEVER_ASIDE:  # the classes of those often differ from page to page
                    path += "".join("." + re.sub(r"\d+", "#", c).replace("/", "|") for c in named.get("class", "").split())
            stack.append((tag, tag in ASIDE or tag not in NEVER_ASIDE and any(ASIDE_NAMES.search(v) for v in named.values()), path))
    parts.append(page[at:])
    yield from ended()


def around(path: str) -> list[str]:
    """The path and those of all containers around it, the page first."""
    parts = path.split("/")
    return ["/".join(parts[:n]) for n in range(1, len(parts) + 1)]


def best_container(found: list[tuple[str, str, bool]]) -> str | None:
    """Path of the innermost container that holds the running text of a page's blocks; null if there is none.

    What lies in an ``article`` belongs together, so nothing inside one is chosen.
    """
    own, held = Counter(), Counter()
    for text, at, linked in found:
        if not linked:
            own[at] += len(text)
    for at, size in own.items():
        for path in around(at):
            held[path] += size
    best = ""
    for path in sorted(held, key=lambda p: p.count("/")):
        tag = path.rpartition("/")[2].partition(".")[0]
        if path.startswith(best + "/") and not best.endswith("/article") and held[path] > MADE_FOR_IT.get(tag, MOST) * held[best]:
            best = path
    return best if held else None


def layout_of(found: list[tuple[str, str, bool]]) -> tuple[bytes, list[str]]:
    """The paths of all containers with text, and a fingerprint of them."""
    paths = sorted({path for at in {at for _, at, _ in found} for path in around(at)})
    return hashlib.blake2b("\n".join(paths).encode("utf-8", "replace"), digest_size=16).digest(), paths


def inside(path: Column, container: Column) -> Column:
    return F.concat(path, F.lit("/")).startswith(F.concat(container, F.lit("/")))


def agreed_containers(pages: DataFrame) -> DataFrame:
    """``_host``, ``_layout`` and ``_chosen``: the container to read for each set of containers that occurs on a host.

    ``pages`` has ``_host`` and ``html``. From the page itself the way leads
    inwards, each time to the container with the most votes.
    """

    @F.pandas_udf("layout binary, paths array<string>, best string")
    def vote(texts: pd.Series) -> pd.DataFrame:
        found = [list(blocks(t)) for t in texts]
        return pd.DataFrame([(*layout_of(f), best_container(f)) for f in found], columns=["layout", "paths", "best"])

    votes = (
        pages.select("_host", vote("html").alias("v")).groupBy("_host", "v.layout", "v.best")
        .agg(F.any_value("v.paths").alias("paths"), F.count("*").alias("n")).checkpoint()
    )  # a filter before the checkpoint would read every page twice
    present = votes.where("best is not null").select("_host", "layout", "best", "n", F.explode("paths").alias("path"))
    agreed = (
        present.groupBy("_host", "path").agg(F.sum("n").alias("pages"), F.sum(F.when(inside(F.col("best"), F.col("path")), F.col("n")).otherwise(0)).alias("votes"))
        .where("2 * votes >= pages").select("_host", "path", "votes")
    )
    ranked = F.array_sort(F.collect_set(F.struct((-F.col("votes")).alias("order"), F.length("path").alias("length"), "path")))
    inwards = F.aggregate(ranked, F.lit(""), lambda at, x: F.when(inside(x["path"], at), x["path"]).otherwise(at))
    return present.join(agreed, ["_host", "path"]).groupBy("_host", F.col("layout").alias("_layout")).agg(inwards.alias("_chosen"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` with ``text`` added or replaced; it needs ``url`` and ``html``.

    White space inside a block becomes one space, character references are
    decoded, blocks are joined by line breaks. The text is empty for null or
    empty pages and for those without article text. Pages whose URL is null
    or has no host vote together.
    """

    @F.pandas_udf("layout binary, texts array<string>, places array<string>")
    def read(texts: pd.Series) -> pd.DataFrame:
        found = [list(blocks(t)) for t in texts]
        return pd.DataFrame([(layout_of(f)[0], [b[0] for b in f], [b[1] for b in f]) for f in found], columns=["layout", "texts", "places"])

    hosted = pages.withColumn("_host", host_of(F.col("url")))
    chosen = agreed_containers(hosted.select("_host", "html")).checkpoint()
    parsed = hosted.withColumn("_read", read("html")).withColumn("_layout", F.col("_read.layout"))
    kept = F.filter("_read.texts", lambda _, i: inside(F.get("_read.places", i), F.coalesce("_chosen", F.lit(""))))
    joined = parsed.join(if_small(chosen), ["_host", "_layout"], "left").withColumn("text", F.array_join(kept, "\n"))
    return joined.select(*dict.fromkeys([*pages.columns, "text"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
