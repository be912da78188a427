"""Main text of web pages by template deduction.

Pages of one host share a template. A first pass notes the containers and texts that stand on
each page, with their place: the path of the containers around them. Those that occur equally
often on the same pages have the same occurrence vector, which shows as the same checksum over
pages and counts; they form a class. A class found on most pages of a host belongs to its
template if its members keep one order there and if it nests: no other class may begin inside
it and end outside. Pages with the same content count once, so an article is no template for
being copied.

What the template leaves open on a page is then read. An article that the page marks as such is
read whole. Elsewhere the texts of the template go. Menus, headers, footers, forms, adverts,
notices and comments go by their elements or by names such as ``cookie-notice``. A name that
only begins like one (``share-buttons``, but also ``share-prices``) tells nothing by itself: such
a part goes if the template of the host holds it.

Only counts are gathered by host, so a host of any size is no burden to one task.

Defined cases: null and empty pages have an empty text; repeated rows have equal texts; an empty
table gives an empty result; markup that is never closed ends with its container; a page without
an article gives the text outside left-out containers; hosts with fewer than ``LEAST_PAGES``
different pages show no template, so their pages go by elements and names alone.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import hot_lookup, stored

#: A template needs so many pages, and its parts occur on this share of them.
LEAST_PAGES, MOST_OF_PAGES = 8, 0.8

#: Elements without content of their own.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold larger parts of a page.
CONTAINERS = set("body article main section div nav header footer aside form table ul ol dl".split())
#: Elements that are never main text.
LEFT_OUT = set("head nav footer aside form script style noscript template iframe svg canvas object button select textarea dialog menu".split())
LEFT_OUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
#: Words that end the class or id of a part besides the article.
LEFT_OUT_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead menu modal"
    " nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words before such a word that make it tell of something else, as in ``has-sidebar``.
TURNED_BY = {"has", "with", "no", "without", "is", "hide", "non"}
#: Elements that a next one of the same kind ends.
ENDED_BY_NEXT = {"li", "dd", "dt", "tr", "td", "th"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'<])*?)>|<[!?][^>]*+>|[^<]++|<", re.DOTALL)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _names(tag: str, attributes: str, article: bool) -> tuple[str, bool, bool]:
    """The first class or id of a tag, whether its names tell that it is left out, and whether they may.

    A header inside an article is its title. The names of a whole page tell nothing of its text, those
    of an article only whether it is a reader's comment.
    """
    label, out, perhaps = "", False, False
    telling = {"body": set(), "main": set(), "article": {"comment", "comments"}}.get(tag, LEFT_OUT_WORDS)
    telling = telling - {"header"} if article else telling
    for kind, *values in NAMED.findall(attributes):
        value = next((v for v in values if v), "").lower()
        if kind.lower() == "role":
            out |= value in LEFT_OUT_ROLES and tag not in ("body", "main", "article")
            continue
        label = label or value.split(" ")[0][:40]
        for name in value.split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if telling.intersection(words) and not TURNED_BY.intersection(words):
                out |= words[-1] in telling
                perhaps = True
    return label, out, perhaps and not out


def blocks(page: str) -> list[tuple[str, str, bool, bool, str]]:
    """``place, text, left out, in an article, doubtful part`` of each block of text on a page, in order.

    The doubtful part is the place of the outermost container whose name only may tell that it is left out.
    """
    found: list[tuple[str, str, bool, bool, str]] = []
    stack: list[tuple[str, str, bool, bool, str]] = [("", "", False, False, "")]  # the same after the tag
    words: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            found.append((stack[-1][1], text, *stack[-1][2:]))
        words.clear()

    at = 0
    while match := TOKEN.match(page, at):
        at, (closing, tag, attributes) = match.end(), match.groups()
        if tag is None:
            if not match[0].startswith(("<!", "<?")) and stack[-1][0] not in INLINE:
                words.append(match[0])
            continue
        tag = tag.lower()
        top, place, out, article, doubt = stack[-1]
        label, named_out, perhaps = _names(tag, attributes, article) if attributes and not closing else ("", False, False)
        if tag in INLINE:
            # Only an inline part that is left out, and what is in it, goes on the stack.
            if tag in VOID:
                words.append(" ")
            elif closing and top == tag:
                stack.pop()
            elif not closing and (named_out or top in INLINE):
                stack.append((tag, place, True, article, doubt))
            continue
        close_block()
        if closing:
            open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if open_at:
                del stack[open_at:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag == "body":
                del stack[1:]
            elif top == "p" or top == tag and tag in ENDED_BY_NEXT:
                stack.pop()
            top, place, out, article, doubt = stack[-1]
            left_out = out or named_out or tag in LEFT_OUT or (tag == "header" and not article)
            if tag in CONTAINERS or left_out != out:
                place = f"{place}/{tag}.{label}" if label else f"{place}/{tag}"
                stack.append((tag, place, left_out, article or tag in ("article", "main"), doubt or (place if perhaps else "")))
    close_block()
    return found


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^(?:[A-Za-z+.-]*://)?([^/?#]*)", 1))


def text_key(place: str, text: str = "") -> int:
    """The key of a text at its place; without a text, of the container."""
    return zlib.crc32(f"{place}\n{text}".encode("utf-8", "surrogatepass"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each container and text occurs on a page and where first; without a key, the page itself.

    Texts of an article are its own, so only their containers are noted.
    """
    for batch in batches:
        rows = []
        for host, page in zip(*(batch[c].to_pylist() for c in ("host", "html"))):
            found = [b for b in blocks(page or "") if not b[2]]
            content = "\n".join(f"{b[0]}\n{b[1]}" for b in found).encode("utf-8", "surrogatepass")
            of = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "big", signed=True)
            keys, before = [], None
            for place, text, _, article, _ in found:
                keys += [text_key(place)] * (place != before) + [text_key(place, text)] * (not article)
                before = place
            first = {key: at for at, key in reversed(list(enumerate(keys)))}
            rows += [(host, of, None, 1, 0), *((host, of, key, n, first[key]) for key, n in Counter(keys).items())]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "page", "key", "times", "at"])


def crossing(classes: list[int]) -> set[int]:
    """Classes that do not nest, given the class of each template part of a page in order.

    A class that is still unfinished when one around it goes on has members in two of its slots.
    """
    left, open_classes, found = Counter(classes), [], set()
    for c in classes:
        if c in open_classes:
            while open_classes[-1] != c:
                inner = open_classes.pop()
                if left[inner]:
                    found.add(inner)
        else:
            open_classes.append(c)
        left[c] -= 1
        if not left[c]:
            open_classes.pop()
    return found


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The order of each class on a page; classes that do not nest there are left out."""
    for batch in batches:
        rows = []
        for host, parts in zip(batch["host"].to_pylist(), batch["parts"].to_pylist()):
            bad = crossing([p["vector"] for p in parts])
            order: dict[int, int] = {}
            for p in parts:
                order[p["vector"]] = zlib.crc32(p["key"].to_bytes(8, "big"), order.get(p["vector"], 0))
            rows += [(host, vector, value) for vector, value in order.items() if vector not in bad]
        columns = zip(*rows) if rows else [[]] * 3
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "vector", "form"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """For each host: ``host_rows``, and the keys of the containers and texts of its template as ``fixed``.

    ``pages`` has ``host`` and ``html``.
    """
    seen = pages.select("host", "html").mapInArrow(_parts, "host string, page long, key long, times long, at long")
    seen = stored(seen.groupBy("host", "key", "page", "times", "at").agg(F.count(F.lit(1)).alias("copies")), "page-parts")
    vector = F.bit_xor(F.xxhash64("page", "times")).alias("vector")
    parts = seen.groupBy("host", "key").agg(vector, F.count(F.lit(1)).alias("pages"), F.sum("copies").alias("copies"))
    hosts = parts.where("key IS NULL").select("host", F.col("pages").alias("host_pages"), F.col("copies").alias("host_rows"))
    common = parts.where("pages > 1 AND key IS NOT NULL").join(hosts, "host")
    common = common.where((F.col("host_pages") >= LEAST_PAGES) & (F.col("pages") >= MOST_OF_PAGES * F.col("host_pages")))
    common = stored(common.select("host", "key", "vector", "host_pages"), "page-classes")

    # A page holds few parts of the template, so each page is one small group.
    placed = seen.join(common, ["host", "key"]).groupBy("host", "page")
    placed = placed.agg(F.sort_array(F.collect_list(F.struct("at", "key", "vector"))).alias("parts"))
    forms = placed.mapInArrow(_shapes, "host string, vector long, form long").groupBy("host", "vector", "form").agg(F.count(F.lit(1)).alias("n"))
    usual = forms.groupBy("host", "vector").agg(F.max("n").alias("n"))
    valid = common.join(usual, ["host", "vector"]).where(F.col("n") >= MOST_OF_PAGES * F.col("host_pages"))
    template = valid.groupBy("host").agg(F.collect_list("key").alias("fixed"))
    return hosts.select("host", "host_rows").join(template, "host", "left")


def main_text(page: str, fixed: Collection[int]) -> str:
    """The article of a page: what the template leaves open, joined by line breaks."""
    found = [b for b in blocks(page) if not b[2] and not (b[4] and text_key(b[4]) in fixed)]
    if any(b[3] for b in found):
        return "\n".join(b[1] for b in found if b[3])
    return "\n".join(b[1] for b in found if not fixed or text_key(b[0], b[1]) not in fixed)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``."""
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = stored(deduce_templates(pages), "templates")
    total = templates.agg(F.coalesce(F.sum("host_rows"), F.lit(0))).first()[0]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("html", "fixed"))
            texts = [main_text(page or "", set(fixed or ())) for page, fixed in zip(*columns)]
            size = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), size], names=["page_id", "url", "text", "n_chars"])

    met = hot_lookup(pages, templates, "host", "host_rows", total).select("page_id", "url", "html", "fixed")
    return met.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
