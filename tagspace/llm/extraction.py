"""Main text of web pages by wrappers inferred from pages of the same host.

A page is a stream of tags and text.  Two streams of one host are aligned: what
both have is fixed, a run that repeats becomes a repeated group, what one of
them lacks becomes an optional group, and differing text becomes a slot.  The
result, a regular expression without alternatives, is aligned with the next
stream until all are covered.  Slots in menus, headers, footers, adverts and the
like are left out.  Of the others, a page's main text reaches from the first slot
that differs between pages to the last one; where the page marks articles, only
their slots count.

Pages are first reduced to their skeletons, of which a host has few, so a host
with any number of pages is read by many tasks and only distinct skeletons meet.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspace.llm.text import text_slices
from tagspace.llm.url_filter import url_part
from tagspace.session import checkpoint_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!?(/?[a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)",
    re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without content, which never close.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are not part of an article.
ASIDE = frozenset("nav header footer aside form head title button select dialog menu iframe".split())
#: Parts that class, id or role names of such elements consist of.  A name with any other part, such as
#: market-share or with-sidebar, tells nothing.
ASIDE_WORD = re.compile(r"ads?|advert\w*|banners?|comments?|cookies?|footer|header|menu|nav\w*|notices?|popups?|promo\w*|related|"
                        r"share|sidebar|social|sponsor\w*|subscribe|widgets?", re.I)
LAYOUT_WORD = re.compile(r"area|bar|block|bottom|box|buttons?|container|content|inner|items?|left|links?|list|main|outer|posts?|right|"
                         r"section|site|slot|top|unit|wrap(?:per)?|\d*", re.I)
#: Elements that hold text of their own; what they are called tells nothing either.
TEXTUAL = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th figcaption blockquote pre".split())
ARTICLE = frozenset(("article", "main"))
#: Skeletons of one host that one task aligns at first.
ALIGNED_ROWS = 200
#: Different page texts that must share a slot's text before it counts as fixed.
FIXED_TEXTS = 3
#: Bytes of wrappers that are sent to every task; more are joined by host.
MAX_BROADCAST_BYTES = 64 << 20


def named_aside(attributes: str) -> bool:
    """Whether a class, id or role among an element's attributes names a part outside any article."""
    for found in NAMED.findall(attributes):
        for name in " ".join(found).split():
            parts = re.split("[_-]", name)
            if any(map(ASIDE_WORD.fullmatch, parts)) and all(ASIDE_WORD.fullmatch(part) or LAYOUT_WORD.fullmatch(part) for part in parts):
                return True
    return False


class Open(NamedTuple):
    """An open element: its path, what lies around it, and the depth of the paragraph or item that a new one would end."""

    name: str
    path: int = 0
    article: bool = False
    outside: bool = False
    closed: bool = False
    paragraph: int = 0
    item: int = 0


class Block(NamedTuple):
    path: str
    article: bool
    outside: bool
    text: str


def text_blocks(page: str) -> Iterator[Block]:
    """Path, whether it lies in an article or outside any article text, and text of every block of a page, in order.

    Open paragraphs and list items end where the next one starts, whatever
    inline elements they left open.  A name such as sidebar may belong to
    the layout around an article, so it keeps an article out only if the page
    has had the text of another; an element such as aside always does.

    Paths are checksums carried along, and elements know what a closing or a
    new tag would end, so time grows in line with the page however deep it is.
    """
    stack = [Open("")]
    opened: Counter[str] = Counter()
    begun = False
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        nonlocal begun
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            top = stack[-1]
            begun = begun or top.article and not top.outside
            yield Block(f"{top.path:x}" + "!" * top.outside, top.article, top.outside, text)

    def close(depth: int) -> None:
        opened.subtract(element.name for element in stack[depth:])
        del stack[depth:]

    for token in TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        bare = name.lstrip("/")
        if not bare:
            continue
        if bare not in INLINE:
            yield from block()
        elif bare == "br":
            parts.append(" ")
        if name != bare:
            if opened[bare] > 0:
                depth = len(stack) - 1
                while stack[depth].name != bare:
                    depth -= 1
                close(depth)
        elif bare not in VOID:
            ended = stack[-1].paragraph if bare == "p" else stack[-1].item if bare == "li" else 0
            if ended:
                close(ended)
            top, depth, inline = stack[-1], len(stack), bare in INLINE
            named = bare not in ("html", "body", *ARTICLE, *TEXTUAL) and named_aside(token[3] or "")
            closed = bare in ASIDE or named and begun or top.closed
            outside = closed or bare not in ARTICLE and (named or top.outside)
            stack.append(Open(
                bare, top.path if inline else zlib.crc32(f"/{bare}".encode(), top.path), top.article or bare in ARTICLE, outside, closed,
                depth if bare == "p" else top.paragraph if inline else 0,
                depth if bare == "li" else top.item if inline or bare == "p" else 0))
            opened[bare] += 1
    parts.append(page[at:])
    yield from block()


def collapse(slots: list[str]) -> list[str]:
    """A sequence in which runs of up to four slots that repeat stand once."""
    for size in range(1, 5):
        kept: list[str] = []
        for slot in slots:
            kept.append(slot)
            if len(kept) >= 2 * size and kept[-size:] == kept[-2 * size:-size]:
                del kept[-size:]
        slots = kept
    return slots


def few(*hashes: Iterable[int]) -> list[int]:
    """The smallest different hashes, as many as tell whether a slot is fixed."""
    return sorted({int(value) for values in hashes for value in values})[:FIXED_TEXTS]


def align(wrapper: list[dict], other: list[dict]) -> list[dict]:
    """One wrapper that covers both: matching slots merge, the others become optional."""
    merged: list[dict] = []
    matcher = SequenceMatcher(None, [slot["path"] for slot in wrapper], [slot["path"] for slot in other], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [{"path": x["path"], "optional": x["optional"] or y["optional"], "low": min(x["low"], y["low"]),
                        "high": max(x["high"], y["high"]), "texts": few(x["texts"], y["texts"])}
                       for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            merged += [{**slot, "optional": True} for slot in [*wrapper[a:b], *other[c:d]]]
    return merged


SLOT = "array<struct<path string, optional boolean, low long, high long, texts array<long>>>"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (its slots in page order) for every host.

    A slot's low and high are the extreme hashes of its texts: they agree
    where all pages have the same text.  Its texts are hashes of a few different
    page texts that it stands in, so copies of a page count once.
    """

    def skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, dict[str, tuple[int, int, list[int]]]] = {}
        for batch in batches:
            hosts = batch.column("host").to_pylist()
            for start, texts in text_slices(batch.column("html")):
                for host, text in zip(hosts[start:], texts, strict=False):
                    hashes: dict[str, list[int]] = {}
                    slots = []
                    whole = 0
                    for slot, _, outside, words in text_blocks(text.decode()):
                        whole = whole if outside else zlib.crc32(words.encode() + b"\n", whole)
                        slots.append(slot)
                        hashes.setdefault(slot, []).append(zlib.crc32(words.encode()))
                    known = seen.setdefault((host, *collapse(slots)), {})
                    for slot, found in hashes.items():
                        low, high, held = known.get(slot, (2**32, -1, []))
                        known[slot] = min(low, *found), max(high, *found), few(held, [whole])
        rows = [{"host": host, "wrapper": [
            {"path": slot, "optional": False, "low": known[slot][0], "high": known[slot][1], "texts": known[slot][2]} for slot in slots]}
            for (host, *slots), known in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[dict] | None = None
        for other in sorted((list(map(dict, slots)) for slots in group["wrapper"]), key=lambda slots: [s["path"] for s in slots]):
            wrapper = other if wrapper is None else align(wrapper, other)
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [wrapper]})

    slot = pa.struct([("path", pa.string()), ("optional", pa.bool_()), ("low", pa.int64()), ("high", pa.int64()), ("texts", pa.list_(pa.int64()))])
    schema = pa.schema([("host", pa.string()), ("wrapper", pa.list_(slot))])
    found = pages.select("host", "html").mapInArrow(skeletons, f"host string, wrapper {SLOT}")
    found = found.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(ALIGNED_ROWS)))
    return found.groupBy("host", "part").applyInPandas(merge, f"host string, wrapper {SLOT}").groupBy("host").applyInPandas(
        merge, f"host string, wrapper {SLOT}")


def content_slots(wrapper: list[dict]) -> set[str]:
    """Paths whose text differs between a host's pages; text of menus and the like never belongs."""
    inside = [slot for slot in wrapper if not slot["path"].endswith("!")]
    return {slot["path"] for slot in inside if slot["low"] != slot["high"] or len(slot["texts"]) < FIXED_TEXTS}


def main_text(blocks: Iterable[Block], content: set[str]) -> str:
    """The main text of a page: its blocks from the first of the host's content slots to the last.

    What stands between them belongs to it, such as a subheading that all
    pages share; what all pages repeat before or after them does not.  Where
    the page marks articles, only blocks in these count, and all of them if
    they have no content slot.
    """
    inside = [block for block in blocks if not block.outside]
    articles = [block for block in inside if block.article]
    kept = articles or inside
    slots = [at for at, block in enumerate(kept) if block.path in content]
    return "\n".join(block.text for block in (kept[slots[0]:slots[-1] + 1] if slots else articles))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page; blocks are parted by line ends.

    Null and empty html, and pages of nothing but menus and the like, give an
    empty text.  Pages without a host share one wrapper.  Repeated rows keep
    their own rows; extra columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
                        url_part(F.col("url"), 1).alias("host"))
    wrappers = infer_wrappers(rows).select("host", F.to_json("wrapper").alias("wrapper")).checkpoint()
    if (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content: dict[str, set[str]] = {}
        for batch in batches:
            known = batch.column("wrapper").to_pylist()
            for start, texts in text_slices(batch.column("html")):
                found = []
                for wrapper, text in zip(known[start:], texts, strict=False):
                    if wrapper not in content:
                        content[wrapper] = content_slots(json.loads(wrapper or "[]"))
                    found.append(main_text(text_blocks(text.decode()), content[wrapper]))
                rest = [batch.column(name)[start:start + len(texts)] for name in ("page_id", "url")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(found, pa.string())], names=["page_id", "url", "text"])

    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        extract, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string")
