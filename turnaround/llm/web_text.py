"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from the same templates. The wrapper of a host is an
expression for the token streams of its pages: a sequence of elements, each with a
sequence inside, where every element may be optional or repeated. There are no
alternatives. It is found by aligning one stream after the other with what the
earlier ones gave:

* an element that only one side has is optional;
* elements that come again right after themselves, alone or several in turn, are
  one repeated group;
* text that differs between pages is a slot, text that never does is template.

Every page counts. Streams are aligned in parts of bounded size, and the wrappers of
the parts are aligned in the same way until a host has one, so a host with most of
the pages is no heavier for a task than others. All pages are then read by matching
them with the wrapper of their host. An element is judged by the pages that have it,
so a layout that only a few pages use is judged by these pages.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.llm.common import join_spread, read, stored

#: Pages with different texts on which an element must have the same text before it
#: counts as part of the template; they must also be most pages of the host.
REPEATS = 3
#: Streams or wrappers that are aligned in one group.
TOGETHER = 500

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6".split())
#: An open element of the first kind ends where one of the others begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_OTHER_TAGS = set("head nav header footer aside menu dialog object".split())
_OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply "
    "respond share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Kinds of elements: usual ones, those that never hold running text, those whose
#: names say so, and those marked as the main text.
USUAL, OTHER, NAMED, MAIN = range(4)
_WHOLE = {"html", "body", "main", "article"}


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) >> 2


class Group:
    """An element of a wrapper with the groups inside of it, and what is known from
    the ``pages`` that have it: the running text in it (``size``) and on these pages
    (``total``), and a number for its ``text``, or None for a slot.

    ``repeated`` is empty or names the first element of the repeated group that it
    belongs to. ``at`` has the places of its elements in a page that is being read."""

    __slots__ = ("name", "named", "pages", "size", "total", "text", "optional", "repeated", "inner", "at")

    def __init__(self, name, named, pages, size, total, text, optional=False, repeated="", at=()):
        self.name, self.named, self.pages, self.size, self.total, self.text = name, named, pages, size, total, text
        self.optional, self.repeated, self.inner, self.at = optional, repeated, [], list(at)


def aligned(have: list[Group], new: list[Group]) -> Iterator[tuple[Group | None, Group | None]]:
    """The groups of two sequences in order, in pairs of the same name. At a mismatch
    the nearer of the next two matches is taken; what it skips has no partner."""
    i = j = 0
    places = None
    while i < len(have) and j < len(new):
        if have[i].name == new[j].name:
            yield have[i], new[j]
            i, j = i + 1, j + 1
            continue
        if places is None:
            places = defaultdict(list), defaultdict(list)
            for found, groups in zip(places, (have, new)):
                for at, group in enumerate(groups):
                    found[group.name].append(at)
        skips = []
        for found, name, start in ((places[0], new[j].name, i), (places[1], have[i].name, j)):
            later = found.get(name, ())
            at = bisect_left(later, start)
            skips.append(later[at] - start if at < len(later) else len(have) + len(new))
        if min(skips) == len(have) + len(new):
            skips = [1, 1]
        elif skips[0] <= skips[1]:
            skips[1] = 0
        else:
            skips[0] = 0
        yield from ((group, None) for group in have[i : i + skips[0]])
        yield from ((None, group) for group in new[j : j + skips[1]])
        i, j = i + skips[0], j + skips[1]
    yield from ((group, None) for group in have[i:])
    yield from ((None, group) for group in new[j:])


def merge(have: Group, new: Group, one_page: bool = False) -> None:
    """Align ``new`` with ``have`` and add it there. Within ``one_page`` they are two
    turns of a repeated group, so their texts add up; otherwise texts that differ
    become a slot."""
    todo = [(have, new)]
    while todo:
        a, b = todo.pop()
        a.size += b.size
        a.at += b.at
        a.optional |= b.optional
        a.repeated = a.repeated or b.repeated
        if one_page:
            a.text = (a.text + b.text) % (1 << 62)
        else:
            a.pages += b.pages
            a.total += b.total
            a.text = a.text if a.text == b.text else None
        inner = []
        for x, y in aligned(a.inner, b.inner):
            if x and y:
                todo.append((x, y))
            else:
                (x or y).optional = True
            inner.append(x or y)
        a.inner = inner


def folded(groups: list[Group]) -> list[Group]:
    """A sequence of a page in which repeated groups stand once."""
    out, last = [], {}
    for group in groups:
        out.append(group)
        before = last.get(group.name)
        if before is not None:
            length = len(out) - 1 - before
            start = before + 1 - length
            if start >= 0 and all(x.name == y.name for x, y in zip(out[start : before + 1], out[before + 1 :])):
                for at in range(start, before + 1):
                    merge(out[at], out[at + length], one_page=True)
                    out[at].repeated = out[start].name
                    last[out[at].name] = at
                del out[before + 1 :]
                continue
        last[group.name] = len(out) - 1
    return out


def parse(page: str | None) -> tuple[list[tuple[int, str, int]], list[tuple[int, str]]]:
    """The block elements of a page in order, each with the index of the one above,
    its name and its kind, and the texts, each with the index of its element.

    The first element is the page. Missing end tags are supplied, unknown ones
    skipped; inline tags are dropped from the text."""
    text, last = page or "", 0
    elements, found, stack, opened = [(0, "page", USUAL)], [], [(0, "page")], Counter()

    def write(piece: str) -> None:
        place = (stack[-1][0], len(elements))
        if found and found[-1][0] == place:
            found[-1][1].append(piece)
        elif piece.strip():
            found.append((place, [piece]))

    def close(at: int) -> None:
        for _, tag in stack[at:]:
            opened[tag] -= 1
        del stack[at:]

    for token in _TOKEN.finditer(text):
        write(text[last : token.start()])
        last, tag = token.end(), (token["tag"] or "").lower()
        if not tag or token["raw"]:
            continue
        if tag == "br":
            write(" ")
        elif token["close"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag))
        else:
            names = " ".join(filter(None, chain.from_iterable(_NAMES.findall(token["attrs"])))).lower() if "=" in token["attrs"] else ""
            words = set(re.split(r"[^a-z]+", names)) - {""}
            if opened["article"]:  # its header is the headline
                words.discard("header")
            # some sites have the whole page in a form
            kind = (NAMED if tag == "form" else OTHER if tag in _OTHER_TAGS and not (tag == "header" and opened["article"]) else MAIN if tag in ("article", "main") or "main" in words and not words & _OTHER_NAMES
                    else NAMED if tag not in _WHOLE and words & _OTHER_NAMES else USUAL)
            if tag in _VOID or tag in _INLINE and kind not in (OTHER, NAMED):
                continue
            if tag not in _INLINE and stack[-1][1] in _PARAGRAPHS or tag in _ENDS.get(stack[-1][1], ()):
                close(len(stack) - 1)
                if tag == "tr" and stack[-1][1] == "tr":
                    close(len(stack) - 1)
            above = stack[-1][0]
            stack.append((len(elements), tag))
            opened[tag] += 1
            elements.append((above, " ".join([tag, *sorted(words)]), kind))
    write(text[last:])
    texts = ((place[0], " ".join(html.unescape("".join(pieces)).split())) for place, pieces in found)
    return elements, [(at, text) for at, text in texts if text]


def stream(elements: list[tuple[int, str, int]], texts: list[tuple[int, str]]) -> Group:
    """The elements with text of a parsed page as a wrapper for this page alone.

    The running text is that marked as the main text. Marks inside of elements
    named like other parts, such as each of the comments, count only if there are
    no others and they hold most of the text. Without marks, all text counts."""
    places = [USUAL]  # where an element lies: OTHER and MAIN as such, NAMED for no mark or one that is inside of a named element
    marked = [False]
    for above, _, kind in elements[1:]:
        place = places[above]
        places.append(place if place in (OTHER, MAIN) else kind if kind == OTHER or place == USUAL else NAMED)
        marked.append(marked[above] or kind == MAIN)
    texts = [(at, text) for at, text in texts if places[at] != OTHER]
    clear = any(places[at] == MAIN for at, _ in texts)
    inside = 2 * sum(len(t) for at, t in texts if marked[at]) > sum(len(t) for _, t in texts)
    sizes, numbers = [0] * len(elements), [0] * len(elements)
    for at, text in texts:
        sizes[at] += len(text) if (places[at] == MAIN if clear else marked[at] or not inside) else 0
        numbers[at] += _digest(text)
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i][0]] += sizes[i]
        numbers[elements[i][0]] += numbers[i]
    groups = [Group(name, kind == NAMED, 1, size, sizes[0], number % (1 << 62), at=[i]) if number or not i else None
              for i, ((_, name, kind), size, number) in enumerate(zip(elements, sizes, numbers))]
    for (above, *_), group in zip(elements[1:], groups[1:]):
        if group:
            groups[above].inner.append(group)
    for group in reversed(groups):
        if group:
            group.inner = folded(group.inner)
    return groups[0]


def written(wrapper: Group) -> str:
    """A wrapper as text: its groups in order, each after its depth."""
    out, todo = [], [(0, wrapper)]
    while todo:
        depth, g = todo.pop()
        out.append((depth, g.name, int(g.named), g.pages, g.size, g.total, g.text, int(g.optional), g.repeated))
        todo += [(depth + 1, inner) for inner in reversed(g.inner)]
    return json.dumps(out, separators=(",", ":"))


def wrapper_of(text: str) -> Group:
    """The wrapper that :func:`written` gave."""
    open_groups = []
    for depth, *values in json.loads(text):
        del open_groups[depth:]
        open_groups.append(Group(*values))
        if depth:
            open_groups[depth - 1].inner.append(open_groups[depth])
    return open_groups[0]


def inferred(wrappers: list[str]) -> Group:
    """One wrapper from those of several pages or parts of a host.

    Groups on under a hundredth of the pages are left out, so that a wrapper doesn't
    grow with the number of pages; each page that has them judges them by itself."""
    whole = wrapper_of(wrappers[0])
    for other in wrappers[1:]:
        merge(whole, wrapper_of(other))
    todo = [whole]
    while todo:
        group = todo.pop()
        group.inner = [inner for inner in group.inner if 100 * inner.pages >= whole.pages]
        todo += group.inner
    return whole


def extract(page: str | None, wrapper: Group | None) -> str:
    """The running text of a page: all but that of other parts and of the template.

    Elements named like other parts stay if they hold most of the running text. If
    some of what is left is marked as the main text, only that is read."""
    elements, texts = parse(page)
    own = stream(elements, texts)
    holding, repeated = set(), set()
    todo = [(wrapper, own)]
    while todo:
        known, group = todo.pop()
        judge = known or group
        if judge.named and 2 * judge.size > judge.total:
            holding.update(group.at)
        if known and known.text is not None and known.pages >= REPEATS and 2 * known.pages > wrapper.pages:
            repeated.update(group.at)
        todo += [(x, y) for x, y in aligned(known.inner if known else [], group.inner) if y]
    gone, marked, same = [False], [False], [False]
    for i, (above, _, kind) in enumerate(elements[1:], 1):
        gone.append(gone[above] or kind == OTHER or kind == NAMED and i not in holding)
        marked.append(marked[above] or kind == MAIN)
        same.append(not marked[-1] and (same[above] or i in repeated))
    texts = [(at, text) for at, text in texts if not gone[at]]
    texts = [(at, text) for at, text in texts if not same[at]] or texts
    return "\n".join([text for at, text in texts if marked[at]] or [text for _, text in texts])


def wrappers(pages: DataFrame) -> DataFrame:
    """_host and its ``_wrapper`` as text, for every host of ``pages`` (_host, html)."""

    def streams(batches):
        for batch in batches:
            found = ((host.as_py(), stream(*parse(page.as_py()))) for host, page in zip(batch["_host"], batch["html"]))
            yield _table([(host, own.text, written(own)) for host, own in found], _WRAPPERS)

    def merged(key: tuple, group: pa.Table) -> pa.Table:
        # the order of the pages decides where optional groups stand, so it must be the same in every run
        whole = inferred(sorted(group["_wrapper"].to_pylist()))
        return pa.Table.from_batches([_table([(key[0].as_py(), key[1].as_py(), written(whole))], _WRAPPERS)])

    columns = "_host string, part long, _wrapper string"
    # copies of a page say nothing about what repeats
    found = pages.select("_host", "html").mapInArrow(streams, columns).groupBy("_host", "part").agg(F.max("_wrapper").alias("_wrapper"))
    found = stored(found, "wrappers")
    parts = found.count()
    while parts > 1:
        parts = -(-parts // TOGETHER)
        found = found.withColumn("part", F.pmod("part", F.lit(parts)))
        found = stored(found.groupBy("_host", "part").applyInArrow(merged, columns), "wrappers")
    return found.select("_host", "_wrapper")


_WRAPPERS = pa.schema([("_host", pa.string()), ("part", pa.int64()), ("_wrapper", pa.string())])
_TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(list(zip(*rows)) or [[]] * len(schema), schema)], schema=schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url,
    html; other columns are ignored). Blocks of text are separated by a line
    break. A null or empty page has an empty text; pages without a host in
    their url count as one host."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1)), F.lit(""))
    own = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("_host"))

    def read_pages(batches):
        known = lru_cache(1000)(wrapper_of)
        for batch in batches:
            out = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "_wrapper"))):
                page_id, url, page, wrapper = (value.as_py() for value in row)
                text = extract(page, known(wrapper))
                out.append((page_id, url, text, len(text)))
                if len(out) == 500:
                    yield _table(out, _TEXTS)
                    out = []
            yield _table(out, _TEXTS)

    return join_spread(own, wrappers(own), ["_host"]).mapInArrow(read_pages, "page_id long, url string, text string, n_chars long")


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read(spark, data_dir, "pages"))
