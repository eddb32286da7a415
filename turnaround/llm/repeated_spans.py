"""Remove long passages that an earlier text already has.

The runs of ``span`` words are the edges of a De Bruijn graph of the corpus. There
are as many as words, so they aren't handled one by one:

1. Every edge has an anchor, the run of a few words in it with the least hash.
   Successive edges of a text with the same anchor form a path. Two equal edges
   have equal anchors, so only paths that meet at an anchor can share edges.
2. Where all texts have the same path at an anchor, the graph doesn't branch there:
   the path stays whole, and all of its occurrences but the first are repeated.
3. Where texts have different paths at an anchor, the graph branches. One occurrence
   of each different path is taken apart into its edges, which are looked up one by
   one. Anchors that very many different paths share are taken apart at once.

A path or an edge is known by 128 bits of hashes of all its words, at the source
coordinates (doc_id, hash of the text, number of the word) where it was read. The
order of these coordinates decides which occurrence is the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.llm.common import join_spread, read, stored
from turnaround.llm.decontaminate import run_hashes

#: Words of an anchor.
ANCHOR = 8
#: Bytes of text that are cut into paths at a time; a longer text is cut alone.
CHUNK = 1 << 23
#: An anchor with more than one in so many paths is taken apart at once.
OFTEN = 1000
_PLACE = ["doc", "body", "start"]


def word_hashes(text: bytes | None) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, (text or b"").split()), np.uint64)


def paths(words: np.ndarray, owner: np.ndarray, span: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, check hash, first word and number of edges of each path in some
    texts that follow one another; ``owner`` has the number of each word's text."""
    if len(words) < span:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    runs, edges = run_hashes(words, anchor), run_hashes(words, span)
    at = np.arange(len(edges))
    inside = owner[: len(edges)] == owner[span - 1 :]
    least = at + sliding_window_view(runs, span - anchor + 1).argmin(axis=1)
    begins = inside & np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]]
    first = np.flatnonzero(begins)
    size = np.diff(np.append(np.cumsum(inside)[first] - 1, inside.sum()))
    # the first and the last edge have all words of the path
    check = (edges[first] * np.uint64(0x9E3779B97F4A7C15) ^ edges[first + size - 1]) + size.astype(np.uint64)
    return runs[least[first]], check, first, size


def _chunks(batches) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Keys and texts in lists of bounded size."""
    for batch in batches:
        docs, bodies, texts, size = [], [], [], 0
        for doc, body, text in zip(batch["doc"].to_pylist(), batch["body"].to_pylist(), batch["text"]):
            text = text.as_py() or b""
            if texts and size + len(text) > CHUNK:
                yield docs, bodies, texts
                docs, bodies, texts, size = [], [], [], 0
            docs.append(doc)
            bodies.append(body)
            texts.append(text)
            size += len(text)
        if texts:
            yield docs, bodies, texts


def _keyed(docs: DataFrame) -> DataFrame:
    """The key of each text. ``body`` tells apart texts that share a doc_id."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.hash("text").alias("body"),
                       F.col("text").cast("binary").alias("text"))


def cut_into_paths(docs: DataFrame, span: int, anchor: int) -> DataFrame:
    """The paths of all texts. Those equal to an earlier one of the same chunk are
    marked ``later``, so that a passage which many texts have weighs little in the
    shuffle."""

    def cut(batches):
        for docs, bodies, texts in _chunks(batches):
            order = sorted(range(len(texts)), key=lambda i: (docs[i], bodies[i]))
            hashed = [word_hashes(texts[i]) for i in order]
            lengths = np.array([len(h) for h in hashed])
            owner = np.repeat(np.arange(len(order)), lengths)
            meeting, check, first, size = paths(np.concatenate(hashed), owner, span, anchor)
            doc, body = np.array(docs, np.int64)[order][owner[first]], np.array(bodies, np.int32)[order][owner[first]]
            start = first - (np.cumsum(lengths) - lengths)[owner[first]]
            # the rows are in the order of their coordinates, which a stable sort keeps among equal paths
            same = np.argsort(meeting ^ check * np.uint64(0xC2B2AE3D27D4EB4F), kind="stable")
            group = np.r_[True, (meeting[same][1:] != meeting[same][:-1]) | (check[same][1:] != check[same][:-1])][: len(same)]
            lead = same[group][np.cumsum(group) - 1]
            later = np.zeros(len(same), bool)
            later[same] = (doc[same] != doc[lead]) | (body[same] != body[lead]) | (start[same] != start[lead])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                doc, body, start.astype(np.int32), size.astype(np.int16), meeting.view(np.int64), check.view(np.int64), later)],
                names=[*_PLACE, "size", "anchor", "check", "later"])

    return _keyed(docs).mapInArrow(cut, "doc long, body int, start int, size short, anchor long, check long, later boolean")


def _listed(places: DataFrame) -> DataFrame:
    """The first word and the number of edges of all ``places`` of each text."""
    return places.groupBy("doc", "body").agg(F.collect_list(F.struct("start", "size")).alias("places"))


def edges_of(docs: DataFrame, branching: DataFrame, span: int) -> DataFrame:
    """Hashes ``h`` and ``g`` and the place of every edge of some paths."""

    def take_apart(batches):
        for batch in batches:
            for doc, body, text, places in zip(*(batch[c] for c in ("doc", "body", "text", "places"))):
                hashed = word_hashes(text.as_py())
                starts, sizes = places.values.field("start").to_numpy(), places.values.field("size").to_numpy().astype(np.int64)
                at = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                h, g = run_hashes(hashed, span)[at], run_hashes(hashed ^ np.uint64(0xC2B2AE3D27D4EB4F), span)[at]
                same = np.ones(len(at), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    h.view(np.int64), g.view(np.int64), same * doc.as_py(), (same * body.as_py()).astype(np.int32), at.astype(np.int32))],
                    names=["h", "g", *_PLACE])

    texts = _keyed(docs).join(_listed(branching), ["doc", "body"])
    return texts.mapInArrow(take_apart, "h long, g long, doc long, body int, start int")


def repeated_places(docs: DataFrame, span: int = 20, anchor: int = ANCHOR) -> DataFrame:
    """doc, body, start and size: from the word ``start`` on, ``size`` successive runs
    of ``span`` words each begin a sequence that also starts earlier."""
    found = stored(cut_into_paths(docs, span, anchor), "paths")
    place = F.struct(*_PLACE)
    first = found.filter("not later")
    # a sketch names the most common anchors; that only decides how these are looked up
    counts = first.agg(F.expr("approx_top_k(anchor, 1000, 10000)").alias("top"), F.count("*").alias("n")).first()
    often = [row["item"] for row in counts["top"] or [] if OFTEN * row["count"] > counts["n"]]
    seen = F.col("anchor").isin(often) if often else F.lit(False)
    meeting = Window.partitionBy("anchor")
    before = meeting.orderBy("check", *_PLACE)
    met = first.filter(~seen).select("*", place.alias("place")).withColumns({
        "known": (F.lag("check").over(before) == F.col("check")) & (F.lag("place").over(before) != F.col("place")),
        "branches": F.min("check").over(meeting) != F.max("check").over(meeting)})
    columns = [*_PLACE, "size"]
    met = stored(met.select(*columns, F.coalesce("known", F.lit(False)).alias("known"), "branches").filter("known or branches"), "paths")
    branching = met.filter("not known").select(*columns).unionByName(first.filter(seen).select(*columns))
    edges = stored(edges_of(docs, branching, span), "edges")
    firsts = edges.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last").drop("last")
    again = join_spread(edges, stored(firsts, "edges"), ["h", "g"]).filter(place != F.col("first"))
    whole = found.filter("later").select(*columns).unionByName(met.filter("known").select(*columns))
    return whole.unionByName(again.select(*_PLACE, F.lit(1).cast("short").alias("size")))


def without_repeated_spans(docs: DataFrame, span: int = 20, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` without the words that lie in a run of ``span`` words which also
    starts earlier: in a smaller doc_id, or further ahead in the same text. All runs
    are judged by the texts as given. The words left are joined by one blank. Adds
    ``n_words`` (before) and ``n_removed``; other columns stay, unless named so.

    Words lie between ASCII white space. A null or empty text has none and becomes
    empty. Rows without a doc_id come first; rows that share a doc_id are in the
    order of a hash of their texts, and equal ones count as one text and stay alike."""
    gone = _listed(repeated_places(docs, span, anchor)).withColumnsRenamed({"doc": "_doc", "body": "_body", "places": "_places"})
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    schema = T.StructType([T.StructField("text", T.StringType()) if f.name == "text" else f for f in docs.select(*own).schema] +
                          [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def keep(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, places in zip(batch["text"], batch["_places"]):
                words, n = (text.as_py() or "").encode().split(), 0
                if places.is_valid:
                    starts, sizes = places.values.field("start").to_numpy(), places.values.field("size").to_numpy()
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + sizes + (span - 1), -1)
                    left = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                    n, kept = len(words) - len(left), [words[i] for i in left.tolist()]
                texts.append(b" ".join(kept if places.is_valid else words).decode())
                counts.append(len(words))
                removed.append(n)
            arrays = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in own]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    doc = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))
    marked = docs.join(gone, (doc == gone["_doc"]) & (F.hash(docs["text"]) == gone["_body"]), "left")
    return marked.select(*own, "_places").mapInArrow(keep, schema)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and the checksum of what is left of every document."""
    kept = without_repeated_spans(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
