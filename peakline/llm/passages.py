"""Removal of passages that repeat anywhere in the corpus.

A word goes if some window of consecutive words around it also starts at another place, in the
same document or any other. Corpus-wide matching runs in shards that hold only text that could
match:

1. Every window is led by its *anchor*, the first of its runs of a few words with the smallest
   hash. Successive windows led from the same place form one segment. Equal windows have equal
   anchors, so an anchor that leads from one place only rules out all its windows.
2. Segments with repeated anchors are dealt out by anchor, equal segments once with their count.
3. Each shard puts its segments into an FM-index (``fm_index``) and searches them backward for
   the spans that occur twice or more.

An anchor with very many segments does not stay together: its segments are cut into single
windows, which are dealt out by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.llm.fm_index import repeated_spans
from peakline.llm.rows import checkpointed, id_type, join_rows, keyed_texts
from peakline.llm.words import chunks, hash_runs, hash_spans, mix, run_starts, split_words

#: Words in an anchor.
ANCHOR = 8
#: Words that one index holds, give or take a segment.
SHARD_WORDS = 1_000_000
#: An anchor with more places than this is dealt out by window.
CROWDED = 20_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _segments(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text"):
            words = split_words(texts)
            starts = run_starts(words.first, window)
            if not len(starts):
                continue
            hashes = hash_spans(texts.data, words.start, words.end)
            runs = hash_runs(hashes, ANCHOR)
            anchor = _sliding_min(runs, window - ANCHOR + 1)[starts]
            # A window that begins with its anchor is the last one of that place.
            left = runs[starts] == anchor
            fresh = np.r_[True, (np.diff(starts) != 1) | (anchor[1:] != anchor[:-1]) | left[:-1]]
            begin = starts[fresh]
            size = np.diff(np.r_[np.flatnonzero(fresh), len(starts)]) + window - 1
            row = np.searchsorted(words.first, begin, "right") - 1
            content = _content_hash(hashes, begin, size)
            own = rows.select(["doc_id", "version"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [
                    *own.columns,
                    pa.array((begin - words.first[row]).astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(anchor[fresh].view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                names=["doc_id", "version", "begin", "size", "anchor", "content"],
            )

    return run


def _content_hash(hashes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each span of words, from running sums of a polynomial modulo 2**64."""
    base = 0x5851F42D4C957F2D
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), base, np.uint64)])
    inverse = np.uint64(pow(base, -1, 1 << 64))
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), inverse, np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(hashes * power[:-1])]
    return mix((total[begin + size] - total[begin]) * back[begin] + size.astype(np.uint64))


def _contents(window: int):
    """Word hashes of the listed segments; a crowded anchor's segments as single windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lending = (batch.filter(pc.is_valid(batch.column("segments"))) for batch in batches)
        for rows, texts in chunks(lending, "text"):
            words = split_words(texts)
            hashes = hash_spans(texts.data, words.start, words.end)
            out: dict[str, list] = {k: [] for k in ("route", "anchor", "content", "places", "shift", "words")}
            for first, segments in zip(words.first, rows.column("segments").to_pylist(), strict=False):
                for s in segments:
                    text = hashes[first + s["begin"] : first + s["begin"] + s["size"]]
                    pieces = [(s["anchor"], 0, text)]
                    if s["crowded"]:
                        routes = hash_runs(text, window).view(np.int64).tolist()
                        pieces = [(r, i, text[i : i + window]) for i, r in enumerate(routes)]
                    for route, shift, piece in pieces:
                        for name, value in zip(
                            out, (route, s["anchor"], s["content"], s["places"], shift, piece.tobytes()), strict=True
                        ):
                            out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array(out[k], pa.int64()) for k in ("route", "anchor", "content", "places")),
                    pa.array(out["shift"], pa.int32()),
                    pa.array(out["words"], pa.binary()),
                ],
                names=list(out),
            )

    return run


def _search(window: int):
    """Index the rows of a partition shard by shard; a route's rows never part."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if size >= SHARD_WORDS * 8:
                route = batch.column("route").to_numpy()
                same = int(np.searchsorted(route != held[-1].column("route")[-1].as_py(), True))
                held.append(batch.slice(0, same))
                if same < batch.num_rows:
                    yield pa.Table.from_batches(held)
                    held, size, batch = [], 0, batch.slice(same)
                else:
                    continue
            held.append(batch)
            size += batch.column("words").nbytes
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            texts = [np.frombuffer(x, np.uint64) for x in shard.column("words").to_pylist()]
            row, begin, end = repeated_spans(texts, shard.column("places").to_numpy(), window)
            found = shard.select(["anchor", "content"]).take(pa.array(row)).combine_chunks()
            shift = shard.column("shift").to_numpy()[row]
            columns = [found.column(k).combine_chunks() for k in ("anchor", "content")]
            columns += [pa.array((x + shift).astype(np.int32)) for x in (begin, end)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "from", "to"])

    return run


def repeated_passages(texts: DataFrame, window: int = 35) -> DataFrame:
    """Per row of ``keyed_texts`` with repeated passages: its spans of words (from, to), as ``spans``.

    Spans may overlap. Rows without a repeated window are left out.
    """
    key = f"doc_id {id_type(texts)}, version long"
    segments = texts.mapInArrow(
        _segments(window), f"{key}, begin int, size int, anchor long, content long"
    )
    # Written first, so that Spark can split the join at an anchor with very many segments.
    anchors = checkpointed(
        segments.groupBy("anchor").agg(F.count("*").alias("in_all")).filter("in_all > 1")
    )
    segments = checkpointed(segments.join(anchors, "anchor"))
    # One row lends the words of all equal segments.
    lenders = (
        segments.groupBy("anchor", "content")
        .agg(
            F.min_by(F.struct("doc_id", "version", "begin", "size", "in_all"), "version").alias("s"),
            F.count("*").alias("places"),
        )
        .groupBy("s.doc_id", "s.version")
        .agg(
            F.collect_list(
                F.struct(
                    "anchor", "content", "places", "s.begin", "s.size", (F.col("s.in_all") > CROWDED).alias("crowded")
                )
            ).alias("segments")
        )
    )
    # A left join like the one that cuts the texts later, so that Spark shuffles the texts once.
    found = (
        join_rows(texts, lenders, "left")
        .mapInArrow(
            _contents(window), "route long, anchor long, content long, places long, shift int, words binary"
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(_search(window), "anchor long, content long, from int, to int")
    )
    return (
        segments.join(found, ["anchor", "content"])
        .groupBy("doc_id", "version")
        .agg(
            F.collect_set(F.struct((F.col("begin") + F.col("from")).alias("from"), (F.col("begin") + F.col("to")).alias("to"))).alias("spans")
        )
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in chunks(batches, "text"):
        n_words, n_removed, kept = [], [], []
        for i, spans in enumerate(rows.column("spans").to_pylist()):
            words = texts.text(i).split()
            n_words.append(len(words))
            if spans:
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    change[span["from"]] += 1
                    change[span["to"]] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each document without its repeated passages.

    Words are runs of anything but ASCII white space. ``kept`` holds the words that stay, joined
    by one space. A null or empty text has no words and an empty ``kept``; repeated rows are
    documents of their own, so they take each other's text away; an empty table gives no rows.
    """
    texts = keyed_texts(documents, id_col, text_col)
    return join_rows(texts, repeated_passages(texts, window), "left").mapInArrow(
        _cut, f"doc_id {id_type(texts)}, n_words long, n_removed long, kept string"
    )


def repeated_passage_report(documents: DataFrame) -> DataFrame:
    """Per document its number of words, of removed words, and the SHA-256 of what is kept."""
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
