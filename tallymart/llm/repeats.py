"""Exact substring deduplication: remove every long repeated passage using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so work is partitioned by content:

1. Split texts into segments, keyed so that identical windows share a key (see `segments`).
2. Drop segments whose key occurs once: they cannot match, so their bytes are never shuffled.
   Deduplicate the rest with a copy count, so even a passage in a third of all documents is one row.
3. In each task, apply the Burrows-Wheeler transform to one bounded block of segments at a time and
   expand its intervals up to the minimum length (see `bwt`).
4. For skewed keys with too many distinct segments, split those segments further and recurse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    chunk_slices,
)
from tallymart.llm.bwt import window_classes
from tallymart.llm.expressions import (
    null_to_empty,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from tallymart.llm.segments import Segmenter
from tallymart.llm.workspace import Workspace
from tallymart.operators.joins import salted_join, union_by_name
from tallymart.operators.sizing import shuffle_partitions
from tallymart.session import materialize

_BLOCK_BYTES = 1 << 18
_SPANS_SCHEMA = "array<struct<start:long,end:long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode each text's requested segments into one row per segment, including its bytes."""
    for batch in batches:
        for chunk in chunk_slices(flatten_bytes(batch["data"])[1]):
            data, offsets = flatten_bytes(batch["data"][chunk])
            requested = pa.RecordBatch.from_struct_array(
                batch["wanted"][chunk].flatten()
            )
            starts = (
                offsets[offsets_to_parent_indices(batch["wanted"][chunk].offsets)]
                + requested["start"].to_numpy()
            )
            ends = starts + requested["size"].to_numpy()
            segment_bytes = [
                data[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            metadata = requested.select(["digest", "key", "copies"])
            yield metadata.append_column("data", pa.array(segment_bytes, pa.binary()))


def _distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its bytes and total copy count."""
    first = F.min(F.struct("owner", "start", "size", "key")).alias("first")
    distinct = segments.groupBy("digest").agg(first, F.sum("copies").alias("copies"))
    requested = F.collect_list(F.struct("start", "size", "digest", "key", "copies"))
    by_owner = distinct.select("digest", "copies", "first.*").groupBy("owner")
    unique_texts = texts.select("owner", "data").dropDuplicates(["owner"])
    requests = by_owner.agg(requested.alias("wanted")).join(unique_texts, "owner")
    return requests.mapInArrow(
        _extract_segment_bytes, "digest binary, key long, copies long, data binary"
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted segments so that no key is split across blocks."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        key_offsets = np.append(
            np.flatnonzero(run_start_mask(batch["key"].to_numpy())), len(batch)
        )
        chunks = chunk_slices(
            flatten_bytes(batch["data"])[1][key_offsets], _BLOCK_BYTES
        )
        blocks = [
            batch[key_offsets[chunk.start] : key_offsets[chunk.stop]]
            for chunk in chunks
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _index_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each segment that are covered by duplicate windows."""
    for block in _rebatch_by_key(batches):
        data, offsets = flatten_bytes(block["data"])
        window_counts = np.diff(offsets) - length + 1
        windows = concat_ranges(offsets[:-1], window_counts)
        classes = window_classes(data, length)[windows]
        copies = np.bincount(
            classes, np.repeat(block["copies"].to_numpy(), window_counts)
        )
        repeated = windows[copies[classes] > 1]

        is_run_start = run_start_mask(repeated - np.arange(len(repeated)))
        starts = repeated[is_run_start]
        ends = repeated[np.roll(is_run_start, -1)] + length
        span_offsets = np.searchsorted(starts, offsets)
        segment_starts = offsets[offsets_to_parent_indices(span_offsets)]
        spans = pa.record_batch(
            {"start": starts - segment_starts, "end": ends - segment_starts}
        ).to_struct_array()
        result = pa.record_batch(
            {"digest": block["digest"], "spans": to_list_array(spans, span_offsets)}
        )
        yield result.filter(np.diff(span_offsets) > 0)


def _repeated_spans(
    texts: DataFrame, segmenter: Segmenter, crowd: int, workspace: Workspace
) -> DataFrame:
    """Return each owner's repeated spans, given (owner, data, copies) rows. Spans may overlap."""
    all_segments = workspace.store(segmenter.cut(texts))
    segments = all_segments.where("NOT is_surplus").drop("is_surplus")
    occurrences = F.sum(F.col("copies") * F.col("anchors")).alias("occurrences")
    repeated_keys = (
        segments.groupBy("key").agg(occurrences).where("occurrences > 1").select("key")
    )
    segments = workspace.store(
        salted_join(segments.drop("anchors"), repeated_keys, "key", "inner")
    )
    distinct = workspace.store(_distinct_segments(segments, texts))

    skewed_keys = workspace.store(
        distinct.groupBy("key").count().where(F.col("count") > crowd)
    )
    skewed_spans = []
    if (finer_segmenter := segmenter.finer()) and not skewed_keys.isEmpty():
        flagged = workspace.store(salted_join(distinct, skewed_keys, "key"))
        skewed_segments = flagged.where(F.isnotnull("count")).withColumnRenamed(
            "digest", "owner"
        )
        skewed_spans.append(
            _repeated_spans(skewed_segments, finer_segmenter, crowd, workspace).toDF(
                "digest", "spans"
            )
        )
        distinct = flagged.where(F.isnull("count"))
    by_key = distinct.repartition(
        shuffle_partitions(distinct), "key"
    ).sortWithinPartitions("key")
    index_fn = partial(_index_segments, length=segmenter.length)
    spans = union_by_name(
        [
            workspace.store(
                by_key.mapInArrow(index_fn, f"digest binary, spans {_SPANS_SCHEMA}")
            ),
            *skewed_spans,
        ]
    )

    absolute_spans = F.transform(
        "spans",
        lambda span: F.struct(
            *((span[field] + F.col("start")).alias(field) for field in ("start", "end"))
        ),
    )
    matched = salted_join(
        segments.select("owner", "start", "digest"), spans, "digest", "inner"
    )
    full_span = F.array(F.struct(F.lit(0), "size")).cast(_SPANS_SCHEMA).alias("spans")
    surplus = all_segments.where("is_surplus").select("owner", "start", full_span)
    # Duplicate rows have the same owner and spans; collect_set keeps those from accumulating.
    owner_spans = F.flatten(F.collect_set(absolute_spans)).alias("spans")
    return workspace.store(
        union_by_name([matched, surplus]).groupBy("owner").agg(owner_spans)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and return them with the remaining bytes."""
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    offsets = counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    removed_spans, remaining_bytes = [], []
    for text, first, last in zip(texts.to_pylist(), offsets, offsets[1:]):
        merged: list[list[int]] = []
        for start, end in sorted(
            zip(starts[first:last].tolist(), ends[first:last].tolist())
        ):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        bounds = [0, *(bound for span in merged for bound in span), len(text)]
        removed_spans.append(list(map(tuple, merged)))
        remaining_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.record_batch(
        {
            "removed_spans": pa.array(removed_spans, _ARROW_SPANS_TYPE),
            "kept": pa.array(remaining_bytes, pa.binary()),
        }
    ).to_struct_array()


def remove_repeats(
    docs: DataFrame,
    *,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 512,
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes and matches never cross document boundaries. Occurrences may
    be in the same document and may overlap. All are removed, so no tie-breaking is needed. Adds
    `removed_spans`, the maximal removed byte ranges as (start, end), and `kept`, the remaining
    bytes. A span may split a character; use `make_valid_utf8(cast(kept AS string))` to get text.

    `crowd` is the skew threshold: the maximum number of distinct segments per key that are indexed
    together. It does not affect the result. Segments are compared by 128-bit digest, and windows by
    their bytes.

    Null texts are treated as empty. Every row is a document: null and duplicate ids are allowed,
    and a duplicate row counts as another occurrence. Texts are never truncated, and empty input
    gives empty output. Existing `removed_spans` and `kept` columns are replaced; all others pass
    through.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    owner = row_key(id_column, text_column)
    data = null_to_empty(text_column).cast("binary")
    texts = docs.where(F.octet_length(text_column) >= min_length).select(
        owner.alias("owner"), data.alias("data"), F.lit(1).cast("long").alias("copies")
    )
    key_column = unique_column_name(docs, "_owner")
    spans_column = unique_column_name(docs, "_spans")
    with Workspace(docs.sparkSession) as workspace:
        repeated_spans = _repeated_spans(texts, Segmenter(min_length), crowd, workspace)
        repeated_spans = materialize(repeated_spans.toDF(key_column, spans_column))

    @F.arrow_udf(f"removed_spans {_SPANS_SCHEMA}, kept binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in chunk_slices(flatten_bytes(texts)[1]):
                yield _remove_spans(texts[chunk], spans[chunk])

    joined = salted_join(
        docs.withColumn(key_column, owner),
        repeated_spans,
        key_column,
        dealt_by=key_column,
    )
    return with_struct_fields(joined, remove_spans_udf(data, spans_column)).drop(
        key_column, spans_column
    )
