"""Exact substring deduplication using maximal repeats.

The corpus is split into excerpts so that identical substrings share an anchor (see ``excerpts``), then partitioned by
anchor. Each task builds enhanced suffix arrays over its excerpts and extracts the maximal repeats, with all their
occurrences, from the LCP interval tree (see ``suffix_array``).

Per-task cost is bounded even if a passage occurs millions of times: identical excerpts are deduplicated before the
suffix array is built, and skewed anchors with too many distinct excerpts are split using longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import (
    flatten_bytes,
    to_object_array,
    lengths_to_offsets,
    rebatch_by_key,
)
from pumpwatch.llm.documents import DOCUMENT_KEY, attach, doc_id_from_key, text_bytes
from pumpwatch.llm.excerpts import Winnowing
from pumpwatch.llm.suffix_array import find_maximal_repeats
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import Lookup, lookup_join, salted_join

_POSITION_STRUCT = "struct(doc, variant, start)"
_MEMBERS_SCHEMA = "digest BINARY, offset LONG, length LONG, origin STRUCT<doc: LONG, variant: LONG, start: LONG>"
_BLOCK_EXCERPTS = 256


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    whole_characters: bool = True,
    anchor_size: int = 1024,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_length`` bytes that also occurs earlier.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one. Occurrences are matched
    against the original input and may overlap, but never span documents. Adds ``kept``, the remaining UTF-8 bytes, and
    ``removed_spans``, the merged removed spans as (``start``, ``length``). With ``whole_characters``, partially
    duplicated characters are preserved so that ``kept`` is valid UTF-8.

    All rows and other columns are preserved; existing columns with the output names are overwritten. Null text is
    treated as empty. Rows with the same id and text count as one document and get the same result. Rows with a null id
    are ordered last. Empty input returns an empty result. ``anchor_size`` limits the number of excerpts per anchor in
    a task and does not affect the result.
    """
    with Workspace(documents.sparkSession, "repeats") as workspace:
        matches = _RepeatSearch(
            workspace, Winnowing(min_length), anchor_size, nested=False
        ).occurrences(documents)
        agg_exprs = aliased_exprs(spans="collect_set(shiftleft(start, 32) | length)")
        spans_df = workspace.keep(
            workspace.store(
                matches.filter(f"{_POSITION_STRUCT} <> origin")
                .groupBy(*DOCUMENT_KEY)
                .agg(*agg_exprs)
            )
        )

    @F.arrow_udf("kept BINARY, removed_spans ARRAY<STRUCT<start: LONG, length: LONG>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans, whole_characters)

    df, matches = attach(documents, spans_df)
    # Mark the UDF nondeterministic so a downstream filter on its result does not make Spark evaluate it twice.
    df = df.withColumn(
        matches, remove_spans_udf.asNondeterministic()(text_bytes(), f"{matches}.spans")
    )
    return df.withColumns(
        {name: F.col(matches)[name] for name in ("kept", "removed_spans")}
    ).drop(matches)


def find_repeat_groups(
    documents: DataFrame, min_length: int = 100, anchor_size: int = 1024
) -> DataFrame:
    """Return all occurrences (``doc_id``, ``start``) of each repeat of at least ``min_length`` bytes.

    A group is identified by its first occurrence (``origin_doc_id``, ``origin_start``) and its ``length``. Groups are
    maximal within excerpts, so a long repeat is returned as a series of overlapping groups. Nulls and duplicate rows
    are handled as in ``remove_repeats``.
    """
    with Workspace(documents.sparkSession, "repeats") as workspace:
        matches = _RepeatSearch(
            workspace, Winnowing(min_length), anchor_size, nested=True
        ).occurrences(documents)
        matches = workspace.keep(workspace.store(matches.distinct()))
    origin_cols = [
        doc_id_from_key("origin.doc").alias("origin_doc_id"),
        F.col("origin.start").alias("origin_start"),
    ]
    return matches.select(
        *origin_cols, "length", doc_id_from_key("doc").alias("doc_id"), "start"
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed repeat search. Unless ``nested`` is set, skips occurrences that do not affect what is removed."""

    work: Workspace
    winnowing: Winnowing
    anchor_size: int
    nested: bool

    def occurrences(self, documents: DataFrame) -> DataFrame:
        """Return repeat positions (``doc``, ``variant``, ``start``), ``length`` and first occurrence (``origin``)."""
        if self.winnowing.window < 1 or self.anchor_size < 1:
            raise ValueError("min_length and anchor_size must be positive.")
        excerpts = self.winnowing.shared_excerpts(self.work, documents)
        distinct_excerpts = self._distinct(
            excerpts.selectExpr("*", f"{_POSITION_STRUCT} AS first", "false AS recurs")
        )
        members = self.work.store(
            self._members(distinct_excerpts, self.winnowing.n_leads)
        )
        matches = salted_join(
            excerpts.select("digest", *DOCUMENT_KEY, "start"),
            members,
            ["digest"],
            key_counts=distinct_excerpts,
        )
        self.work.release(distinct_excerpts)
        return matches.selectExpr(
            "origin", "length", *DOCUMENT_KEY, "start + offset AS start"
        )

    def _distinct(self, excerpts: DataFrame) -> DataFrame:
        """Deduplicate excerpts by digest, recording each one's ``first`` position and whether it ``recurs``."""
        recurs_expr = "bool_or(recurs) OR min(first) <> max(first)"
        agg_exprs = aliased_exprs(
            data="max(data)", first="min(first)", recurs=recurs_expr, n_rows="count(*)"
        )
        return self.work.store(
            excerpts.groupBy("digest", "anchor", "lead").agg(*agg_exprs), codec="zstd"
        )

    def _members(self, distinct_excerpts: DataFrame, n_leads: int) -> DataFrame:
        """Return each repeat's offsets within the distinct excerpts and its first occurrence in the corpus."""
        skewed_counts = (
            distinct_excerpts.groupBy("anchor")
            .count()
            .filter(f"count > {self.anchor_size}")
        )
        skewed_anchors, metrics = Lookup.measure_with(
            skewed_counts.select("anchor"), n_rows="count(*)"
        )
        if n_leads == 1 or not metrics["n_rows"]:
            return self._scanned(distinct_excerpts)

        children, n_leads = self.winnowing.split(
            lookup_join(distinct_excerpts, skewed_anchors, ["anchor"], "left_semi"),
            n_leads,
        )
        children = self.work.store(children)
        distinct_children = self._distinct(children)
        parent_mapping = children.select("digest", "parent", "shift", "first.*")
        child_members = self._members(distinct_children, n_leads).withColumnRenamed(
            "offset", "offset_in_part"
        )
        skewed_members = salted_join(
            parent_mapping, child_members, ["digest"], key_counts=distinct_children
        )
        non_skewed_members = self._scanned(
            lookup_join(distinct_excerpts, skewed_anchors, ["anchor"], "left_anti")
        )
        return non_skewed_members.union(
            skewed_members.selectExpr(
                "parent", "offset_in_part + shift", "length", "origin"
            )
        )

    def _scanned(self, distinct_excerpts: DataFrame) -> DataFrame:
        partitioned_df = distinct_excerpts.select(
            "anchor", "digest", "data", "recurs", "first.*"
        ).repartition("anchor")
        scan_partition = partial(
            _scan, min_length=self.winnowing.window, nested=self.nested
        )
        return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
            scan_partition, _MEMBERS_SCHEMA
        )


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int, nested: bool
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "anchor", _BLOCK_EXCERPTS):
        data, offsets = flatten_bytes(block["data"])
        repeats = find_maximal_repeats(
            data, np.diff(offsets), np.asarray(block["recurs"]), min_length
        )
        doc, variant, start = (
            block[name].to_numpy()[repeats.excerpt] for name in (*DOCUMENT_KEY, "start")
        )
        start = start + repeats.offset
        group_ids = np.repeat(np.arange(len(repeats.length)), repeats.n_members)
        origin_idx = np.lexsort((start, variant, doc, group_ids))[
            lengths_to_offsets(repeats.n_members)[group_ids]
        ]
        length = repeats.length[group_ids]
        members = pa.record_batch(
            {
                "digest": block["digest"].take(repeats.excerpt),
                "offset": repeats.offset,
                "length": length,
                "origin": pa.StructArray.from_arrays(
                    [doc[origin_idx], variant[origin_idx], start[origin_idx]],
                    [*DOCUMENT_KEY, "start"],
                ),
            }
        )
        if not nested:
            # Keep full-excerpt matches for later copies of an excerpt, and the outermost duplicates for its first copy.
            keep_mask = length == np.diff(offsets)[repeats.excerpt]
            duplicate_idx = np.flatnonzero(origin_idx != np.arange(len(group_ids)))
            keep_mask[
                duplicate_idx[
                    _outermost_span_indices(
                        (offsets[repeats.excerpt] + repeats.offset)[duplicate_idx],
                        length[duplicate_idx],
                    )
                ]
            ] = True
            members = members.filter(keep_mask)
        yield members


def _outermost_span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of spans that are not contained in another span."""
    order = np.lexsort((-lengths, starts))
    return order[
        np.diff(np.maximum.accumulate((starts + lengths)[order]), prepend=0) > 0
    ]


def _remove_spans(
    texts: pa.Array, packed_spans: pa.Array, whole_characters: bool
) -> pa.Array:
    cleaned_texts, removed_spans = [], []
    for text, packed in zip(to_object_array(texts), to_object_array(packed_spans)):
        spans = [] if packed is None else _merge_spans(packed)
        if whole_characters:
            spans = [
                span
                for start, end in spans
                if (span := _align_to_utf8_boundaries(text, start, end))
            ]
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
        removed_spans.append([(start, end - start) for start, end in spans])
    span_type = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(removed_spans, pa.list_(span_type)),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "removed_spans"])


def _merge_spans(packed_spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into (start, end) intervals."""
    starts, lengths = np.divmod(np.sort(packed_spans), 2**32)
    max_ends = np.maximum.accumulate(starts + lengths)
    is_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, is_gap)].tolist(),
            max_ends[np.append(is_gap, True)].tolist(),
        )
    )


def _align_to_utf8_boundaries(
    text: bytes, start: int, end: int
) -> tuple[int, int] | None:
    """Shrink a span to UTF-8 character boundaries, returning None if it becomes empty."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return (start, end) if start < end else None
