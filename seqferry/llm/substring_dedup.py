"""Substring deduplication: remove passages that occur more than once in a corpus, using fixed-block anchors.

Each text is split into non-overlapping *blocks* of half a window, so that every window contains a whole block.

1. The blocks of all texts are indexed, and the index is probed with the block-sized n-gram at every position. An
   n-gram that matches a block elsewhere, and that block, are *anchors*. Every duplicate window contains one.
2. Each anchor is extended left and right to every window that contains it. Extensions that occur in two places
   are the duplicate windows, and overlapping ones merge into maximal repeats.

N-grams are grouped by fingerprint and never compared pairwise, so a passage shared by a third of all documents
costs no more than any other. Documents are hash-partitioned into *bundles* and fingerprints into *buckets*, both of
bounded size. A bundle sends each bucket one request row of distinct fingerprints and receives a bitmap of hits.

With very many buckets, request rows would be nearly empty, and the bucket of a common passage would receive one from
every bundle. Bundles then address ranges of buckets instead. A *relay* merges the requests of a few thousand bundles
for one range and forwards them, so no group sends or receives more than ``MAX_FAN_OUT`` rows in a pass.
"""

import math
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from seqferry.llm.frames import text_or_empty
from seqferry.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    covered,
    splitmix64,
    segment_sums,
    rolling_hashes,
)
from seqferry.session import task_count

BUNDLE_BYTES = 2 << 20
# Bytes of input text per bucket. A bucket receives at most half as many fingerprints.
BUCKET_TEXT_BYTES = 8 << 20
# At this limit, up to 32 GiB of text needs no relays, and up to 512 TiB needs one relay tier.
MAX_FAN_OUT = 1 << 14

# The two low bits of a fingerprint flag whether its bundle indexes it and whether it occurs there more than once.
_INDEXED, _TWICE, _FLAG_BITS = 1, 2, 2
# A false-positive anchor only costs a few extensions, so 32 bits suffice. Window fingerprints determine the result.
_ANCHORS, _WINDOWS = "uint32", "uint64"

# An address identifies a range of buckets. For multi-bucket ranges, ``offsets`` gives each fingerprint's bucket.
_REQUEST_SCHEMA = (
    "bundle bigint, address bigint, kind string, fingerprints binary, offsets binary"
)
_RESPONSE_SCHEMA = "bundle bigint, address bigint, kind string, hits binary"
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>,
    kept_text string, copies bigint"""


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each run of equal consecutive rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def _merge_runs(
    fingerprints: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each run of equal fingerprints, combining their flags, and also return the run lengths."""
    lengths = np.diff(starts, append=len(fingerprints))
    merged = np.bitwise_or.reduceat(fingerprints, starts)
    merged[lengths > 1] |= _TWICE
    return merged, lengths


def _binary_to_numpy(column: pa.ChunkedArray, dtype: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _compute_tier_spans(n_endpoints: int) -> list[int]:
    """Return the buckets per address at each tier, bundles first, for up to ``n_endpoints`` bundles and buckets each."""
    n_tiers = next(n for n in count(1) if MAX_FAN_OUT**n >= n_endpoints)
    fan_out = next(n for n in count(1) if n**n_tiers >= n_endpoints)
    return [fan_out**tier for tier in reversed(range(n_tiers))]


class _FingerprintLookup:
    """A lookup of which n-grams are both indexed and duplicated, with one request row per ``span`` buckets."""

    def __init__(
        self,
        positions: np.ndarray,
        buckets: np.ndarray,
        fingerprints: np.ndarray,
        span: int,
    ):
        order = np.argsort(fingerprints)
        order = order[np.argsort(buckets[order], kind="stable")]
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        starts = _find_run_starts(buckets, fingerprints >> _FLAG_BITS)
        self.kind = fingerprints.dtype.name
        self.positions = positions[order]
        self.span = span
        self.addresses, offsets = np.divmod(buckets[starts].astype(np.int64), span)
        self.offsets = offsets.astype(np.min_scalar_type(span))
        self.fingerprints, self.counts = _merge_runs(fingerprints, starts)

    def questions(self, bundle: pa.Scalar) -> pa.Table:
        starts = _find_run_starts(self.addresses)

        def pack_by_address(values: np.ndarray) -> pa.Array:
            return pa.array(
                [values[a:b].tobytes() for a, b in pairwise([*starts, len(values)])],
                pa.binary(),
            )

        return pa.table(
            {
                "bundle": pa.repeat(bundle, len(starts)),
                "address": self.addresses[starts],
                "kind": pa.repeat(self.kind, len(starts)),
                "fingerprints": pack_by_address(self.fingerprints),
                "offsets": (
                    pack_by_address(self.offsets)
                    if self.span > 1
                    else pa.nulls(len(starts), pa.binary())
                ),
            }
        )

    def hits(self, responses: pa.Table) -> np.ndarray:
        """Return the positions whose fingerprints the responses mark as hits."""
        bitmaps = (
            responses.filter(pc.equal(responses["kind"], self.kind))
            .sort_by("address")["hits"]
            .to_pylist()
        )
        sizes = np.diff(_find_run_starts(self.addresses), append=len(self.addresses))
        bits = [
            np.unpackbits(np.frombuffer(b, np.uint8), count=n)
            for b, n in zip(bitmaps, sizes, strict=True)
        ]
        return self.positions[
            np.repeat(np.concatenate(bits or [[]]).astype(bool), self.counts)
        ]


def _decode_request_fingerprints(requests: pa.Table) -> np.ndarray:
    return _binary_to_numpy(requests["fingerprints"], requests["kind"][0].as_py())


def _build_responses(requests: pa.Table, is_hit: np.ndarray) -> pa.Table:
    """Split the ``is_hit`` mask into one response bitmap per request row."""
    sizes = (
        pc.binary_length(requests["fingerprints"]).to_numpy()
        // np.dtype(requests["kind"][0].as_py()).itemsize
    )
    bitmaps = [
        np.packbits(is_hit[a:b]).tobytes() for a, b in pairwise(sizes_to_offsets(sizes))
    ]
    return requests.select(["bundle", "address", "kind"]).append_column(
        "hits", pa.array(bitmaps, pa.binary())
    )


def _answer(requests: pa.Table) -> pa.Table:
    """Respond to one bucket's requests, marking fingerprints that some bundle indexes and that occur at least twice."""
    fingerprints = _decode_request_fingerprints(requests)
    sorted_fingerprints = np.sort(fingerprints)
    merged, _ = _merge_runs(
        sorted_fingerprints, _find_run_starts(sorted_fingerprints >> _FLAG_BITS)
    )
    hit_flags = _INDEXED | _TWICE
    is_hit = pc.is_in(
        fingerprints | hit_flags, pa.array(merged[merged & hit_flags == hit_flags])
    ).to_numpy(zero_copy_only=False)
    return _build_responses(requests, is_hit)


class _DocumentBundle:
    """A group of documents processed in one task. Each pass recomputes the earlier lookups, so no state is stored."""

    def __init__(self, docs: pa.Table, window: int, n_buckets: int, span: int):
        self.docs = docs
        self.window = window
        self.block = (window + 1) // 2
        self.n_buckets, self.span = n_buckets, span
        self.words = TokenizedTexts(docs["text"].combine_chunks())
        self.hashes, self.owners = self.words.hashes(), self.words.owners()
        self.is_copied = docs["copies"].to_numpy() > 1

    def _lookup(
        self, positions: np.ndarray, width: int, stride: int, kind: str
    ) -> _FingerprintLookup:
        """Build a lookup for the n-grams at ``positions``, indexing those at a multiple of ``stride`` in their text."""
        hashes = rolling_hashes(self.hashes, width)[positions]
        doc_indices = self.owners[positions]
        fingerprints = hashes.astype(kind) << _FLAG_BITS
        fingerprints[
            (positions - self.words.bounds[doc_indices]) % stride == 0
        ] |= _INDEXED
        fingerprints[self.is_copied[doc_indices]] |= _TWICE
        # Mix in the first and last word hashes so that the bucket separates n-grams whose fingerprints collide.
        buckets = (
            splitmix64(
                hashes ^ self.hashes[positions] + self.hashes[positions + width - 1]
            )
            % self.n_buckets
        )
        return _FingerprintLookup(
            positions,
            buckets.astype(np.min_scalar_type(self.n_buckets)),
            fingerprints,
            self.span,
        )

    def probes(self) -> _FingerprintLookup:
        return self._lookup(
            self.words.window_starts(self.block), self.block, self.block, _ANCHORS
        )

    def extensions(self, responses: pa.Table) -> _FingerprintLookup:
        slack = self.window - self.block
        contains_anchor = covered(
            self.probes().hits(responses) - slack, slack + 1, len(self.words)
        )
        starts = self.words.window_starts(self.window)
        return self._lookup(starts[contains_anchor[starts]], self.window, 1, _WINDOWS)

    def _spans(self, is_removed: np.ndarray) -> pa.Array:
        """Return the maximal spans of removed words in each text."""
        starts = _find_run_starts(self.owners, is_removed)
        lengths = np.diff(starts, append=len(is_removed))[is_removed[starts]]
        starts = starts[is_removed[starts]]
        relative_starts = starts - self.words.bounds[self.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [relative_starts, relative_starts + lengths], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.words.bounds), spans
        )

    def without_repeats(self, responses: pa.Table) -> pa.Table:
        words = self.words
        is_removed = covered(
            self.extensions(responses).hits(responses), self.window, len(words)
        )
        kept_words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(~is_removed)[words.bounds],
            words.strings().filter(~is_removed),
        )
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds),
                "removed_spans": self._spans(is_removed),
                "kept_text": pc.binary_join(
                    kept_words, pa.scalar(" ", pa.large_string())
                ).cast(pa.string()),
                "copies": self.docs["copies"],
            }
        )


def _resolve_requests(requests: DataFrame, spans: list[int]) -> DataFrame:
    """Resolve requests addressed to ranges of ``spans[0]`` buckets, using one relay tier per additional span."""
    if len(spans) == 1:
        return requests.groupBy("address").applyInArrow(_answer, _RESPONSE_SCHEMA)
    span, next_span = spans[:2]

    def merge_requests(rows: pa.Table) -> _FingerprintLookup:
        offsets = _binary_to_numpy(rows["offsets"], np.min_scalar_type(span)).astype(
            np.int64
        )
        return _FingerprintLookup(
            np.arange(len(offsets)),
            rows["address"][0].as_py() * span + offsets,
            _decode_request_fingerprints(rows),
            next_span,
        )

    def forward_requests(rows: pa.Table) -> pa.Table:
        return merge_requests(rows).questions(rows["relay"][0])

    def route_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = merge_requests(rows)
        return _build_responses(
            rows, covered(lookup.hits(responses), 1, len(lookup.positions))
        )

    # A relay serves as many bundles as a range has subranges, so it holds about as many fingerprints as a bucket.
    requests_with_relay = requests.withColumn(
        "relay", expr(f"bundle div {span // next_span}")
    )
    requests_by_relay = requests_with_relay.repartition("relay", "address").groupBy(
        "relay", "address"
    )
    responses = _resolve_requests(
        requests_by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA), spans[1:]
    )
    responses_by_relay = responses.withColumn(
        "asked_of", expr(f"address div {span // next_span}")
    ).groupBy("bundle", "asked_of")
    return requests_by_relay.cogroup(responses_by_relay).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, in any document.

    All occurrences are removed, and duplicates are detected on the original input. Each output row has ``doc_id``,
    ``n_words``, ``n_removed``, the maximal ``removed_spans`` as zero-based, end-exclusive word offsets, and the
    remaining words as ``kept_text``, joined by single spaces. Windows are treated as equal if their bucket and 62-bit
    fingerprint match. Collisions affect fewer than one in 10^12 anchored windows, regardless of corpus size.

    Null and empty texts have no words, and texts shorter than a window keep all their words. Duplicate rows count as
    repeats of each other and each produces an output row, as do rows with a null id. A very long text only makes its
    bundle larger. Empty input returns no rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = task_count(docs.sparkSession)
    n_bundles = max(n_tasks, math.ceil(n_bytes / bundle_bytes))
    n_buckets = max(n_tasks, math.ceil(n_bytes / BUCKET_TEXT_BYTES))
    spans = _compute_tier_spans(max(n_bundles, n_buckets))
    make_bundle = partial(
        _DocumentBundle, window=window, n_buckets=n_buckets, span=spans[0]
    )

    def build_anchor_requests(rows: pa.Table) -> pa.Table:
        return make_bundle(rows).probes().questions(rows["bundle"][0])

    def build_window_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return make_bundle(rows).extensions(responses).questions(rows["bundle"][0])

    def remove_repeats(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return make_bundle(rows).without_repeats(responses)

    # All passes reuse the same exchange, so the texts are shuffled only once.
    bundles = (
        texts.withColumn("bundle", pmod(xxhash64("doc_id", "text"), lit(n_bundles)))
        .repartition("bundle")
        .groupBy("bundle", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
        .groupBy("bundle")
    )
    anchor_responses = _resolve_requests(
        bundles.applyInArrow(build_anchor_requests, _REQUEST_SCHEMA), spans
    ).repartition("bundle")
    window_requests = bundles.cogroup(anchor_responses.groupBy("bundle")).applyInArrow(
        build_window_requests, _REQUEST_SCHEMA
    )
    window_responses = _resolve_requests(window_requests, spans).repartition("bundle")
    results = bundles.cogroup(
        anchor_responses.union(window_responses).groupBy("bundle")
    ).applyInArrow(remove_repeats, _RESULT_SCHEMA)
    return results.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
