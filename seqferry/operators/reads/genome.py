"""Exact k-mer matching of reads against a genome of any size.

A genome within the broadcast limit, such as a pathogen's, is broadcast, so reads are matched map-side without a
shuffle. A large genome, such as a host's, stays a DataFrame. Reads are joined to it by k-mer after a Bloom filter
of bounded size has removed most of the k-mers that cannot match. Both strategies give the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from seqferry.functions.code_sets import build_code_set, is_in_code_set
from seqferry.functions.kmers import (
    NO_KMER,
    SequenceChunk,
    validate_k,
    kmer_codes,
    map_sequence_chunks,
)
from seqferry.functions.sequences import split_with_overlap
from seqferry.operators.reads.sieve import build_bloom_filter
from seqferry.operators.skew import look_up, filter_by_ids
from seqferry.session import materialize, task_count
from seqferry.sources.fasta import fasta_records, read_fasta

# At this size, the lookup table for both strands takes about 100 MB in each Python worker.
MAX_BROADCAST_BASES = 2_000_000
# Rows use more memory than lookup table slots, so DataFrames with one row per base have a lower broadcast limit.
MAX_BROADCAST_ROWS = 1_000_000
CHUNK_BASES = 1 << 15

_RECORD_KEY = ("genome_id", "record_no")


@dataclass(eq=False)
class Genome:
    """The k-mers of FASTA ``records``, excluding those of the ``without`` genome.

    ``stored_index`` is a table built by ``index_genomes``. If it contains the k-mers that a join needs, they are
    read from it instead of being recomputed, which for a large genome is most of a job's fixed cost.
    """

    records: DataFrame
    without: "Genome | None" = None
    stored_index: DataFrame | None = None
    broadcast_limit: int = MAX_BROADCAST_BASES
    _built: dict[tuple[str, int], object] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def of_kind(cls, genomes: DataFrame, kind: str, **options) -> "Genome":
        """Build a genome from all rows of the genomes table with the given kind, ``target`` or ``host``."""
        return cls(fasta_records(genomes.filter(col("kind") == kind)), **options)

    @classmethod
    def from_fasta(cls, spark: SparkSession, path: str, **options) -> "Genome":
        return cls(materialize(read_fasta(spark, path)), **options)

    @cached_property
    def _totals(self) -> tuple[int | None, str | None]:
        checksum = F.sum(xxhash64("bases").cast("decimal(20)")).cast("string")
        return tuple(self.records.agg(F.sum(length("bases")), checksum).first())

    @property
    def n_bases(self) -> int:
        return self._totals[0] or 0

    @property
    def digest(self) -> str:
        """A checksum of the bases, used to tell apart results computed against different genomes."""
        return (
            f"{self._totals[1]} without {self.without.digest}"
            if self.without
            else str(self._totals[1])
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the genome can be broadcast. The base count is an upper bound on the k-mers per strand."""
        return self.n_bases <= self.broadcast_limit and (
            self.without is None or self.without.is_small
        )

    def pieces(self, k: int) -> DataFrame:
        """Split records into overlapping ``seq`` chunks with a ``start`` offset; each k-mer is in exactly one."""
        ascii_bases = regexp_replace("bases", r"\P{ASCII}", "N")
        exploded_chunks = posexplode(
            split_with_overlap(ascii_bases, CHUNK_BASES, CHUNK_BASES + k - 1)
        )
        chunks = self.records.select(
            *_RECORD_KEY, exploded_chunks.alias("piece_no", "seq")
        )
        if self.n_bases > CHUNK_BASES:
            chunks = chunks.repartition(
                task_count(chunks.sparkSession), *_RECORD_KEY, "piece_no"
            )
        return chunks.select(
            *_RECORD_KEY,
            (col("piece_no").cast("bigint") * CHUNK_BASES).alias("start"),
            "seq",
        )

    def places(self, k: int) -> DataFrame:
        """Return the canonical k-mer ``code`` at each zero-based ``position`` of each record."""
        codes = posexplode(kmer_codes(col("seq"), k))
        return (
            self.pieces(k)
            .select(*_RECORD_KEY, "start", codes.alias("offset", "code"))
            .filter(col("code") != NO_KMER)
            .select(
                *_RECORD_KEY, (col("start") + col("offset")).alias("position"), "code"
            )
        )

    def codes(self, k: int) -> DataFrame:
        """Return the distinct canonical k-mer codes, materialized once and reused across joins."""

        def build() -> DataFrame:
            codes = self._indexed_or_found(k).select("code").distinct()
            return materialize(
                codes.join(self.without.codes(k), "code", "left_anti")
                if self.without
                else codes
            )

        return self.as_join_side(self._remembered("codes", k, build))

    def as_join_side(self, df: DataFrame) -> DataFrame:
        """Add a join hint to a DataFrame with about one row per base: broadcast for a small genome, else sort-merge.

        Spark underestimates the size of such a DataFrame, assuming it is no larger than the genome's text.
        """
        return df.hint(
            "broadcast"
            if self.is_small and self.n_bases <= MAX_BROADCAST_ROWS
            else "merge"
        )

    def prefilter(self, k: int) -> Callable[[SequenceChunk], np.ndarray]:
        """Return a k-mer membership test for executors. It is exact for a small genome, else a Bloom filter."""
        validate_k(k)
        if not self.is_small:
            return self._remembered(
                "sieve", k, lambda: build_bloom_filter(self.pieces(k), k, self.n_bases)
            ).passes
        code_set = self._code_set(k)
        return lambda chunk: is_in_code_set(
            chunk.codes(k, canonical=False), code_set.value
        )

    def candidates(self, seq: Column, k: int, canonical: bool = True) -> Column:
        """Like ``kmer_codes``, but with ``NO_KMER`` in place of k-mers that fail the ``prefilter``."""
        might_contain = self.prefilter(k)

        def mask_non_candidates(chunk: SequenceChunk) -> pa.Array:
            return chunk.lists(
                np.where(might_contain(chunk), chunk.codes(k, canonical), NO_KMER)
            )

        return map_sequence_chunks(seq, mask_non_candidates, "array<bigint>")

    def with_coverage(
        self, reads: DataFrame, name: str, seq: Column, k: int
    ) -> DataFrame:
        """Add a struct with the number of ``seq`` positions ``covered`` by hits and their ``longest_run``.

        A hit is a k-mer of the sequence that occurs on either strand of the genome.
        """
        if not self.is_small:
            return self._join_coverage(reads, name, seq, k)
        is_hit = self.prefilter(k)
        stats = map_sequence_chunks(
            seq,
            lambda chunk: chunk.coverage(is_hit(chunk), k),
            "covered int, longest_run int",
        )
        return reads.withColumn(name, stats)

    def _indexed_or_found(self, k: int) -> DataFrame:
        if self.stored_index is not None:
            index = self.stored_index.filter(col("k") == k)
            genome_ids = self.records.select("genome_id").distinct()
            if genome_ids.join(
                index.select("genome_id").distinct(), "genome_id", "left_anti"
            ).isEmpty():
                return filter_by_ids(index, genome_ids)
        return self.places(k)

    def _remembered(self, cache_name: str, k: int, build: Callable[[], object]):
        if (cache_name, k) not in self._built:
            self._built[cache_name, k] = build()
        return self._built[cache_name, k]

    @cached_property
    def _both_strands(self) -> SequenceChunk:
        """Both strands of a small genome, collected for broadcasting so reads need no reverse complementing."""
        forward = " ".join(
            row.bases for row in self.records.select("bases").collect()
        ).encode()
        return SequenceChunk(
            [
                forward,
                forward[::-1].translate(bytes.maketrans(b"ACGTacgt", b"TGCAtgca")),
            ]
        )

    def _code_set(self, k: int) -> Broadcast:
        def build() -> Broadcast:
            codes = self._both_strands.codes(k, canonical=False)
            keep_mask = codes != NO_KMER
            if self.without:
                keep_mask &= ~is_in_code_set(codes, self.without._code_set(k).value)
            return self.records.sparkSession.sparkContext.broadcast(
                build_code_set(codes[keep_mask])
            )

        return self._remembered("code set", k, build)

    def _join_coverage(
        self, reads: DataFrame, name: str, seq: Column, k: int
    ) -> DataFrame:
        """Compute coverage by joining each distinct sequence once. Its hit list is bounded by its length."""
        # Salt the join key of null sequences with non-matching IDs to avoid skew on a single null key.
        keyed_reads = reads.withColumn(
            "_seq_id", unhex(coalesce(md5(seq), F.hex(xxhash64("read_no"))))
        )
        sequences = (
            keyed_reads.filter(length(seq) >= k)
            .select("_seq_id", seq.alias("seq"))
            .distinct()
        )
        coverage = (
            sequences.select(
                "_seq_id",
                posexplode(self.candidates(col("seq"), k)).alias("start", "code"),
            )
            .filter(col("code") != NO_KMER)
            .join(self.codes(k), "code", "left_semi")
            .groupBy("_seq_id")
            .agg(_coverage_stats(sort_array(collect_list("start")), k).alias(name))
        )
        no_coverage = struct(lit(0).alias("covered"), lit(0).alias("longest_run"))
        return (
            look_up(keyed_reads, coverage, "_seq_id")
            .withColumn(name, coalesce(name, no_coverage))
            .drop("_seq_id")
        )


def _coverage_stats(starts: Column, k: int) -> Column:
    """Compute the number of covered positions and their longest run from hit offsets sorted in ascending order."""

    def make_state(
        end: Column, run: Column, covered: Column, longest: Column
    ) -> Column:
        return struct(
            end.alias("end"),
            run.alias("run"),
            covered.alias("covered"),
            longest.alias("longest_run"),
        )

    def add_hit(acc: Column, start: Column) -> Column:
        newly_covered = least(lit(k), start + k - acc.end)
        run = when(start <= acc.end, acc.run).otherwise(0) + newly_covered
        return make_state(
            start + k, run, acc.covered + newly_covered, greatest(acc.longest_run, run)
        )

    return aggregate(
        starts,
        make_state(*[lit(0)] * 4),
        add_hit,
        lambda acc: acc.dropFields("end", "run"),
    )
