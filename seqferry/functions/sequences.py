"""Column expressions for bases and quality scores."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    repeat,
    reverse,
    translate,
    when,
)

# IUPAC codes and their complements. Codes not listed are self-complementary.
_IUPAC_BASES = "ACGTRYKMBVDH"
_COMPLEMENTS = "TGCAYRMKVBHD"

QUALITY_OFFSET = 33
GOOD_QUALITY_THRESHOLD = 30
# Phred score 1, which FASTQ writers conventionally assign to bases of unknown quality.
UNKNOWN_QUALITY = '"'


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, preserving the length and all other characters."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def reverse_complement(seq: Column) -> Column:
    return reverse(
        translate(
            seq,
            _IUPAC_BASES + _IUPAC_BASES.lower(),
            _COMPLEMENTS + _COMPLEMENTS.lower(),
        )
    )


def quality_or_unknown(seq: Column, qual: Column) -> Column:
    return coalesce(qual, repeat(lit(UNKNOWN_QUALITY), F.length(seq)))


def fastq_record(name: Column, seq: Column, qual: Column) -> Column:
    """Format a read as a four-line FASTQ record."""
    return concat(
        lit("@"),
        name,
        lit("\n"),
        seq,
        lit("\n+\n"),
        quality_or_unknown(seq, qual),
        lit("\n"),
    )


def mate_name(name: Column, mate: Column) -> Column:
    """Return the read name, with a ``/1`` or ``/2`` suffix for paired reads."""
    return concat(
        name.cast("string"), when(mate == 1, "/1").when(mate == 2, "/2").otherwise("")
    )


def split_with_overlap(seq: Column, step: int, length: int) -> Column:
    """Split a sequence into windows of up to ``length`` characters, starting every ``step`` characters.

    A single regex pass extracts all windows, whereas ``substring`` would rescan from the start for each one.
    """
    return regexp_extract_all(seq, lit(f"(?s)(?=(.{{1,{length}}})).{{1,{step}}}"), 1)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, each zero-terminated, and each string's start offset."""
    texts = texts.fill_null("")
    joined = "\0".join([*texts.to_pylist(), ""])
    encoding, dtype = (
        ("ascii", np.uint8) if joined.isascii() else ("utf-32-le", np.uint32)
    )
    lengths = pc.utf8_length(texts).to_numpy() + 1
    return np.frombuffer(joined.encode(encoding), dtype), np.cumsum(lengths) - lengths


def base_counts(seq: Column, qual: Column) -> Column:
    """Return each read's GC count, called (ACGT) base count, sum of quality codes and high-quality base count."""

    def count_bases(seqs: pa.Array, quals: pa.Array) -> pa.Array:
        (bases, seq_starts), (qual_codes, qual_starts) = _to_code_points(
            seqs
        ), _to_code_points(quals)
        lowercase = bases | 0x20
        is_gc = (lowercase == ord("g")) | (lowercase == ord("c"))
        is_at = (lowercase == ord("a")) | (lowercase == ord("t"))
        sums = {
            "n_gc": np.add.reduceat(is_gc, seq_starts, dtype=np.int64),
            "n_called": np.add.reduceat(is_gc | is_at, seq_starts, dtype=np.int64),
            "quality_codes": np.add.reduceat(qual_codes, qual_starts, dtype=np.int64),
            "n_good": np.add.reduceat(
                qual_codes >= QUALITY_OFFSET + GOOD_QUALITY_THRESHOLD,
                qual_starts,
                dtype=np.int64,
            ),
        }
        return pa.StructArray.from_arrays(list(sums.values()), list(sums))

    return arrow_udf(
        count_bases, "n_gc bigint, n_called bigint, quality_codes bigint, n_good bigint"
    )(seq, qual)
