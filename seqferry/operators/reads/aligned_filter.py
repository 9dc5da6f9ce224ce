"""Target filtering by gapped alignment, for reads too noisy to share long exact k-mers with the genome.

Reads are split into overlapping tiles. Short exact seeds are joined to the genome to find candidate positions
for each tile, and candidates are verified by edit distance. Tiles are aligned independently, so indels can
accumulate along a read of any length and chimeric reads align partially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    upper,
    when,
    xxhash64,
)

from seqferry.functions.evaluation import once
from seqferry.functions.kmers import NO_KMER, kmer_codes
from seqferry.functions.sequences import split_with_overlap, reverse_complement
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.target_filter import (
    DEFAULT_SETTINGS,
    MATES,
    READ_KEY,
    FilterSettings,
    classify_pairs,
    score_reads,
)
from seqferry.session import materialize

TILE_STEP = 25
TILE_BASES = 2 * TILE_STEP
MAX_ERROR_RATE = 0.22
SEED_BASES = 11


def _chunk_both_strands(target: Genome) -> DataFrame:
    """Split both genome strands into overlapping chunks, padded so that a tile can overhang either end."""
    seq = upper("seq")
    padding = lit("N" * TILE_BASES)
    strands = target.pieces(TILE_BASES).select(
        "*", posexplode(array(seq, reverse_complement(seq)))
    )
    return strands.select(
        xxhash64("genome_id", "record_no", "start", "pos").alias("strand_id"),
        concat(padding, "col", padding).alias("strand"),
    )


def _extract_seeds(
    df: DataFrame, codes: Column, position_col: str, prev_code_col: str
) -> DataFrame:
    """Explode ``codes`` into one row per seed, with its ``code``, its position and the preceding code."""
    seeds = df.withColumn("codes", codes).select(
        "*", posexplode("codes").alias(position_col, "code")
    )
    return (
        seeds.filter(col("code") != NO_KMER)
        .withColumn(prev_code_col, get("codes", col(position_col) - 1))
        .drop("codes")
    )


def _split_into_tiles(reads: DataFrame) -> DataFrame:
    """Split reads into uppercase tiles, masking non-ACGT characters with a dash so that they never match."""
    normalized_seq = upper(regexp_replace("seq", "[^ACGTacgt]", "-"))
    exploded_tiles = posexplode(
        split_with_overlap(normalized_seq, TILE_STEP, TILE_BASES)
    )
    tiles = reads.select(*READ_KEY, exploded_tiles.alias("tile_no", "tile"))
    # Drop a trailing tile of at most one step, since the previous tile already contains it.
    return tiles.filter((col("tile_no") == 0) | (length("tile") > TILE_STEP))


def _align_tiles(
    reads: DataFrame, target: Genome, max_error_rate: float, k: int
) -> DataFrame:
    strands = materialize(_chunk_both_strands(target))
    strand = col("strand")
    tile = col("tile")
    ref_seeds = _extract_seeds(
        strands, kmer_codes(strand, k, canonical=False), "at", "before_there"
    ).drop("strand")
    exploded_windows = posexplode(split_with_overlap(strand, 1, TILE_BASES))
    ref_windows = strands.select("strand_id", exploded_windows.alias("place", "there"))

    # All seeds in one exact match give the same candidate position, so keep only the first. This leaves at most
    # a few candidates per tile and position, and avoids a shuffle to deduplicate them.
    is_match_start = (col("before") == NO_KMER) | ~col("before").eqNullSafe(
        col("before_there")
    )
    candidates = (
        _extract_seeds(
            _split_into_tiles(reads),
            target.candidates(tile, k, canonical=False),
            "offset",
            "before",
        )
        .join(target.as_join_side(ref_seeds), "code")
        .filter(is_match_start)
        .select(
            *READ_KEY,
            "tile_no",
            "tile",
            "strand_id",
            (col("at") - col("offset")).alias("place")
        )
    )
    tile_length = length(tile)
    # The seed matches by construction, so a short tile's edit limit scales only with the bases outside the seed.
    max_edits = (tile_length - k) * TILE_BASES * max_error_rate / (TILE_BASES - k)
    ref_seq = left("there", tile_length)
    edits = when(tile == ref_seq, 0).otherwise(
        levenshtein(tile, ref_seq, int(TILE_BASES * max_error_rate))
    )
    candidates_with_ref = candidates.join(
        target.as_join_side(ref_windows), ["strand_id", "place"]
    )
    return candidates_with_ref.withColumn("edits", once(edits)).filter(
        col("edits").between(0, max_edits)
    )


def classify_by_alignment(
    reads: DataFrame,
    target: Genome,
    max_error_rate: float = MAX_ERROR_RATE,
    seed_bases: int = SEED_BASES,
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the ``aligned`` base count and the ``matched`` and ``kept`` flags for each distinct read.

    A read matches if it passes the exact k-mer filter or enough of its bases align. The threshold is at least that
    filter's k, since shorter alignments can occur by chance. Edits are subtracted from the aligned base count.
    Otherwise a tile that is one third host, with all its edits in that part, could let a chimeric read leave the lab.

    The default ``seed_bases`` suits a viral genome; add one base for each fourfold increase in genome size.
    """
    reads = reads.filter(col("mate").isin(*MATES))
    tile_no = col("tile_no")
    half_tile_scores = (
        _align_tiles(reads, target, max_error_rate, seed_bases)
        .select(
            *READ_KEY, "edits", explode(array(tile_no, tile_no + 1)).alias("half_no")
        )
        .groupBy(*READ_KEY, "half_no")
        .agg((TILE_STEP - F.min("edits") / 2).alias("credit"))
    )
    n_bases = F.max("n_bases")
    overhang = greatest((F.max("half_no") + 1) * TILE_STEP - n_bases, lit(0))
    n_aligned = coalesce(F.sum("credit"), lit(0)) - overhang
    is_long_enough = col("aligned") >= when(
        col("mate") == 0, settings.long_k
    ).otherwise(settings.short_k)
    scored = (
        score_reads(reads, target, settings)
        .select(*READ_KEY, "n_bases", "matched")
        .unionByName(half_tile_scores, allowMissingColumns=True)
        .groupBy(*READ_KEY)
        .agg(
            n_bases.alias("n_bases"),
            n_aligned.cast("int").alias("aligned"),
            bool_or("matched").alias("exactly"),
        )
        .withColumn(
            "matched",
            col("exactly")
            | is_long_enough & settings.accepts(col("aligned"), col("n_bases")),
        )
    )
    return classify_pairs(scored, ["n_bases", "aligned"]).select(
        *READ_KEY, "n_bases", "aligned", "matched", "kept"
    )
