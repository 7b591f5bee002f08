"""Remove near-duplicate lines with an exact set-similarity self-join, using only Spark SQL functions.

Implements PPJoin (Xiao, Wang, Lin and Yu, WWW 2008). Each line is represented as a set of words, sorted by ascending
frequency. Similar sets must share a word in their prefixes, so only the prefixes are joined. The join also applies
length, positional and bitmap filters (Sandes, Teodoro and Melo, 2020), none of which produce false negatives. The
remaining candidates are verified against the original words.

A line needs only one earlier match, which avoids enumerating all pairs in large clusters: exact duplicates are
removed before the join, and lines that match the first line of their bucket serve only as candidates for other lines.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.documents import DOCUMENT_KEY, attach, doc_id_from_key, key_columns
from pumpwatch.llm.workspace import Workspace, session_setting
from pumpwatch.operators.joins import Lookup, lookup_join, salted_join

_POSITION_STRUCT = "struct(doc, variant, line_no)"
_DIGEST_COLUMNS = ["digest", "second_digest"]

# Tabs and carriage returns are rare, and checking for them is several times faster than a no-op replace.
_NORMALIZE_WHITESPACE_SQL = r"IF(contains(text, '\t') OR contains(text, '\r'), replace(replace(text, '\t', ' '), '\r', ' '), text)"

# Count words in Spark's vectorized hash map, which holds 2 ** 20 buckets before falling back to the slower regular map.
_VECTORIZED_MAP_SETTING = ("spark.sql.codegen.aggregate.map.vectorized.enable", "true")
_MAP_CAPACITY_SETTING = ("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20")

_CLASS_SHIFT = 27
_LARGE_SET_SIZE = 72
_PARTITIONS_PER_COUNT = 6

# Smaller buckets produce few enough pairs to leave to the prefix join.
_MIN_BUCKET_SIZE = 4

# In a bucket of this size, even one unmatched line adds many pairs to the prefix join.
_LARGE_BUCKET_SIZE = 256


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    rarity_bits: int = 20,
    tile_size: int = 1024,
) -> DataFrame:
    """Remove from ``text`` every line whose word set has a Jaccard similarity of at least ``threshold`` with an
    earlier line in any document. Adds ``n_lines`` and ``removed_lines`` (sorted, zero-based line numbers).

    Lines are split on line feeds. Words are split on spaces, tabs and carriage returns, and compared verbatim.
    Matching runs on the original input, so a removed line still counts as a match. Blank lines are always kept.

    All rows and other columns are preserved; existing columns with the output names are overwritten. A null text
    stays null and has no lines. Rows with the same id and text are treated as one document and get the same result.
    Rows with a null id are ordered last. Empty input returns an empty result.

    Two parameters affect performance only: word frequencies are counted in ``2 ** rarity_bits`` hash buckets, and
    the join for a word that indexes more than ``tile_size`` lines is split across several tasks.
    """
    with Workspace(documents.sparkSession, "lines") as workspace:
        matches = _find_matches(
            workspace, documents, threshold, rarity_bits, tile_size
        ).select("place.*")
        agg_exprs = aliased_exprs(line_numbers="sort_array(collect_set(line_no))")
        removals = Lookup.measure(matches.groupBy(*DOCUMENT_KEY).agg(*agg_exprs))
    joined, removals_col = attach(documents, removals)
    removed_lines = F.col(f"{removals_col}.line_numbers")
    lines = F.split("text", "\n")
    retained_lines = F.zip_with(
        lines,
        _indices_to_mask(removed_lines),
        lambda line, is_removed: F.when(is_removed.isNull(), line),
    )
    output_columns = {
        "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "removed_lines": F.coalesce(removed_lines, F.array().cast("array<int>")),
    }
    return joined.withColumns(output_columns).drop(removals_col)


def find_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    rarity_bits: int = 20,
    tile_size: int = 1024,
) -> DataFrame:
    """Return the lines that ``remove_similar_lines`` would remove, each with one earlier matching line.

    Columns: ``doc_id``, ``line_no``, ``earlier_doc_id``, ``earlier_line_no`` and ``similarity``.
    """
    with Workspace(documents.sparkSession, "lines") as workspace:
        matches = _find_matches(workspace, documents, threshold, rarity_bits, tile_size)
        first_matches = workspace.keep(
            workspace.store(
                matches.groupBy("place").agg(
                    *aliased_exprs(cause="min(struct(earlier, similarity))")
                )
            )
        )
    return first_matches.select(
        doc_id_from_key("place.doc").alias("doc_id"),
        "place.line_no",
        doc_id_from_key("cause.earlier.doc").alias("earlier_doc_id"),
        F.col("cause.earlier.line_no").alias("earlier_line_no"),
        "cause.similarity",
    )


def _indices_to_mask(indices: Column) -> Column:
    """Build an array that is true at the sorted ``indices`` and null elsewhere, in linear time."""

    def build_segment(mask_index: Column, i: Column) -> Column:
        gap = mask_index - F.coalesce(F.get(indices, i - 1), F.lit(-1)) - 1
        return F.array_append(F.array_repeat(F.lit(None).cast("boolean"), gap), True)

    return F.flatten(F.transform(indices, build_segment))


def _find_matches(
    workspace: Workspace,
    documents: DataFrame,
    threshold: float,
    rarity_bits: int,
    tile_size: int,
) -> DataFrame:
    """Return at least one (``place``, ``earlier``, ``similarity``) row for every line with an earlier match."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(*key_columns(), "text")

    lines, n_partitions = workspace.checkpoint(_hash_lines(texts))
    # Coalesce to reduce the shuffle: a task emits one partial count per bucket, however many partitions it reads.
    rarity = _Rarity.count(
        workspace,
        lines.coalesce(n_partitions // _PARTITIONS_PER_COUNT + 1),
        max(rarity_bits, 5),
    )
    signatures = _compute_signatures(lines, rarity, min_jaccard)
    agg_exprs = aliased_exprs(place=f"min({_POSITION_STRUCT})", n_rows="count(*)")
    word_sets = signatures.groupBy(
        *_DIGEST_COLUMNS, "bits", "half_bits", "size", "prefix"
    ).agg(*agg_exprs)
    # Disable AQE, which would copy the rarity table into a new plan description after every stage.
    with session_setting(documents.sparkSession, "spark.sql.adaptive.enabled", "false"):
        word_sets = workspace.store(
            word_sets.withColumn("number", F.monotonically_increasing_id()),
            dictionaries=False,
        )
    exact_duplicates = workspace.store(_find_exact_duplicates(lines, word_sets))
    workspace.release(lines)

    bucket_matches = _verify_candidates(
        workspace,
        texts,
        _bucket_candidates(workspace, word_sets, rarity, min_jaccard),
        min_jaccard,
    )
    matched_lookup = Lookup.measure(
        bucket_matches.select("place", F.lit(True).alias("settled"))
    )
    flagged_sets = lookup_join(word_sets, matched_lookup, ["place"], "left").withColumn(
        "is_open", F.isnull("settled")
    )
    flagged_sets = (
        flagged_sets if matched_lookup.fits_broadcast else workspace.store(flagged_sets)
    )
    pairs = workspace.store(
        _prefix_candidates(flagged_sets, rarity, min_jaccard, tile_size)
    )
    prefix_matches = _verify_candidates(
        workspace,
        texts,
        lookup_join(
            _resolve_pair_positions(workspace, pairs, word_sets),
            matched_lookup,
            ["place"],
            "left_anti",
        ),
        min_jaccard,
    )
    return exact_duplicates.unionByName(bucket_matches).unionByName(prefix_matches)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's position, the 64-bit ``hashes`` of its distinct words, and two digests of them."""
    lines = texts.selectExpr(
        *DOCUMENT_KEY,
        rf"posexplode(split({_NORMALIZE_WHITESPACE_SQL}, '\n')) AS (line_no, line)",
    ).filter("trim(line) <> ''")
    hashes_sql = "array_except(transform(split(line, ' '), word -> xxhash64(word)), array(xxhash64('')))"
    hashed = lines.select(*DOCUMENT_KEY, "line_no", *aliased_exprs(hashes=hashes_sql))
    return hashed.select(
        "*", *aliased_exprs(digest="xxhash64(hashes)", second_digest="hash(hashes)")
    )


@dataclass(frozen=True)
class _Rarity:
    """Frequency classes for word hash buckets, stored sixteen per integer in ``packed``.

    The join is exact under any fixed word order, so bucket counts can approximate word counts, making the table size
    independent of the vocabulary. A class is ``floor(log2(count)) - lowest``, clamped to [0, 15].
    """

    packed: list[int]
    lowest: int

    @classmethod
    def count(cls, workspace: Workspace, lines: DataFrame, bits: int) -> "_Rarity":
        """Count word frequencies across all lines in ``2 ** bits`` hash buckets."""
        bucket_sql = f"int(shiftrightunsigned(word, {68 - bits}) * 16 + (word & 60) DIV 4) AS bucket"
        counts = (
            lines.selectExpr("explode_outer(hashes) AS word")
            .groupBy(F.expr(bucket_sql))
            .count()
        )
        with session_setting(
            lines.sparkSession, *_VECTORIZED_MAP_SETTING
        ), session_setting(lines.sparkSession, *_MAP_CAPACITY_SETTING):
            log_counts = workspace.store(
                counts.selectExpr("bucket", "floor(log2(count)) AS level")
            )
        lowest = int(log_counts.agg(F.percentile("level", 0.1)).first()[0] or 0)
        shifted_class_sql = (
            f"shiftleft(least(greatest(level - {lowest}, 0), 15), 60 - bucket % 16 * 4)"
        )
        packed_by_slot = dict(
            log_counts.groupBy(F.expr("bucket DIV 16"))
            .agg(F.bit_or(F.expr(shifted_class_sql)))
            .collect()
        )
        return cls(
            [packed_by_slot.get(slot, 0) for slot in range(2**bits // 16)], lowest
        )

    def code(self, word_hash: Column) -> Column:
        """Encode a word hash in 31 bits: the frequency class in the top four bits, followed by hash bits."""
        table = F.split(F.lit(",".join(map(str, self.packed))), ",").cast(
            "array<bigint>"
        )
        packed_classes = table[
            F.shiftrightunsigned(word_hash, 65 - len(self.packed).bit_length())
        ]
        shifted_classes = F.call_function(
            "shiftleft", packed_classes, word_hash.bitwiseAND(60).cast("int")
        )
        code = F.shiftrightunsigned(shifted_classes, 33).bitwiseXOR(
            word_hash.bitwiseAND(2**_CLASS_SHIFT - 1)
        )
        # Codes are never null, but Spark sorts an array much faster when its element type is non-nullable.
        return F.coalesce(code, F.lit(0))

    def least_code(self, count: int) -> int:
        """Return a lower bound on the code of any word that occurs in at least ``count`` lines."""
        return min(max(count.bit_length() - 1 - self.lowest, 0), 15) << _CLASS_SHIFT

    @property
    def allows_large_family(self) -> str:
        """SQL predicate for whether a line's ``prefix`` words are frequent enough for it to have many near-duplicates."""
        return f"prefix[size(prefix) DIV 2] >= {self.least_code(_LARGE_BUCKET_SIZE)}"


def _compute_signatures(
    lines: DataFrame, rarity: _Rarity, min_jaccard: Fraction
) -> DataFrame:
    """Replace each line's hashes with its set size, the codes of its rarest words, and parity bitmaps.

    Code collisions can only add candidates. Each word flips one of the 64 ``bits``. This filters large sets poorly,
    so half of their words also flip one of the ``half_bits``, and the two act as a single wider bitmap.
    """
    encoded = lines.withColumn(
        "codes", F.sort_array(F.transform("hashes", rarity.code)).cast("array<int>")
    )
    max_mismatches_sql = f"size(codes) * {min_jaccard.denominator - min_jaccard.numerator}L DIV {min_jaccard.denominator}"
    signature_exprs = aliased_exprs(
        size="bigint(size(codes))",
        prefix=f"slice(codes, 1, int({max_mismatches_sql}) + 1)",
        bits=_parity_bitmap("1L"),
        half_bits=f"CASE WHEN size(codes) > {_LARGE_SET_SIZE} THEN {_parity_bitmap('bigint(getbit({code}, 6))')} END",
    )
    return encoded.select(*DOCUMENT_KEY, "line_no", *_DIGEST_COLUMNS, *signature_exprs)


def _parity_bitmap(flip_template: str) -> str:
    """Build SQL for a bitmap where each of ``codes`` flips its bit if ``flip_template`` is 1 for that ``{code}``.

    The loop is unrolled for small sets because Spark uses codegen for plain expressions but interprets lambdas.
    """
    bit_sql = f"shiftleft({flip_template}, {{code}})".format
    unrolled_terms = (
        f"coalesce({bit_sql(code=f'get(codes, {index})')}, 0L)"
        for index in range(_LARGE_SET_SIZE)
    )
    remaining_codes_sql = f"slice(codes, {_LARGE_SET_SIZE + 1}, size(codes))"
    return " ^ ".join(
        [
            *unrolled_terms,
            f"aggregate({remaining_codes_sql}, 0L, (bitmap, code) -> bitmap ^ {bit_sql(code='code')})",
        ]
    )


def _find_exact_duplicates(lines: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Find lines with the same distinct words, in the same order, as an earlier line."""
    duplicate_sets = word_sets.filter("n_rows > 1").selectExpr(
        *_DIGEST_COLUMNS, "place AS earlier", "n_rows"
    )
    occurrences = salted_join(
        lines.select(*_DIGEST_COLUMNS, *DOCUMENT_KEY, "line_no"),
        duplicate_sets,
        _DIGEST_COLUMNS,
        key_counts=duplicate_sets,
    )
    return occurrences.selectExpr(
        f"{_POSITION_STRUCT} AS place", "earlier", "1D AS similarity"
    ).filter("place <> earlier")


def _bucket_candidates(
    workspace: Workspace, word_sets: DataFrame, rarity: _Rarity, min_jaccard: Fraction
) -> DataFrame:
    """Bucket lines by prefix bigram, which near-duplicates tend to share, and pair each with a bucket's first line.

    Every line uses its last prefix bigram; lines with sufficiently frequent words use all of their prefix bigrams.
    """
    starts_sql = f"IF({rarity.allows_large_family}, sequence(0, size(prefix) - 1), array(size(prefix) - 2))"
    line_columns = ["place", "size", "bits", "half_bits"]
    members = word_sets.selectExpr(
        *line_columns, "prefix", f"explode({starts_sql}) AS start"
    ).filter("start + 1 < size(prefix)")
    members = members.selectExpr(
        *line_columns, "xxhash64(get(prefix, start), prefix[start + 1]) AS family"
    )
    bucket_sizes = workspace.store(
        members.groupBy("family")
        .agg(*aliased_exprs(n_rows="count(*)"))
        .filter(f"n_rows >= {_MIN_BUCKET_SIZE}")
    )
    members = workspace.store(
        lookup_join(members, bucket_sizes.select("family"), ["family"], "left_semi")
    )
    representatives = members.groupBy("family").agg(
        *aliased_exprs(first=f"min(struct({', '.join(line_columns)}))")
    )
    pairs = salted_join(
        members, representatives, ["family"], key_counts=bucket_sizes
    ).alias("line")
    candidates = pairs.filter(
        f"place <> first.place AND {_passes_bitmap_filter('line', 'first', min_jaccard)}"
    )
    return candidates.groupBy("place").agg(
        *aliased_exprs(
            earlier="min(struct(bit_count(bits ^ first.bits), first.place)).place"
        )
    )


def _prefix_candidates(
    word_sets: DataFrame, rarity: _Rarity, min_jaccard: Fraction, tile_size: int
) -> DataFrame:
    """Return the (``number``, ``other``) pairs that pass all filters and whose later line may still be unmatched.

    The larger set of a pair probes with its full prefix; the smaller is indexed by a shorter one. ``rest`` is the
    suffix length starting at an entry, an upper bound on the overlap of sets whose first shared word is that entry.
    """
    # Pruning by document order only helps in large clusters, so null it out for other lines to reduce shuffle size.
    doc_sql = f"IF({rarity.allows_large_family}, place.doc, NULL) AS doc"
    line_columns = ["number", doc_sql, "size", "bits", "half_bits", "is_open"]
    entries = word_sets.selectExpr(*line_columns, "posexplode(prefix) AS (rank, code)")
    entries = entries.withColumn("rest", F.expr("size - rank")).drop("rank")
    index = entries.filter(_meets_jaccard_threshold("rest", "2 * size", min_jaccard))

    frequent_codes = index.filter(f"code >= {rarity.least_code(tile_size)}").groupBy(
        "code"
    )
    skewed_codes = Lookup.measure(
        frequent_codes.agg(
            *aliased_exprs(n_tiles=f"int(ceil(count(*) / {tile_size}))")
        ).filter("n_tiles > 1")
    )

    def salt_join_key(df: DataFrame, salt_sql: str) -> DataFrame:
        df = lookup_join(df, skewed_codes, ["code"], "left").withColumn(
            "tile", F.expr(salt_sql)
        )
        return df.withColumn("code", F.expr("code ^ coalesce(tile, 0)")).drop(
            "tile", "n_tiles"
        )

    probes = salt_join_key(entries, "explode_outer(sequence(0, n_tiles - 1))").alias(
        "x"
    )
    index = salt_join_key(index, "pmod(hash(number), n_tiles)").alias("y")
    filters = [
        _passes_bitmap_filter("x", "y", min_jaccard),
        f"y.size <= x.size AND {min_jaccard.denominator} * y.size >= {min_jaccard.numerator} * x.size",
        _meets_jaccard_threshold(
            "least(x.rest, y.rest)", "x.size + y.size", min_jaccard
        ),
    ]
    is_canonical_order = "(y.size < x.size OR y.number < x.number)"
    needs_match = "(x.is_open AND (x.doc < y.doc) IS NOT TRUE OR y.is_open AND (y.doc < x.doc) IS NOT TRUE)"
    pairs = probes.join(
        index.hint("merge"),
        F.expr(
            " AND ".join(["x.code = y.code", *filters, is_canonical_order, needs_match])
        ),
    )
    return pairs.selectExpr("x.number", "y.number AS other").distinct()


def _resolve_pair_positions(
    workspace: Workspace, pairs: DataFrame, word_sets: DataFrame
) -> DataFrame:
    """Map pairs of set ids to the positions of the later line (``place``) and the earlier line (``earlier``)."""
    set_ids = pairs.selectExpr("explode(array(number, other)) AS number").distinct()
    positions = workspace.store(
        lookup_join(
            word_sets.select("number", "place"), set_ids, ["number"], "left_semi"
        )
    )
    pair_positions = salted_join(
        salted_join(pairs, positions, ["number"]),
        positions.toDF("other", "other_place"),
        ["other"],
    )
    return pair_positions.selectExpr(
        "greatest(place, other_place) AS place", "least(place, other_place) AS earlier"
    )


def _verify_candidates(
    workspace: Workspace, texts: DataFrame, candidates: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Re-read the candidate lines from the documents and return the pairs that meet the Jaccard threshold."""
    candidates = workspace.store(candidates)
    positions = candidates.selectExpr("inline(array(place, earlier))")
    line_numbers_by_doc = positions.groupBy(*DOCUMENT_KEY).agg(
        *aliased_exprs(line_numbers="collect_set(line_no)")
    )
    split_texts = lookup_join(texts, line_numbers_by_doc, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        "line_numbers",
        rf"split({_NORMALIZE_WHITESPACE_SQL}, '\n') AS lines",
    )
    lines = split_texts.selectExpr(
        *DOCUMENT_KEY,
        "inline(transform(line_numbers, n -> struct(n AS line_no, lines[n] AS line)))",
    )
    lines = workspace.store(
        lines.distinct().selectExpr(f"{_POSITION_STRUCT} AS place", "line"),
        dictionaries=False,
    )

    key_counts = workspace.store(
        candidates.groupBy("earlier").agg(*aliased_exprs(n_rows="count(*)"))
    )
    earlier_lines = lines.toDF("earlier", "earlier_line")
    pairs = salted_join(
        candidates.select("*", "place.*"),
        earlier_lines,
        ["earlier"],
        key_counts=key_counts,
    ).join(lines, "place")
    words_sql = "array_except(split({}, ' '), array(''))".format
    pairs = pairs.select(
        "place",
        "earlier",
        *aliased_exprs(
            words=words_sql("line"), earlier_words=words_sql("earlier_line")
        ),
    )
    size_exprs = aliased_exprs(
        overlap="size(array_intersect(words, earlier_words))",
        total="size(words) + size(earlier_words)",
    )
    matches = workspace.store(pairs.select("place", "earlier", *size_exprs)).filter(
        _meets_jaccard_threshold("overlap", "total", min_jaccard)
    )
    return matches.selectExpr(
        "place", "earlier", "overlap / (total - overlap) AS similarity"
    )


def _meets_jaccard_threshold(
    overlap: str, total_size: str, min_jaccard: Fraction
) -> str:
    """Build an integer-only SQL predicate for whether two sets with this overlap and total size reach ``min_jaccard``."""
    return f"{min_jaccard.numerator + min_jaccard.denominator}L * ({overlap}) >= {min_jaccard.numerator}L * ({total_size})"


def _passes_bitmap_filter(left: str, right: str, min_jaccard: Fraction) -> str:
    """Build the bitmap filter's SQL predicate. Each differing parity bit implies a word found in only one of the sets."""
    bits_xor = f"({left}.bits ^ {right}.bits)"
    half_bits_xor = f"coalesce({left}.half_bits ^ {right}.half_bits, 0)"
    total_size = f"{left}.size + {right}.size"
    return _meets_jaccard_threshold(
        f"shiftright({total_size} - bit_count({bits_xor} ^ {half_bits_xor}) - bit_count({half_bits_xor}), 1)",
        total_size,
        min_jaccard,
    )
