"""Corpus-wide line deduplication, by exact match or bounded edit distance.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each makes them equal (Bocek et
al., "Fast Similarity Search in Large Dictionaries", 2007). Each line's deletion variants are hashed into join keys,
and the resulting candidate pairs are verified by edit distance. Three optimisations cut cost without losing matches:

- Exact duplicates are removed first, and a line emits variants only if it shares a segment with another line.
- Computing a variant's key hashes only one short chunk, regardless of line length.
- Among lines that produce a variant through the same deletions, only the earliest is used as a match candidate.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from roadtick.llm.sieve import semi_join
from roadtick.llm.tasks import checkpoint
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import release

MAX_EDITS = 1
MIN_FUZZY_CHARS = 20

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_CHUNK_CHARS = 32


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_exact_removed`` and ``n_near_removed`` per input row.

    Texts are split on line feeds. Lines are ordered by ``doc_id``, then by line number. A line is removed if it
    equals any earlier line, kept or not, or if both have at least ``min_fuzzy_chars`` characters and their
    Levenshtein distance is at most ``max_edits``. Whitespace-only lines are always kept.
    A line has about ``length ** max_edits`` variants, so values above 1 are only practical for short lines.

    A null text stays null and has no lines. Null ids sort first, and ties on id are broken by a hash of the text.
    Rows with the same id and text are treated as one document and get the same result. Other columns are ignored.
    """
    cleaned = _clean_documents(
        documents.select("doc_id", "text"), max_edits, min_fuzzy_chars
    )
    return cleaned.select(
        "row.doc_id", "text", "n_lines", "n_exact_removed", "n_near_removed"
    )


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
) -> DataFrame:
    """Remove duplicate lines as in ``deduplicate_lines``, preserving all input columns.

    Documents that lose all their non-blank lines are dropped. The ``n_chars`` column is recomputed if present.
    """
    remaining = _clean_documents(documents, max_edits, min_fuzzy_chars).filter(
        "emptied IS NOT TRUE"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    return remaining.select(row.alias("row")).select("row.*")


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("content")).alias("document")


def _clean_documents(
    documents: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return each input ``row`` with its deduplicated text and line counts."""
    if not 0 <= max_edits < min_fuzzy_chars:
        raise ValueError("max_edits must be at least 0 and less than min_fuzzy_chars.")
    removals = _find_lines_to_remove(
        _explode_lines(documents), max_edits, min_fuzzy_chars
    )
    rows = documents.select(struct("*").alias("row"), _document_key())
    joined = rows.join(removals, "document", "left").withColumn(
        "lines", split("row.text", "\n")
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    n_non_blank = size(F.filter("lines", lambda line: line.rlike(_WORD_CHARACTER)))
    return joined.select(
        "row",
        (array_size("removed") == n_non_blank).alias("emptied"),
        when(col("removed").isNull(), col("row.text"))
        .otherwise(array_join(remaining_lines, "\n"))
        .alias("text"),
        expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        expr("coalesce(array_size(removed) - n_near, 0) AS n_exact_removed"),
        expr("coalesce(n_near, 0) AS n_near_removed"),
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its document key and line number in ``place``."""
    exploded = documents.select(_document_key(), "text").select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    position = struct("document", "line_no").alias("place")
    return exploded.filter(col("line").rlike(_WORD_CHARACTER)).select(position, "line")


def _find_lines_to_remove(
    lines: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the line numbers to remove (``removed``) and the near-duplicate count for each affected document."""
    digest = struct(
        xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    )
    segments = when(col("length") >= min_fuzzy_chars, _segment_keys(max_edits))
    hashed = checkpoint(
        lines.withColumn("length", length("line")).select(
            "place", digest.alias("digest"), segments.alias("segments")
        )
    )
    duplicate_digests = (
        hashed.groupBy("digest")
        .agg(F.min("place").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicate_digests = checkpoint(duplicate_digests.drop("n"))
    flagged = lookup_join(hashed, duplicate_digests, ["digest"], "left").withColumn(
        "is_copy", expr("(place > first) IS TRUE")
    )
    flagged = checkpoint(flagged.select("place", "segments", "is_copy"))
    release(hashed, duplicate_digests)

    duplicates = flagged.filter("is_copy").select("place", lit(False).alias("is_near"))
    near_duplicates = (
        _find_near_duplicates(lines, flagged.filter("NOT is_copy"), max_edits)
        if max_edits
        else duplicates.limit(0)
    )
    duplicates = duplicates.unionByName(
        near_duplicates.select("place", lit(True).alias("is_near"))
    ).distinct()
    removals = checkpoint(
        duplicates.groupBy("place.document").agg(
            collect_list("place.line_no").alias("removed"),
            count_if("is_near").alias("n_near"),
        )
    )
    release(flagged, near_duplicates)
    return removals


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, one must appear unchanged in the other line at
    nearly the same offset. The other line's length is unknown, so keys are emitted for every possible length.
    """
    keys, n_segments = [], max_edits + 1
    for length_diff in range(n_segments):
        shorter_length = f"(length - {length_diff})"
        for segment in range(n_segments):
            start, end = (
                f"int({shorter_length} * {i}L div {n_segments})"
                for i in (segment, segment + 1)
            )
            # For some unchanged segment, the edits on each side don't outnumber the segments on that side.
            shifts = [
                shift
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= max_edits - segment
            ]
            keys += [
                expr(
                    f"xxhash64({shorter_length}, {segment}, substr(line, {start} + {shift + 1}, {end} - {start}))"
                )
                for shift in shifts
            ]
    return array(*keys)


def _find_near_duplicates(
    lines: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of first occurrences that are within ``max_edits`` of an earlier line."""
    segment_matches = _filter_shared_keys(
        first_occurrences.select("place", explode("segments").alias("key"))
    )
    candidates = checkpoint(
        semi_join(lines, segment_matches.select("place")).distinct()
    )
    variants = _filter_shared_keys(_build_deletion_keys(candidates, max_edits))

    # Lines with the same key and deletions differ only in the deleted characters, so one representative is enough.
    representatives = variants.groupBy("key", "gaps", "in_run").agg(
        F.min("place").alias("earlier")
    )
    representatives = representatives.select(
        "key", "earlier", _fixed_gaps().alias("earlier_gaps")
    )
    pairs = checkpoint(
        lookup_join(variants, representatives, ["key"])
        .filter("earlier < place")
        # Deletions at the same position in both lines count as one substitution. Any other deletion is a separate edit.
        .filter(size(array_union(_fixed_gaps(), "earlier_gaps")) <= max_edits)
        .select("place", "earlier")
        .distinct()
    )
    earlier_lines = candidates.selectExpr("place AS earlier", "line AS earlier_line")
    trimmed_pairs = _strip_common_affixes(
        lookup_join(pairs, earlier_lines, ["earlier"]).join(candidates, "place")
    )
    near_duplicates = checkpoint(
        trimmed_pairs.filter(
            levenshtein("line", "earlier_line", max_edits) >= 0
        ).select("place")
    )
    release(segment_matches, candidates, variants, pairs)
    return near_duplicates


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. Adaptive query execution handles skew from hot keys."""
    shared_keys = checkpoint(
        df.groupBy("key").count().filter("count > 1").select("key")
    )
    rows = checkpoint(df.join(shared_keys, "key", "left_semi"))
    release(shared_keys)
    return rows


def _fixed_gaps() -> Column:
    """Return the deletion positions, omitting the last if it is ambiguous within a run of identical characters."""
    return expr("if(in_run, slice(gaps, 1, size(gaps) - 1), gaps)")


def _split_chunks_sql(text_sql: str) -> str:
    return f"regexp_extract_all({text_sql}, '(?s).{{1,{_CHUNK_CHARS}}}', 0)"


def _build_deletion_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build a ``key`` for each variant with up to ``max_edits`` deletions, with the deletion positions in ``gaps``.

    A key is the XOR of the hashes of the variant's indexed chunks. The last deletion is never materialised:
    chunks before it come from the text, and chunks after it come from the text shifted left by one character.
    """
    variants = lines.selectExpr(
        "place", "line AS text", "CAST(array() AS array<int>) AS gaps"
    )
    base_variants = variants
    for _ in range(max_edits - 1):
        variants = (
            variants.selectExpr("*", "explode(sequence(0, length(text) - 1)) AS gap")
            .filter("gap >= coalesce(array_max(gaps), 0)")
            .selectExpr(
                "place",
                "overlay(text, '', gap + 1, 1) AS text",
                "array_append(gaps, gap) AS gaps",
            )
        )
        base_variants = base_variants.unionByName(variants)

    def hash_chunk(chunk_sql: str) -> Column:
        return expr(f"if({chunk_sql} = '', 0L, xxhash64(chunk_no, {chunk_sql}))")

    running_window = (
        Window.partitionBy("place", "gaps")
        .orderBy("chunk_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_hash = hash_chunk("own")
    shifted_hash = hash_chunk("moved")
    prefix_hash = bit_xor(chunk_hash).over(running_window).bitwiseXOR(chunk_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    chunks = (
        base_variants.selectExpr(
            "place",
            "gaps",
            f"{_split_chunks_sql('text')} AS own",
            f"{_split_chunks_sql('substr(text, 2)')} AS moved",
        )
        .selectExpr(
            "place", "gaps", "posexplode(arrays_zip(own, moved)) AS (chunk_no, chunk)"
        )
        .selectExpr(
            "place",
            "gaps",
            "chunk_no",
            "chunk.own",
            "coalesce(chunk.moved, '') AS moved",
        )
        .withColumns(
            {
                "whole_key": bit_xor(chunk_hash).over(full_window),
                "around": prefix_hash.bitwiseXOR(suffix_hash),
            }
        )
    )
    # Offset -1 represents the unmodified line. In a run of identical characters, only the first needs deleting.
    first_offset_sql = "if(chunk_no = 0 AND size(gaps) = 0, -1, 0)"
    previous_char = lag(expr("right(own, 1)")).over(
        Window.partitionBy("place", "gaps").orderBy("chunk_no")
    )
    deletions = (
        chunks.withColumn("previous", previous_char)
        .selectExpr(
            "*", f"explode(sequence({first_offset_sql}, length(own) - 1)) AS offset"
        )
        .selectExpr(
            "*",
            f"chunk_no * {_CHUNK_CHARS} + offset AS gap",
            "substr(own, offset + 1, 1) AS deleted",
        )
        .filter(
            "offset < 0 OR gap = coalesce(array_max(gaps), 0) "
            "OR gap > coalesce(array_max(gaps), 0) AND deleted <> if(offset = 0, previous, substr(own, offset, 1))"
        )
    )
    deletion_key = col("around").bitwiseXOR(
        hash_chunk("concat(left(own, offset), substr(moved, offset + 1))")
    )
    return deletions.select(
        "place",
        when(col("offset") < 0, col("whole_key")).otherwise(deletion_key).alias("key"),
        expr("if(offset < 0, gaps, array_append(gaps, gap)) AS gaps"),
        expr("offset >= 0 AND deleted = substr(moved, offset + 1, 1) AS in_run"),
    )


def _strip_common_affixes(pairs: DataFrame) -> DataFrame:
    """Strip common prefix and suffix chunks from each pair of lines, since edit distance takes quadratic time."""
    chunks_equal_sql = f"zip_with({_split_chunks_sql('line')}, {_split_chunks_sql('earlier_line')}, (own, other) -> own <=> other)"
    for _ in ("start", "end"):
        pairs = pairs.withColumn(
            "common",
            expr(
                f"int(array_position({chunks_equal_sql}, false) - 1) * {_CHUNK_CHARS}"
            ),
        ).withColumns(
            {
                name: expr(f"reverse(substr({name}, common + 1))")
                for name in ("line", "earlier_line")
            }
        )
    return pairs
