"""Benchmark contamination detection using a prefix-filtered set similarity join on DataFrames.

Each window of a benchmark item is a set of shingles with their offsets. A document span that
contains enough of them must contain at least one of the window's rarest shingles (its prefix).
Only the prefixes are joined with the corpus; candidates that pass the length and position filters
are then verified by exact word comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.llm.columns import ascii_lower, named, text_or_empty
from rarecast.llm.joins import Lookup, document_key, without
from rarecast.sources.scratch import checkpoint

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Caps the Bloom filter at this many 16-byte rows, regardless of benchmark size.
SIEVE_BLOCKS = 2**20

_EPSILON = 1e-9


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Report which words of each document match benchmark passages.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ASCII case and punctuation are ignored. A window matches any span of the same length that has at
    least a ``containment`` fraction of its shingles at the same offsets, so the default requires an
    exact match.

    Returns the id, ``n_words``, ``n_hit`` (words covered by any match), ``hit_spans`` (runs of those
    words, as ``[start, end)`` word indices) and the sorted, distinct ``item_ids`` that matched.

    Each row is reported independently, including duplicates and rows with a null id. Null and empty
    texts have no words in either input. An item with a null id produces hits but is omitted from
    ``item_ids``. An empty benchmark produces no hits, and an empty corpus gives an empty result.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles need a word, and containment must lie in (0, 1]"
        )
    items = benchmark.select(
        named(item_id_col).alias("item_id"), _extract_words(item_text_col)
    )
    shingles = checkpoint(
        _build_window_shingles(items, window_words, shingle_words, containment)
    )
    texts = documents.select(named(id_col).alias("id"), _extract_words(text_col))
    positions = checkpoint(_prefilter_positions(texts, shingles, window_words))
    candidates = Lookup.of(_select_prefix_shingles(shingles, positions)).join(positions)
    return _build_contamination_report(
        _verify_candidates(candidates)
    ).withColumnRenamed("id", id_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: str | float,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving all columns and duplicate rows."""
    doc_key = document_key(id_col, text_col)
    texts = documents.select(doc_key.alias("identity"), named(text_col).alias("text"))
    contaminated = find_contamination(texts, benchmark, "identity", **options).filter(
        "n_hit > 0"
    )
    return without(documents, doc_key, contaminated.select("identity").distinct())


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty(text_col)), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _shingle_hash(start: str, width: int) -> Column:
    """Hash up to ``width`` elements of ``words``, beginning at the index in column ``start``."""
    return F.xxhash64(*(F.get("words", F.col(start) + i) for i in range(width)))


def _build_window_shingles(
    items: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per shingle of each distinct window, with the overlap required to match."""
    starts = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    windows = f"transform({starts}, start -> slice(words, start, {window_words}))"
    return (
        items.filter("size(words) > 0")
        .selectExpr("item_id", f"explode({windows}) AS words")
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .selectExpr("*", f"least(size(words), {shingle_words}) AS width")
        .selectExpr("*", "size(words) - width + 1 AS n_shingles")
        .selectExpr("*", "explode(sequence(0, n_shingles - 1)) AS offset")
        .select(
            _shingle_hash("offset", shingle_words).alias("shingle"),
            F.array_join("words", " ").alias("passage"),
            F.size("words").alias("length"),
            F.ceil(F.col("n_shingles") * containment - _EPSILON).alias("needed"),
            *("offset", "width", "n_shingles", "item_ids"),
        )
    )


def _prefilter_positions(
    texts: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return corpus positions whose shingle may be in the benchmark, with the surrounding words.

    This is the only scan of the texts, and it does not shuffle them. The prefilter is a blocked
    Bloom filter stored as a table. Position 0 is always kept so that every document is reported.
    """
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    block = F.expr(f"pmod(shingle, {SIEVE_BLOCKS}) AS block")
    bitmask = " | ".join(
        f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = shingles.groupBy(block).agg(
        F.expr(f"bit_or({bitmask}) AS sieve_bits")
    )
    might_contain = f"(sieve_bits & ({bitmask})) = ({bitmask})"
    context_start = f"greatest(place - {window_words - min(widths)}, 0)"
    context = f"slice(words, {context_start} + 1, {2 * window_words - min(widths)})"
    return (
        texts.withColumn("row_no", F.monotonically_increasing_id())
        .selectExpr(
            "*", "explode_outer(sequence(0, greatest(size(words) - 1, 0))) AS place"
        )
        .withColumn(
            "shingle",
            F.explode_outer(F.array(*(_shingle_hash("place", n) for n in widths))),
        )
        .select("*", block)
        .join(F.broadcast(bloom_filter), "block", "left")
        .filter(f"place = 0 OR {might_contain}")
        .selectExpr(
            *("row_no", "id", "size(words) AS n_words", "place"),
            f"if({might_contain}, shingle, NULL) AS shingle",
            f"{context_start} AS context_start",
            f"if({might_contain}, array_join({context}, ' '), NULL) AS context",
        )
    )


def _select_prefix_shingles(shingles: DataFrame, positions: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, one more than a match may miss."""
    counts = positions.filter("shingle IS NOT NULL").groupBy("shingle").count()
    by_rarity = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        Lookup.of(counts)
        .join(shingles)
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter("rank <= n_shingles - needed + 1 AND count IS NOT NULL")
        .drop("rank", "count")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Add each candidate's ``start`` position and an ``occurs`` flag for a verified match."""
    is_long_enough = "n_words >= length"
    is_in_bounds = "start BETWEEN 0 AND n_words - length"
    span = "slice(split(context, ' '), start - context_start + 1, length)"
    shingle_matches = "slice(stretch, at, width) = slice(wanted, at, width)"
    return (
        candidates.selectExpr(
            "*", "place - offset AS start", "split(passage, ' ') AS wanted"
        )
        .selectExpr(
            "*", f"if({is_long_enough} AND {is_in_bounds}, {span}, NULL) AS stretch"
        )
        .selectExpr(
            "*",
            f"size(filter(sequence(1, n_shingles), at -> {shingle_matches})) AS overlap",
        )
        .selectExpr("*", "overlap >= needed AS occurs")
    )


def _build_contamination_report(verified: DataFrame) -> DataFrame:
    """Aggregate matches to one row per document.

    The collected sets are bounded by the document length and the benchmark size.
    """
    hit_positions = "flatten(transform(found, own -> sequence(own.start, own.start + own.length - 1)))"
    span_starts = "filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1)"
    return (
        verified.groupBy("row_no", "id", "n_words")
        .agg(
            F.expr("collect_set(struct(start, length)) FILTER (WHERE occurs) AS found"),
            F.expr("collect_set(item_ids) FILTER (WHERE occurs) AS id_lists"),
        )
        .selectExpr("*", f"sort_array(array_distinct({hit_positions})) AS hit")
        .selectExpr(
            "id",
            "bigint(n_words) AS n_words",
            "bigint(size(hit)) AS n_hit",
            f"zip_with({span_starts}, {span_ends}, (a, z) -> struct(a AS start, z + 1 AS end)) AS hit_spans",
            "sort_array(array_distinct(flatten(id_lists))) AS item_ids",
        )
    )
