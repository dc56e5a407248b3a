"""Document fingerprinting with spot signatures, implemented with DataFrame operations.

A spot signature is a very common word (the anchor) followed by the next few content words. Anchors
are frequent in prose and rare in menus and tables, so the signatures capture a page's main content
rather than its boilerplate (Theobald, Siddharth and Paepcke, "SpotSigs"). A text's fingerprint is
the set of its signatures. Sets are partitioned by length and compared by Jaccard similarity.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.llm.columns import named, text_or_empty, unique_column_name
from rarecast.llm.components import (
    find_component_roots,
    with_min_id,
    with_component_root,
)
from rarecast.llm.joins import Lookup, salted_tile_ids
from rarecast.operators.combining import with_shuffle_hint
from rarecast.sources.scratch import checkpoint

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHOR_WORDS = tuple(
    "a an the am is are was were be been can will have has had do does did "
    "der die das den dem ein eine einen ist sind war hat wird "
    "le la les un une des du est sont ont "
    "el los las una es son está".split()
)
# Other function words of the same languages. Like anchors, they are skipped when building chains.
STOP_WORDS = tuple(
    "and as at by for from in it not of on or that this to with "
    "als auf für im mit nicht sich und von zu "
    "au avec dans de en et par pour que qui sur "
    "al con del lo no para por se su y".split()
)
SETS_PER_TILE = 2**10

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: chain every ``distance``-th content word, ``chain_length`` per anchor."""

    anchors: tuple[str, ...] = ANCHOR_WORDS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance, len(self.anchors)) < 1:
            raise ValueError(
                "a rule needs an anchor, and a chain length and distance above 0"
            )


def with_signatures(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "signatures",
    rule: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Add a column with the sorted 64-bit hashes of each full text's distinct spot signatures.

    Case and punctuation are ignored, and chains are truncated at the end of the text. The start of
    a text acts as an anchor. If there are no other anchors, every content word starts a chain, so
    lists and texts in other languages remain distinguishable. A null text, or one without words,
    has no signatures.
    """
    temp_cols = [
        unique_column_name(documents, f"spot_{n}")
        for n in ("words", "stops", "content", "all")
    ]
    words, stop_positions, content_words, anchor_signatures = map(F.col, temp_cols)
    skip_words = sorted({*rule.anchors, *rule.stop_words})

    def hash_chain(anchor: Column, chain_start: Column) -> Column:
        offsets = range(
            rule.distance - 1, rule.distance * rule.chain_length, rule.distance
        )
        return F.xxhash64(
            anchor, *(F.get(content_words, chain_start + offset) for offset in offsets)
        )

    def hash_if_anchor(position: Column, n_stops_before: Column) -> Column:
        word = F.get(words, position)
        return F.when(
            word.isin(*rule.anchors), hash_chain(word, position - n_stops_before)
        )

    nullable_stop_positions = F.transform(
        words, lambda word, position: F.when(word.isin(skip_words), position)
    )
    signatures = (
        F.when(
            F.size(anchor_signatures) > 0,
            F.array_append(anchor_signatures, hash_chain(F.lit(""), F.lit(0))),
        )
        .when(
            F.size(content_words) > 0,
            F.transform(content_words, lambda _, i: hash_chain(F.lit(""), i)),
        )
        .otherwise(F.transform(words, lambda word: F.xxhash64(word)))
    )
    temp_exprs = (
        F.regexp_extract_all(F.lower(text_or_empty(text_col)), F.lit(_WORD_PATTERN), 0),
        F.array_compact(nullable_stop_positions),
        F.filter(words, lambda word: ~word.isin(skip_words)),
        F.array_compact(F.transform(stop_positions, hash_if_anchor)),
    )
    for name, expr in zip(temp_cols, temp_exprs):
        documents = documents.withColumn(name, expr)
    return documents.withColumn(
        output_col, F.sort_array(F.array_distinct(signatures))
    ).drop(*temp_cols)


def signatures_to_hex(signatures: Column) -> Column:
    """Encode a signature set as a hex string with 16 digits per signature."""
    hex_strings = F.transform(
        signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.lower(F.array_join(hex_strings, ""))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), union_size), F.lit(1.0)
    )


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """Bucket set lengths so that pairs meeting ``threshold`` get the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    return F.floor(
        F.log(F.greatest(n_signatures, F.lit(1))) / log(1.01 / threshold)
    ).cast("int")


def is_near_duplicate(left: Column, right: Column, threshold: float = 0.8) -> Column:
    """Check whether two sets meet the Jaccard threshold, applying a length filter first."""
    lengths = F.size(left), F.size(right)
    left_partition, right_partition = (
        length_partition(length, threshold) for length in lengths
    )
    is_candidate = (
        F.abs(left_partition - right_partition) <= 1
    ) & _passes_length_filter(*lengths, threshold)
    return F.when(
        is_candidate, jaccard_similarity(left, right) >= threshold - _EPSILON
    ).otherwise(False)


def cluster_by_signatures(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    rule: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Return each row's id, ``n_signatures`` and ``class_id`` (the minimum id in its cluster).

    Texts whose signature sets meet the Jaccard threshold are clustered transitively, with no false
    negatives. Identical sets are deduplicated before the search. The first pass compares each set
    with one leader per posting list. The second compares only sets that are still in different
    clusters, which avoids an all-pairs comparison among near duplicates.

    Null texts and texts without words form a single cluster. Duplicate rows are preserved, and
    ``class_id`` is null only if every id in the cluster is null. Empty input produces empty output.
    """
    texts = documents.select(named(id_col).alias("id"), named(text_col).alias("text"))
    fingerprinted = with_signatures(texts, rule=rule)
    rows = checkpoint(
        fingerprinted.select(
            "id", F.xxhash64("signatures").alias("set_id"), "signatures"
        )
    )
    signature_sets = Lookup.of(rows.select("set_id", "signatures").distinct())
    index = checkpoint(_build_prefix_index(signature_sets.table, threshold))
    initial_roots = find_component_roots(
        _verify_pairs(_pair_with_leaders(index), signature_sets, threshold)
    )
    remaining_pairs = _pair_across_clusters(
        with_component_root(index, "set_id", initial_roots), threshold
    )
    roots = find_component_roots(
        initial_roots.table.union(
            _verify_pairs(remaining_pairs, signature_sets, threshold)
        )
    )
    signature_counts = rows.select(
        "id", "set_id", F.size("signatures").alias("n_signatures")
    )
    clustered = with_min_id(
        with_component_root(signature_counts, "set_id", roots), "class_id"
    )
    return clustered.select(F.col("id").alias(id_col), "n_signatures", "class_id")


def _passes_length_filter(
    left_length: Column, right_length: Column, threshold: float
) -> Column:
    return (
        F.least(left_length, right_length)
        >= F.greatest(left_length, right_length) * threshold - _EPSILON
    )


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures, for its partition and the next.

    ``n_left`` counts a set's signatures from the current one onwards, ordered rarest first. It is
    an upper bound on the overlap of two sets whose rarest shared signature is the current one.
    """
    postings = signature_sets.selectExpr(
        "set_id", "size(signatures) length", "explode(signatures) signature"
    )
    shared_signatures = Lookup.of(
        postings.groupBy("signature").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), "signature"
    )
    partition = length_partition(F.col("length"), threshold)
    return (
        shared_signatures.join(postings, "inner")
        .withColumn("n_left", F.row_number().over(frequency_window))
        .filter(F.col("n_left") >= F.col("length") * threshold - _EPSILON)
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select(
            F.xxhash64("signature", "partition").alias("list_id"),
            "set_id",
            "length",
            "n_left",
        )
    )


def _pair_with_leaders(index: DataFrame) -> DataFrame:
    """Pair each set with the leader of each posting list it appears in.

    The leader is the most typical set: the one with the smallest fraction of rarer signatures.
    """
    rarer_fraction = 1 - F.col("n_left") / F.col("length")
    leader = F.min(F.struct(rarer_fraction, "set_id"))["set_id"].alias("other_id")
    list_stats = index.groupBy("list_id").agg(leader, F.count("*").alias("n_sets"))
    leaders = Lookup.of(list_stats.filter("n_sets > 1").drop("n_sets"))
    return leaders.join(index, "inner").select("set_id", "other_id")


def _pair_across_clusters(index: DataFrame, threshold: float) -> DataFrame:
    """Within each posting list, pair sets outside the largest cluster with those of other clusters."""
    multi_cluster_lists = Lookup.of(
        index.groupBy("list_id", "root")
        .count()
        .groupBy("list_id")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            F.ceil((F.sum("count") - F.max("count")) / SETS_PER_TILE).alias(
                "outsider_parts"
            ),
            F.ceil(F.sum("count") / SETS_PER_TILE).alias("member_parts"),
        )
        .filter("outsider_parts > 0")
    )
    postings = checkpoint(multi_cluster_lists.join(index, "inner"))

    def salt_join_side(df: DataFrame, alias: str, is_left: bool) -> DataFrame:
        salt_counts = F.col("outsider_parts"), F.col("member_parts")
        tile = F.explode(
            salted_tile_ids(F.col("set_id"), F.lit(is_left), *salt_counts)
        ).alias("tile")
        posting = F.struct("set_id", "root", "length", "n_left").alias(alias)
        return df.select("list_id", tile, posting)

    left = salt_join_side(postings.filter("root != main_root"), "a", True)
    right = salt_join_side(postings, "b", False)
    lengths = F.col("a.length"), F.col("b.length")
    min_overlap = (lengths[0] + lengths[1]) * threshold / (1 + threshold) - _EPSILON
    return (
        left.join(with_shuffle_hint(right), ["list_id", "tile"])
        .filter("a.root != b.root")
        .filter(
            _passes_length_filter(*lengths, threshold)
            & (F.least("a.n_left", "b.n_left") >= min_overlap)
        )
        .selectExpr("a.set_id", "b.set_id AS other_id")
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: Lookup, threshold: float
) -> DataFrame:
    ordered_id_exprs = (
        "greatest(set_id, other_id) AS set_id",
        "least(set_id, other_id) AS other_id",
    )
    distinct_pairs = checkpoint(
        pairs.filter("set_id != other_id").selectExpr(*ordered_id_exprs).distinct()
    )
    with_left_set = checkpoint(signature_sets.join(distinct_pairs, "inner"))
    with_both_sets = signature_sets.renamed("other_id", "others").join(
        with_left_set, "inner"
    )
    matches = with_both_sets.filter(
        is_near_duplicate(F.col("signatures"), F.col("others"), threshold)
    )
    return matches.select("set_id", "other_id")
