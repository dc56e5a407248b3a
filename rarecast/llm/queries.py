"""Predefined queries that apply each corpus operator to a full table described in ``tables``.

Each query takes a SparkSession and the directory containing the tables. For queries that can be
expressed in SQL, ``sql`` holds the equivalent DuckDB statement, and the tests compare the results.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm import chat, decontamination, html_text, simhash, spotsigs, url_filter
from rarecast.llm.columns import in_fold
from rarecast.llm.joins import document_key
from rarecast.llm.language import fit_language_id, with_language
from rarecast.llm.packing import pack_pieces
from rarecast.llm.ppm import PpmModel
from rarecast.llm.sampling import sample_labelled_documents
from rarecast.llm.tables import read_corpus_table, resolve_tokenizer_path
from rarecast.llm.tokens import tokenize_into_pieces, with_checksum
from rarecast.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    fit_toxicity,
    with_toxicity,
)
from rarecast.llm.unigrams import UnigramModel
from rarecast.operators.combining import with_shuffle_hint

BENCHMARK_LEAKS_SQL = (files(__package__) / "sql" / "benchmark_leaks.sql").read_text(
    "utf-8"
)

URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}
# Hostname keywords that are typical of advertising, gambling, drug and adult sites.
BLOCKED_HOST_WORDS = tuple(
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component id (Hamming distance <= 4)."""
    components = simhash.find_simhash_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 1/4 of the labels from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 4, 2)
    model = fit_toxicity(
        sample_labelled_documents(documents, labels.filter(~held_out), "toxic")
    )
    predicted = (
        (F.col("score") >= DEFAULT_TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = with_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures have a Jaccard similarity of at least 0.8."""
    return spotsigs.cluster_by_signatures(
        read_corpus_table(spark, data_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the matched items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under byte-level PPM and a word unigram baseline.

    Both models are trained with 1/7 of the documents held out.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    train_documents = documents.filter(~held_out)
    keyed = documents.withColumn(
        "key", F.struct("doc_id", document_key("doc_id", "text"))
    )
    unigram_model = UnigramModel.fit(train_documents)
    baseline_scores = unigram_model.score(keyed, "key").dropDuplicates(["key"])
    ppm_scores = PpmModel.fit(train_documents, fold_case=True).score(keyed, "key")
    return (
        ppm_scores.join(with_shuffle_hint(baseline_scores), "key")
        .withColumn("doc_id", F.col("key.doc_id"))
        .select(
            *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
            F.lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
            *("base_score", "score", "bits_per_byte"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences, with a CRC-32 of each piece's token ids."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return pack_pieces(with_checksum(pieces))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = html_text.with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to link-graph host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    seeds = url_filter.derive_seed_hosts(pages, URL_RULES, BLOCKED_HOST_WORDS)
    reputation = url_filter.compute_host_reputation(
        url_filter.extract_host_links(pages), seeds
    )
    classified = url_filter.classify_urls(pages, URL_RULES, reputation)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once with each participant as the assistant, with loss masks."""
    examples = chat.expand_by_participant(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return chat.apply_chat_template(examples)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/5 of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    predictions = with_language(documents, fit_language_id(documents.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
