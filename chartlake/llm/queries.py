"""Corpus queries with production settings, each taking a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import toxicity
from chartlake.llm.context_tree import code_lengths
from chartlake.llm.corpus import read_table
from chartlake.llm.decontamination import find_leaks
from chartlake.llm.expressions import constant
from chartlake.llm.license_rules import RULES
from chartlake.llm.licenses import scan_licenses
from chartlake.llm.online_packing import pack_documents
from chartlake.llm.packed_matrices import pack_matrices, write_matrices
from chartlake.llm.simhash import near_duplicate_classes
from chartlake.llm.threshold_search import quantize_embeddings, top_inner_products
from chartlake.llm.tokens import Vocabulary
from chartlake.llm.unigram import unigram_scores
from chartlake.llm.url_filter import classify_urls
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import new_scratch_path

# The most common license notices. Every match is reported, even if a longer rule suppresses it.
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)
# Tokenizer files in TOKENIZER_DIR, each paired with its EOS token id.
WORD_VOCABULARY = ("word_bpe_49k.json", 1)
BYTE_VOCABULARY = ("byte_bpe_50k.json", 50256)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses and the word positions of the most common notices."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the corpus as training sequences with segment bounds and position ids."""
    docs = read_table(spark, sf_dir, "documents")
    sequences = pack_matrices(docs, Vocabulary.load(*BYTE_VOCABULARY))
    return write_matrices(sequences, new_scratch_path(spark, "matrices"))


def online_packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence id, offset and token id checksum of every document piece."""
    docs = read_table(spark, sf_dir, "documents")
    return pack_documents(docs, Vocabulary.load(*WORD_VOCABULARY), with_ids=False)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th vector by quantized inner product."""
    vectors = quantize_embeddings(read_table(spark, sf_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    rules_array = constant(
        URL_RULES, "array<struct<host: string, path: string, verdict: string>>"
    )
    rules = spark.range(1, numPartitions=1).select(F.inline(rules_array))
    return classify_urls(read_table(spark, sf_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under the context-tree model and unigram baseline.

    One seventh of the documents is held out from training. Rows with the same id all get the
    highest model score for that id.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(7) == 2
    best_score = F.max(
        F.struct(F.col("log10_probability").alias("score"), "bits_per_byte")
    )
    model_scores = (
        code_lengths(docs, ~held_out).groupBy("doc_id").agg(best_score.alias("model"))
    )
    baseline = unigram_scores(docs, ~held_out)
    scores = join_on_keys(baseline, model_scores, ["doc_id"])
    return scores.select(
        "doc_id", held_out.alias("held_out"), *baseline.columns[1:], "model.*"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document and locate its most toxic sentence, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scores = F.col("offending.score")
    worst_sentence = F.get(
        "offending", F.array_position(scores, F.array_max(scores)).cast("int") - 1
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("offending_sentences"),
        worst_sentence["start"].alias("worst_start"),
        worst_sentence["end"].alias("worst_end"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, position and similarity."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("text_hash")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
