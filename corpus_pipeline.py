"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Texts are never truncated,
null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.corpus import read_table
from chartlake.llm.decontamination import drop_contaminated
from chartlake.llm.online_packing import pack_documents
from chartlake.llm.queries import WORD_VOCABULARY
from chartlake.llm.simhash import drop_near_duplicates
from chartlake.llm.tokens import Vocabulary
from chartlake.llm.toxicity import drop_toxic, fit_toxicity
from chartlake.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled data in ``sf_dir`` and drop documents scoring >= 0.7.

    Empty texts and duplicate rows are kept. If there are no labels, all documents are kept.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when the SimHash fingerprints of their four-word shingles differ by at most
    four bits. Empty texts form one cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Empty texts and uncontaminated duplicate rows are kept. If the benchmark is empty, all documents
    are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4,096-token sequence.

    An empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return pack_documents(docs, Vocabulary.load(*WORD_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
