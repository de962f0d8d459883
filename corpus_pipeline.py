"""Prepare a document table for language-model training, stage by stage.

Each stage gets the documents that the one before kept and returns documents
with the same columns; the last returns tokens.  Between stages the documents
are written to the shared checkpoint folder, so a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm import contamination, personal_data, quality_model, simhash, tokenization
from rinkhouse.llm.common import stored


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with ``n_chars``, where ``docs`` has it, counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.3 in a model learned from the folder's quality labels.

    Null and empty texts are scored as empty ones.
    """
    weights = quality_model.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.keep_good(docs, weights, 0.3)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (3-word shingles, 3 bits).

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    copies = found.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of whose words at least 5 % lie in 13-word windows of the folder's benchmark items.

    From the others, passages of more than 50 such words are cut; ``n_chars`` follows the new text.
    Null and empty texts stay, and repeated rows are judged alike.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_length(contamination.remove_contaminated(docs, items, window=13, min_percent=5, max_span=50), docs)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    tagger = personal_data.train(personal_data.labelled_sample(docs))
    return _with_length(personal_data.mask_personal_data(docs, tagger), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), their number, and the text they decode to."""
    tokenizer = tokenization.word_tokenizer()
    coded = tokenization.decode(tokenization.encode(docs, tokenizer), tokenizer)
    return coded.select("doc_id", tokenization.token_count().alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("privacy", privacy),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
