"""The corpus jobs over the tables of one folder: ``(spark, folder) -> DataFrame``.

Each job applies one operator of this package to the whole ``documents`` table
and returns one row per document, with long results given as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm import contamination, exact_duplicates, language_model, personal_data, quality_model, repeated_spans, secrets, sharding, simhash, text_rules, tokenization
from rinkhouse.llm.common import span_list


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint (3-word shingles) and the component it belongs to (3 bits)."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's words lies in 13-word windows of benchmark items, and of which items."""
    found = contamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        contamination.is_contaminated(5).alias("contaminated"))


def _counts(kinds: tuple[str, ...]) -> list:
    def of(kind: str):
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [of(k) for k in kinds]


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the pattern spans, and all spans with the novel strings."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *_counts(("assign", "access", "hex")), F.sha2(span_list("base"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the pattern spans, and all spans with the tagger's."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(personal_data.labelled_sample(docs)))
    return found.select("doc_id", *_counts(personal_data.KINDS), F.sha2(span_list("base"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def text_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and symbol counts of each document, and whether its make-up is usual for its language."""
    return text_rules.judge_texts(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of BPE tokens, with digests of the ids and of the text they decode to."""
    tokenizer = tokenization.word_tokenizer()
    found = tokenization.decode(tokenization.encode(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return found.select("doc_id", tokenization.token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the corpus; the rest is marked as held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = quality_model.fit(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return quality_model.score(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 shards of equal row counts, copies of a text together."""
    return sharding.balanced_shards(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of the corpus; the rest is marked as held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.fit(docs, learn=~held_out, key="doc_id")
    return language_model.score(None, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 50-byte strings that documents with smaller ids have, as counts and a digest."""
    found = repeated_spans.remove_repeats(_table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays: the one with the largest id."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"), keep="largest")
