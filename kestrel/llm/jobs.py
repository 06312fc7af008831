"""The corpus jobs: each reads its whole table from a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.embedding_dedup import near_duplicate_vectors
from kestrel.llm.exact_dedup import exact_dedup, keep_first
from kestrel.llm.language import fit_language_model, identify_language, keep_identified
from kestrel.llm.language_model import score_texts
from kestrel.llm.mixing import temperature_mix
from kestrel.llm.packing import pack_documents
from kestrel.llm.samples import share_of
from kestrel.llm.shingle_join import jaccard_components
from kestrel.llm.token_files import read_documents, write_token_files
from kestrel.llm.tokens import read_vocabulary
from kestrel.llm.toxicity import fit_toxicity_model, score_toxicity
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and each one's number of links."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def exact_text_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to flattened source weights, as (document, pass) in reading order."""
    mixed = temperature_mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_tokens", "mix_weight", "mix_position")


def shingle_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts whose 4-word shingles overlap by 85 percent or more."""
    return jaccard_components(read_table(spark, folder, "documents"), words=4, percent=85)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json"), end_id=0)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as token id files; offsets and checksums as read back."""
    path = scratch_path(spark, "token-ids")
    write_token_files(read_table(spark, folder, "documents"), path, read_vocabulary("word_bpe_49k.json"), end_id=2)
    return read_documents(spark, path)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a neural language model finds each text; a fifth of the documents is held out."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, share_of(F.col("doc_id"), 5) != 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is toxic; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = share_of(F.col("doc_id"), 4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity_model(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each text; a quarter of the known languages is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = share_of(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: documents whose language can be told."""
    return keep_identified(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: one document of each group of equal texts."""
    return keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: one document of each group whose 5-word shingles overlap by 80 percent or more."""
    groups = jaccard_components(docs, words=5, percent=80)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: flatter source weights by repeating documents of small sources, dropping none."""
    return temperature_mix(docs, max_passes=1.5).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stage: the place of every piece in sequences of 2,048 tokens."""
    return pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), end_id=0)
