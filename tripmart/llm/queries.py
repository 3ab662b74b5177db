"""Named jobs over the text tables of a folder: ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.byte_pairs import encode_texts
from tripmart.llm.chat_perspectives import rotate_perspectives
from tripmart.llm.collocations import collocations
from tripmart.llm.encoding import tokenizer_file
from tripmart.llm.exact_dedup import mark_copies
from tripmart.llm.ngram_join import near_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality_rules import judge_texts
from tripmart.llm.source_mixing import mix_sources
from tripmart.llm.storage import new_folder, read_table
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.toxicity import Training, labelled_sample, score_texts, train
from tripmart.llm.whitening import whitened_embeddings
from tripmart.locations import warehouse_root


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return mark_copies(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document and whether it passes the quality rules."""
    return judge_texts(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, through the count cache of this folder's warehouse."""
    cache = f"{warehouse_root(spark, data_dir)}/token_counts"
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_file("piece_bpe_32k.model"), cache, limit=4096)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to indexed binary files and list what they hold."""
    documents = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "token-files")
    manifest = write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, manifest)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that sources count by the square root of their size, shuffled."""
    return mix_sources(read_table(spark, data_dir, "documents"), temperature=0.5)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is never learnt from."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    training = Training()
    model = train(labelled_sample(documents, labels.filter(~held_out), training.max_rows), training)
    scored = score_texts(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as counts and digests."""
    documents = read_table(spark, data_dir, "documents")
    coded = encode_texts(documents, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every embedding, uncorrelated and of unit variance."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"), components=4)


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of every language."""
    return collocations(read_table(spark, data_dir, "documents"), least=30, top=2000)
