"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, when

from barwright.llm.frames import WORD_PATTERN, stored_position, unique_column_name
from barwright.llm.line_dedup import remove_boilerplate
from barwright.llm.mixing import cyclic_weights, mix_documents
from barwright.llm.packing import pack_documents
from barwright.llm.quality import MIN_WORDS, drop_low_quality
from barwright.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    TOKENIZER,
    WEIGHT_CYCLE,
    read_documents,
)
from barwright.llm.simhash import drop_near_duplicates
from barwright.llm.tokenizing import tokenizer_file
from barwright.sources.scratch import Scratch, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty ones.

    Long texts are scored without truncation, duplicate rows get the same result, and IDs may be
    null. Other columns pass through regardless of name.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left too short.

    The first document containing such a line keeps it, so widely copied text is not lost.
    `n_chars` is recomputed for modified texts. Documents with no lines removed pass through
    unchanged, even if null or empty. Long texts are scanned in full, duplicate rows are treated
    identically, and null counts as a separate source. Other columns pass through regardless of name.
    """
    removed_count_col = unique_column_name(docs, "n_lines_removed")
    cleaned_docs = remove_boilerplate(docs, keep_first=True, count_as=removed_count_col)
    is_unchanged = col(removed_count_col) == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        cleaned_docs = cleaned_docs.withColumn("n_chars", n_chars)
    is_long_enough = regexp_count("text", lit(WORD_PATTERN)) >= MIN_WORDS
    return cleaned_docs.filter(is_unchanged | is_long_enough).drop(removed_count_col)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash group, removing near and exact duplicates.

    Texts with no words, including nulls, form one group. Every shingle is used, even in very long
    texts. Other columns pass through regardless of name.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of words.

    Rows are returned in schedule order, so any contiguous range approximates those shares.
    Repeated documents keep their IDs, and long ones are not split. Texts with no words are
    dropped, and null counts as a separate source. Other columns pass through regardless of name.
    """
    position_col = unique_column_name(docs, "position")
    mixed_docs = mix_documents(
        docs, cyclic_weights(docs, WEIGHT_CYCLE), position_as=position_col
    )
    return mixed_docs.orderBy(position_col).drop(position_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into token ID chunks with sequence positions.

    Sorting by `sequence_position` and `sequence_id` gives the sequences in the documents' stored
    order. A null or empty text yields only the end token ID, and a very long one spans many
    sequences. Other columns are ignored.
    """
    packing_args = tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    return pack_documents(docs, *packing_args, position=stored_position(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to a data folder's documents, materializing each result as Parquet."""
    scratch = Scratch(spark)
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
