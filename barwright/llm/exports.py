"""Export the corpus in a data directory as training data, using the settings in `queries`."""

from pyspark.sql import SparkSession

from barwright.llm import queries
from barwright.llm.alignment import Alignment
from barwright.llm.infilling import fill_in_middle
from barwright.llm.packing import assemble_sequences, pack_documents
from barwright.llm.piece_coding import encode_texts
from barwright.llm.queries import PIECE_MODEL, TOKENIZER, read_documents
from barwright.llm.token_store import write_token_store
from barwright.llm.tokenizing import tokenizer_file


def token_store(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write token ids as compressed shards that `TokenStore` can open, count and search."""
    docs = read_documents(spark, data_dir)
    write_token_store(docs, output, tokenizer_file(TOKENIZER), queries.STORE_END_ID)


def training_sequences(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write packed sequences with their token ids and document positions."""
    packing_args = (
        tokenizer_file(TOKENIZER),
        queries.SEQUENCE_TOKENS,
        queries.SEQUENCE_END_ID,
    )
    packed = pack_documents(read_documents(spark, data_dir), *packing_args)
    assemble_sequences(packed).write.parquet(output)


def infilling_texts(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the texts rearranged for fill-in-the-middle (FIM) training."""
    fill_in_middle(read_documents(spark, data_dir)).write.parquet(output)


def piece_ids(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each document's SentencePiece ids, including the end-of-sequence id."""
    docs = read_documents(spark, data_dir)
    encode_texts(docs, tokenizer_file(PIECE_MODEL), add_end=True).write.parquet(output)


def aligned_tokens(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write two alignment tables: per-document id `groups` and corpus-wide `pair_counts`."""
    docs = read_documents(spark, data_dir)
    alignment = Alignment(docs, tokenizer_file(TOKENIZER), tokenizer_file(PIECE_MODEL))
    alignment.groups().drop("row").write.parquet(f"{output}/groups")
    alignment.pair_counts.write.parquet(f"{output}/pair_counts")
