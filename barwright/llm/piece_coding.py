"""Encode a corpus to SentencePiece ids and decode it, streaming batches without a shuffle."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barwright.llm import ragged
from barwright.llm.piece_model import PieceDecoder, PieceEncoder
from barwright.llm.tasks import cache_per_worker, iter_text_slices

_TOKENS_PER_SLICE = 2**19


def encode_texts(
    docs: DataFrame, model_path: str, add_start: bool = False, add_end: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and `token_ids`, matching the `sentencepiece` library exactly.

    `add_start` and `add_end` add the model's BOS and EOS ids. Null or empty text produces no other
    ids, and control symbols in the input are treated as plain text. Long texts are not truncated.
    Rows are encoded independently, including duplicates and rows with null ids. Other columns are
    ignored. Executors do not need access to the model file.
    """
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    bos_id = processor.bos_id()
    eos_id = processor.eos_id()
    if (add_start and bos_id < 0) or (add_end and eos_id < 0):
        raise ValueError(f"{model_path} has no such start or end id")
    get_encoder = cache_per_worker(docs.sparkSession, PieceEncoder, model_proto)

    def encode_slice(texts: pa.Array) -> pa.ListArray:
        ids, offsets = get_encoder().encode(texts.to_pylist())
        if add_start:
            ids = np.insert(ids, offsets[:-1], bos_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "token_ids": encode_slice(texts)}
                )
                row_offset += len(texts)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.mapInArrow(encode_batches, "doc_id bigint, token_ids array<int>")


def decode_tokens(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and decoded `text`, matching `sentencepiece`.

    Null lists, empty lists and control symbols decode to an empty string. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD. Rows are decoded
    independently and without truncation. Other columns are ignored.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, PieceDecoder, Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for row_slice in ragged.slice_by_size(sizes, _TOKENS_PER_SLICE):
                ids = (
                    pc.list_flatten(batch["token_ids"][row_slice])
                    .fill_null(-1)
                    .to_numpy()
                )
                texts = get_decoder().decode(
                    ids, ragged.sizes_to_offsets(sizes[row_slice])
                )
                yield batch[row_slice].append_column(
                    "text", pa.array(texts, pa.string())
                )

    token_lists = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(token_ids AS array<int>) AS token_ids"
    )
    return token_lists.mapInArrow(
        decode_batches, "doc_id bigint, token_ids array<int>, text string"
    )
