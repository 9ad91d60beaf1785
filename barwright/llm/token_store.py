"""Store a tokenized corpus as a folder of compressed shards that can be queried in place."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.frames import with_running_total
from barwright.llm.tokenizing import ID_TYPE, make_encoder_loader
from barwright.llm.wavelet import Shard, encode_shard
from barwright.sizing import get_shuffle_partitions
from barwright.sources.folders import Folder, escape_glob
from barwright.sources.scratch import materialize
from barwright.sources.task_files import open_folder

SHARD_TOKENS = 2**22

_MANIFEST = "manifest"
_WRITTEN_SHARD_SCHEMA = pa.schema(
    {"file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_MANIFEST_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, first_token bigint"
)


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize each text, append `end_id`, and store the token ids in ascending `doc_id` order.

    Null texts are treated as empty. Null ids sort first, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored. A shard is closed once it reaches
    `shard_tokens`. Documents never span shards, so a very long text produces an oversized shard.

    The texts are shuffled once, to range-partition them by id. Each task attempt writes to unique
    file names, and the manifest, written last, lists only files from successful attempts.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.exists(_MANIFEST):
        raise FileExistsError(f"{folder.uri} already holds a token store")
    folder.create()
    uri = folder.uri
    get_encoder = make_encoder_loader(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_folder(uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        encoded_docs = itertools.chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                get_encoder().encode(batch["text"], end_id),
                strict=True,
            )
            for batch in batches
        )
        for shard_index, (shard_docs, n_tokens) in enumerate(
            _batch_into_shards(encoded_docs, shard_tokens)
        ):
            file_name = (
                f"shard-{partition_id:08d}-{shard_index:06d}-{attempt_id}.wavelet"
            )
            with fs.open_output_stream(f"{base_path}/{file_name}") as file:
                file.write(encode_shard(*zip(*shard_docs, strict=True)))
            yield pa.record_batch(
                [[file_name], [len(shard_docs)], [n_tokens]], _WRITTEN_SHARD_SCHEMA
            )

    sort_keys = col("doc_id"), xxhash64("text")
    written_shards = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_WRITTEN_SHARD_SCHEMA))
    )
    manifest = with_running_total(
        written_shards, "first_token", col("n_tokens"), ["file"]
    )
    manifest.write.parquet(f"{uri}/{_MANIFEST}")
    return TokenStore(spark, location)


def _batch_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple[list, int]]:
    """Yield shard-sized batches of consecutive (doc_id, ids) pairs with their token counts."""
    shard_docs, n_tokens = [], 0
    for doc_id, ids in documents:
        shard_docs.append((doc_id, ids))
        n_tokens += len(ids) // ID_TYPE.itemsize
        if n_tokens >= shard_tokens:
            yield shard_docs, n_tokens
            shard_docs, n_tokens = [], 0
    if shard_docs:
        yield shard_docs, n_tokens


class TokenStore:
    """Reader for a token store. A `position` is a token offset from the start of the corpus."""

    def __init__(self, spark: SparkSession, location: str):
        self.uri = Folder(spark, location).uri
        manifest_path = escape_glob(f"{self.uri}/{_MANIFEST}")
        self.shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `token_ids`."""

        def decode_shard(
            shard: Shard, first_token: int, _requests: pa.RecordBatch
        ) -> list:
            tokens, bounds = shard.tokens(), shard.doc_bounds
            offsets = pa.array(bounds * ID_TYPE.itemsize, pa.int32()).buffers()[1]
            buffers = [None, offsets, pa.py_buffer(tokens)]
            ids = pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers)
            return [shard.doc_ids, first_token + bounds[:-1], np.diff(bounds), ids]

        column_types = dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
        return self._ask(
            self._all_shards(), decode_shard, column_types | {"token_ids": pa.binary()}
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` per `token_id`, using two rank queries per bit plane and shard."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(
            shard: Shard, _first_token: int, _requests: pa.RecordBatch
        ) -> list:
            return [distinct_ids, [shard.count(token_id) for token_id in distinct_ids]]

        counts = self._ask(
            self._all_shards(),
            count_in_shard,
            dict.fromkeys(("token_id", "n"), pa.int64()),
        )
        return counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with the `doc_id` and `offset` in that document."""

        def locate_in_shard(
            shard: Shard, first_token: int, _requests: pa.RecordBatch
        ) -> list:
            shard_offsets = shard.locate(token_id)
            doc_indices = np.searchsorted(shard.doc_bounds, shard_offsets, "right") - 1
            return [
                first_token + shard_offsets,
                shard.doc_ids.take(doc_indices),
                shard_offsets - shard.doc_bounds[doc_indices],
            ]

        column_types = dict.fromkeys(("position", "doc_id", "offset"), pa.int64())
        return self._ask(self._all_shards(), locate_in_shard, column_types)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token_id` at each distinct `position`, dropping out-of-range positions."""

        def read_tokens(
            shard: Shard, first_token: int, shard_requests: pa.RecordBatch
        ) -> list:
            return [
                shard_requests["position"],
                shard.access(shard_requests["position"].to_numpy() - first_token),
            ]

        # Binned range join: explode each shard into the position bins it overlaps.
        first = "first_token"
        last = "(first_token + n_tokens - 1)"
        bins_expr = f"explode(sequence({first} div {SHARD_TOKENS}, {last} div {SHARD_TOKENS})) AS cell"
        requests = (
            positions.selectExpr("bigint(position) AS position")
            .distinct()
            .withColumn("cell", expr(f"position div {SHARD_TOKENS}"))
            .join(self.shards.selectExpr("*", bins_expr), "cell")
            .where("position >= first_token AND position < first_token + n_tokens")
            .sortWithinPartitions("position")
        )
        return self._ask(
            requests, read_tokens, dict.fromkeys(("position", "token_id"), pa.int64())
        )

    def _all_shards(self) -> DataFrame:
        return self.shards.repartition(get_shuffle_partitions(self.shards))

    def _ask(
        self,
        requests: DataFrame,
        query_fn: Callable[[Shard, int, pa.RecordBatch], list],
        column_types: dict[str, pa.DataType],
    ) -> DataFrame:
        """Open each shard in `requests` and map its requests to output columns with `query_fn`."""
        uri, schema = self.uri, pa.schema(column_types)

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = open_folder(uri)
            for batch in batches:
                run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
                for start, end in itertools.pairwise([0, *run_ends]):
                    shard_requests = batch[start:end]
                    with fs.open_input_file(
                        f"{base_path}/{shard_requests['file'][0].as_py()}"
                    ) as file:
                        result_columns = query_fn(
                            Shard(file),
                            shard_requests["first_token"][0].as_py(),
                            shard_requests,
                        )
                    yield pa.record_batch(result_columns, schema)

        return requests.mapInArrow(query_partition, from_arrow_schema(schema))
