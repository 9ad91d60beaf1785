"""Named queries that run the corpus jobs on a data directory with production settings.

The directory contains `documents.parquet`, `embeddings.parquet` and `pages.parquet`. Vocabulary
files are loaded from `TOKENIZER_DIR`. Constants ending in `_SQL` are equivalent DuckDB queries
that tests use as reference implementations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from barwright.functions.expressions import alias_exprs
from barwright.llm.alignment import Alignment
from barwright.llm.html_text import extract_text
from barwright.llm.infilling import fill_in_middle, restore_text
from barwright.llm.line_dedup import MIN_SITES, remove_boilerplate
from barwright.llm.mixing import cyclic_weights, plan_mix
from barwright.llm.neighbours import VectorIndex
from barwright.llm.packing import split_documents, pack_pieces
from barwright.llm.piece_coding import decode_tokens, encode_texts
from barwright.llm.quality import fit_rules, classify_texts, with_quality_signals
from barwright.llm.secret_scan import BASE_RULES, scan_secrets
from barwright.llm.simhash import near_duplicate_groups
from barwright.llm.token_counts import count_tokens
from barwright.llm.token_store import write_token_store
from barwright.llm.tokenizing import tokenizer_file
from barwright.sources.scratch import Scratch, materialize

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 1_024
SEQUENCE_END_ID = 2
STORE_END_ID = 0

WEIGHT_CYCLE = (1, 2, 3)

N_NEIGHBOURS = 20
QUERY_ID_STEP = 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    docs = read_documents(spark, data_dir)
    pieces = split_documents(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    docs = read_documents(spark, data_dir)
    return count_tokens(docs, tokenizer_file(PIECE_MODEL)).select("doc_id", "n_tokens")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's location and checksum."""
    docs = read_documents(spark, data_dir)
    store = write_token_store(
        docs, Scratch(spark).uri, tokenizer_file(TOKENIZER), STORE_END_ID
    )
    return _with_checksum(store.documents())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, returning each text and its removed line count."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines_removed")


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), marked AS (
    SELECT *,
        core <> '' AND count(DISTINCT [source]) OVER (PARTITION BY core) >= {MIN_SITES} AS gone
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS core FROM lines)
)
SELECT
    doc_id,
    if(count(line) > 0,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), ''), NULL) AS text,
    count(*) FILTER (gone) AS n_lines_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with base rule counts and a digest."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, s -> s.kind IN ({', '.join(map(repr, kinds))}))"

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_exprs(
            **{
                f"n_{kind}": f"bigint(size({filter_spans(kind)}))"
                for kind in base_kinds
            },
            base_sha256=f"sha2({format_spans(filter_spans(*base_kinds))}, 256)",
            spans=format_spans("spans"),
        ),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, using every 20th as a query."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex(vectors).search(queries, N_NEIGHBOURS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, filter flags and probability of being good."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    signals = materialize(with_quality_signals(docs).drop("text"))
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    classified = classify_texts(signals, fit_rules(signals))
    return classified.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned slots in the weighted source mix."""
    docs = read_documents(spark, data_dir)
    usage = plan_mix(docs, cyclic_weights(docs, WEIGHT_CYCLE)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "slots")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill-in-the-middle formats and split sizes, with output and restored text digests."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_exprs(
            n="n_units",
            form="form",
            prefix_chars="prefix_units",
            middle_chars="middle_units",
        ),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = tokenizer_file(PIECE_MODEL)
    encoded = encode_texts(read_documents(spark, data_dir), model_path, add_end=True)
    return decode_tokens(encoded, model_path).select(
        "doc_id",
        *alias_exprs(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256)",
            decoded_sha256="sha2(text, 256)",
        ),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report corpus agreement."""
    docs = read_documents(spark, data_dir)
    alignment = Alignment(docs, tokenizer_file(TOKENIZER), tokenizer_file(PIECE_MODEL))
    digest = alias_exprs(groups_sha256="if(n_groups = 0, '', sha2(groups, 256))")
    groups = alignment.groups().select("row", "n_a", "n_b", "n_groups", *digest)
    return groups.join(alignment.agreement(), "row").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
