"""Fill-in-the-middle (FIM) transformation for training autoregressive models on infilling.

Each text is split at two points and its middle is moved to the end, with a sentinel token before
each part (Bavarian et al., 2022). All randomness comes from a hash of the seed and the document
id, so reruns and task retries are deterministic. The Python UDF only finds the split points, via
`chunk_index`, and returns five integers per text; slicing and concatenation run in Spark.
"""

import itertools
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    inline,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from barwright.functions.expressions import alias_exprs
from barwright.llm.chunk_index import UNITS, ChunkIndex, ChunkCountCache
from barwright.llm.tasks import cache_per_worker, iter_text_slices
from barwright.schemas import to_ddl

PLAIN = "plain"

# Order of the parts in each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_SPLIT_FIELDS = (
    "n_units",
    "prefix_units",
    "middle_units",
    "prefix_bytes",
    "middle_bytes",
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark each part. They must not overlap, or a split could form one by accident."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        has_substring = any(a in b for a, b in itertools.permutations(tokens, 2))
        suffixes = tuple(
            token[start:] for token in tokens for start in range(1, len(token))
        )
        if has_substring or any(token.startswith(suffixes) for token in tokens):
            raise ValueError(f"the sentinels {tokens} overlap")


SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    unit: str = "code_point",
    seed: int = 1,
    sentinels: Sentinels = SENTINELS,
) -> DataFrame:
    """Apply FIM to `percent` of the texts, using suffix-first order for `spm_percent` of those.

    Texts are split on `unit` boundaries: code points, words or lines. Returns `doc_id`, `form`, the
    new `text`, `n_units`, `prefix_units` and `middle_units`. The last two are null in plain form.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Split
    points are sampled over the full text, however long. Rows are processed independently, rows with
    the same id get the same random values, and a null id is hashed as an empty string. Other
    columns are ignored. No shuffle is required.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    hashed_df = docs.select(
        *alias_exprs(
            doc_id="bigint(doc_id)", text="make_valid_utf8(nvl(string(text), ''))"
        )
    ).withColumn("digest", sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256))
    first_rand, second_rand, fim_rand, spm_rand = (
        conv(substring("digest", 8 * group + 1, 8), 16, 10).cast("bigint")
        for group in range(4)
    )
    get_cache = cache_per_worker(docs.sparkSession, ChunkCountCache, unit)

    @arrow_udf(to_ddl(dict.fromkeys(_SPLIT_FIELDS, "bigint")))
    def find_splits(
        texts: pa.Array, first_rand: pa.Array, second_rand: pa.Array
    ) -> pa.Array:
        return _find_split_points(
            texts, np.stack([first_rand, second_rand]), get_cache()
        )

    split_df = hashed_df.select(
        "*", inline(array(find_splits("text", first_rand, second_rand)))
    )

    text = col("text")
    text_bytes = col("text").cast("binary")
    parts = {
        "prefix": substr(text_bytes, lit(1), split_df.prefix_bytes),
        "middle": substr(text_bytes, split_df.prefix_bytes + 1, split_df.middle_bytes),
        "suffix": substr(text_bytes, split_df.prefix_bytes + split_df.middle_bytes + 1),
    }
    is_plain = (split_df.n_units == 0) | (fim_rand % 100 >= percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    form = (
        when(is_plain, PLAIN).when(spm_rand % 100 < spm_percent, "spm").otherwise("psm")
    )

    def build_fim_text(order: tuple[str, ...]) -> Column:
        tagged_parts = (
            (lit(getattr(sentinels, name)), parts[name].cast("string"))
            for name in order
        )
        return concat(*itertools.chain.from_iterable(tagged_parts))

    size_cols = (
        when(col("form") != PLAIN, split_df[name]).alias(name)
        for name in _SPLIT_FIELDS[1:3]
    )
    new_text = _select_by_form(
        {name: build_fim_text(order) for name, order in FORMS.items()}
    ).alias("text")
    return split_df.withColumn("form", form).select(
        "doc_id", "form", new_text, "n_units", *size_cols
    )


def restore_text(sentinels: Sentinels = SENTINELS) -> Column:
    """Reconstruct the original text from the `text` and `form` returned by `fill_in_middle`."""

    def build_original_text(order: tuple[str, ...]) -> Column:
        parts = {
            name: substring_index("text", getattr(sentinels, name), -1)
            for name in order
        }
        for name, next_name in itertools.pairwise(order):
            parts[name] = substring_index(parts[name], getattr(sentinels, next_name), 1)
        return concat(parts["prefix"], parts["middle"], parts["suffix"])

    return _select_by_form(
        {name: build_original_text(order) for name, order in FORMS.items()}
    )


def _select_by_form(text_by_form: dict[str, Column]) -> Column:
    cases = (when(col("form") == form, text) for form, text in text_by_form.items())
    return coalesce(*cases, col("text"))


def _find_split_points(
    texts: pa.Array, random_values: np.ndarray, cache: ChunkCountCache
) -> pa.StructArray:
    """Compute the `_SPLIT_FIELDS` of each text from two rows of random values."""
    results, offset = [], 0
    for text_slice in iter_text_slices(texts):
        index = ChunkIndex(text_slice, cache)
        start, end = np.sort(
            random_values[:, offset : offset + len(text_slice)] % (index.n_units + 1),
            axis=0,
        )
        start_byte = index.byte_offsets(start)
        end_byte = index.byte_offsets(end)
        results.append(
            [index.n_units, start, end - start, start_byte, end_byte - start_byte]
        )
        offset += len(text_slice)
    return pa.StructArray.from_arrays(
        list(np.concatenate(results, axis=1)), _SPLIT_FIELDS
    )
