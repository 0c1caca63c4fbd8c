"""Exact histogram of encoded document lengths, and what every context limit keeps.

Documents are counted by their number of tokens. Sums over the histogram from its
long end then tell, for any context limit, how many documents are longer, how many
tokens a training run would read when texts are cut at the limit, and which share
of documents fits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from orderlens.llm.common import id_and_text, saved

# Split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")
CONTEXT_LIMITS = (512, 1024, 2048, 4096, 8192, 16384, 32768, 65536, 131072)
BLOCK = 4096
# The tokenizer's pattern can't take very long runs of white space in one step. It always splits them before their last character.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer from the text of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})


def encoded_length(text: str, encode: Callable[[str], list[int]]) -> int:
    """Number of tokens of a whole text."""
    cuts = [0, *(run.end() - 1 for run in LONG_SPACE.finditer(text) if run.end() < len(text)), len(text)]
    return sum(len(encode(text[start:end])) for start, end in zip(cuts, cuts[1:]))


def length_histogram(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Documents per encoded length: ``length``, ``n_docs``.

    ``ranks_file`` is a tokenizer's rank file, by default the 50k byte-level one in the
    folder named by ``TOKENIZER_DIR``. Whole texts are encoded. Null and empty texts have
    length 0; repeated rows count each time; an empty table gives an empty histogram.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches):
        encode = encoding(ranks.value).encode_ordinary
        for batch in batches:
            lengths = [encoded_length(text.as_py(), encode) for text in batch.column(0)]
            values, counts = np.unique(np.array(lengths, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["length", "n_docs"])

    counted = id_and_text(docs).select("text").mapInArrow(count, "length long, n_docs long")
    return counted.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def context_table(histogram: DataFrame, limits: tuple[int, ...] = CONTEXT_LIMITS) -> DataFrame:
    """One row per context limit: each length that occurs, and each of ``limits``.

    - ``n_docs``, ``n_tokens``: documents of exactly that length, and their tokens.
    - ``docs_longer``, ``tokens_longer``: documents above the limit, and their tokens.
    - ``docs_within``, ``quantile``: documents that fit, as a number and as a share of all.
      The smallest limit whose share reaches q is the q-quantile of the lengths.
    - ``truncated_tokens``: tokens left when every text is cut at the limit.
    - ``total_tokens``: tokens of all documents.

    Suffix sums run in two steps, within blocks of ``BLOCK`` lengths and over the few
    block totals, so no task sees the whole histogram.
    """
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(limit, 0) for limit in limits], "limit long, n_docs long")
    rows = (histogram.select(F.col("length").alias("limit"), "n_docs").unionByName(wanted)
            .groupBy("limit").agg(F.sum("n_docs").alias("n_docs")))
    rows = saved(rows.withColumn("n_tokens", F.col("limit") * F.col("n_docs"))
                 .withColumn("block", F.floor(F.col("limit") / BLOCK)), "token-lengths")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("n_tokens").alias("tokens")).select(
        "block",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(everything).alias("total_docs"),
        F.sum("tokens").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("limit")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(F.broadcast(blocks), "block").select(
        "limit", "n_docs", "n_tokens", "total_docs", "total_tokens",
        (F.col("docs_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_after") + F.coalesce(F.sum("n_tokens").over(longer), F.lit(0))).alias("tokens_longer"))
    within = F.col("total_docs") - F.col("docs_longer")
    return summed.select(
        "limit", "n_docs", "n_tokens", "docs_longer", "tokens_longer", within.alias("docs_within"),
        F.try_divide(within.cast("double"), F.col("total_docs")).alias("quantile"),
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("limit") * F.col("docs_longer")).alias("truncated_tokens"),
        "total_tokens")
