"""Find credentials in texts by known patterns and by how random a string looks.

Known patterns catch assignments to names such as ``password``, access keys and long
hexadecimal strings. Other long strings are judged by two Markov models of neighbouring
characters, one of secrets and one of ordinary words and identifiers: a string that the
first explains much better is reported too. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

from orderlens.llm.common import WORD, id_and_text, sampled_texts

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
STATES = len(ALPHABET) + 1
SAMPLE_DOCUMENTS = 2000
PRIOR = 5.0  # weight of a character's own share against the pairs seen
MIN_LOG_RATIO = 8.0
MIN_PER_CHARACTER = 0.4

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = ("random", r"[A-Za-z0-9+/_=-]{16,}", 0, 16)
REPLACEMENT = "[secret]"


def _spans(order: int, kind: str, pattern: str, group: int, least: int, accept=None) -> Column:
    """Matches of a pattern as an array of ``start``, ``order``, ``end``, ``kind``, in code points.

    The pieces between the matches give the positions.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.split("text", pattern, -1)
    none = "cast(array() as array<struct<start:int,`order`:int,`end`:int,kind:string>>)"

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.match)
        value = F.regexp_extract(pair.match, pattern, group) if group else pair.match
        good = F.length(value) >= least
        if accept:
            good = good & accept(value)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(good, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda pair: pair.match.isNotNull())
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.expr(none).alias("spans")), add, lambda state: state.spans)
    return F.when(F.col("text").rlike(pattern), walked).otherwise(F.expr(none))


def _states(value: Column) -> Column:
    """Characters as numbers: letters without case, digits, and 0 for all others."""
    return F.transform(F.split(F.lower(value), ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from ``value`` and ``is_secret``.

    Pairs are smoothed with the share of their second character, and that by adding one, so
    pairs that were never seen, and an empty sample, have defined values. The result has ``STATES`` squared entries.
    """
    pairs = samples.select("is_secret", _states(F.col("value")).alias("s")).select(
        "is_secret", F.explode(F.zip_with(F.slice("s", 1, F.greatest(F.size("s") - 1, F.lit(0))),
                                          F.slice("s", 2, F.greatest(F.size("s") - 1, F.lit(0))),
                                          lambda a, b: a * STATES + b)).alias("pair"))
    counts = {False: [0.0] * STATES ** 2, True: [0.0] * STATES ** 2}
    for row in pairs.groupBy("is_secret", "pair").count().collect():  # at most two rows per character pair
        counts[row.is_secret][row.pair] += row["count"]

    def chain(pair: list[float]) -> list[float]:
        single = [(sum(pair[second::STATES]) + 1) / (sum(pair) + STATES) for second in range(STATES)]
        return [log((pair[first * STATES + second] + PRIOR * single[second]) / (sum(pair[first * STATES:][:STATES]) + PRIOR))
                for first in range(STATES) for second in range(STATES)]

    return [round(secret - plain, 4) for secret, plain in zip(chain(counts[True]), chain(counts[False]))]


def log_ratio(value: Column, model: list[float]) -> Column:
    """How much better the model of secrets explains a string than that of ordinary words."""
    table = F.array(*map(F.lit, model))
    return F.aggregate(_states(value), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), lambda state, s: F.struct(
        s.alias("last"), (state["sum"] + F.when(state["last"] < 0, 0.0).otherwise(
            F.get(table, state["last"] * STATES + s))).alias("sum")), lambda state: state["sum"])


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Secrets that known patterns find, and ordinary words of eight characters or more.

    Hexadecimal secrets are left out: a pattern finds them all, and with their many digits the
    model would take a secret of letters for a word. Words come from the ``documents`` rows that sort first by the hash of their id, secrets
    from as many rows in which a pattern matches.
    """
    known = F.concat(*[F.transform(F.regexp_extract_all("text", F.lit(p), F.lit(g)), lambda v, n=n: F.when(F.length(v) >= n, v))
                       for _, p, g, n in PATTERNS])
    any_known = F.lit(False)
    for _, pattern, _, _ in PATTERNS:
        any_known = any_known | F.col("text").rlike(pattern)
    secrets = sampled_texts(docs, any_known, documents).select(F.explode(known).alias("value"), F.lit(True).alias("is_secret"))
    rest = F.col("text")
    for _, pattern, _, _ in PATTERNS:
        rest = F.regexp_replace(rest, F.lit(pattern), F.lit(" "))
    words = sampled_texts(docs, F.lit(True), documents).select(F.explode(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0))).alias("value"),
                               F.lit(False).alias("is_secret")).where(
        (F.length("value") >= 8) & ~F.col("value").rlike(r"[0-9]{2}"))
    return secrets.where("value is not null and not value rlike '^[0-9a-f]+$'").unionByName(words)


def find_secrets(docs: DataFrame, model: list[float], *more: str) -> DataFrame:
    """``doc_id``, ``text``, ``known`` and ``found`` (spans) of every whole text, and the columns ``more``.

    ``known`` has the spans of the patterns, ``found`` those and the random-looking strings
    that touch none of them. Spans are sorted by start, then in the order of the patterns.
    Null counts as empty, repeated rows are each returned, and an empty table gives an empty result. An unclear string is reported when its log-likelihood ratio is at
    least ``MIN_LOG_RATIO``, and ``MIN_PER_CHARACTER`` for each of its characters.
    """
    def random(value: Column) -> Column:
        ratio = log_ratio(value, model)
        return ratio >= F.greatest(F.lit(MIN_LOG_RATIO), MIN_PER_CHARACTER * F.length(value))

    known = F.array_sort(F.concat(*[_spans(i, *pattern) for i, pattern in enumerate(PATTERNS)]))
    scanned = id_and_text(docs, *more).withColumn("known", known).withColumn(
        "unclear", _spans(len(PATTERNS), *RANDOM, accept=random))
    apart = F.filter("unclear", lambda u: ~F.exists("known", lambda k: (k.start < u.end) & (u.start < k.end)))
    return scanned.withColumn("found", F.array_sort(F.concat("known", apart))).drop("unclear")


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; a column ``n_chars`` follows the new text.

    Overlapping spans are replaced once. Null texts stay null, and repeated rows stay repeated.
    """
    found = find_secrets(docs.select("doc_id", "text", F.struct("*").alias("_row")), model, "_row")

    def cut(state: Column, span: Column) -> Column:
        before = F.substring("text", state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.concat(
            state.text, before, F.when(span.start >= state.at, REPLACEMENT).otherwise("")).alias("text"))

    clean = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda state: F.concat(state.text, F.substring("text", state.at + 1, F.length("text"))))
    clean = found.select("_row", F.when(F.size("found") > 0, clean).alias("_clean"))
    changed = {"text": F.col("_clean"), "n_chars": F.length("_clean")}
    return clean.select(*[
        F.coalesce(changed[c].cast(docs.schema[c].dataType), F.col("_row")[c]).alias(c) if c in changed else F.col("_row")[c].alias(c)
        for c in docs.columns])
