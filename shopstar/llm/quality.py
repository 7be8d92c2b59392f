"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from shopstar.llm.common import documents
from shopstar.session import stored

SYMBOLS = "#*$%&|<>"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature's expression and the least spread its quartiles are given, so
# that a source of uniform documents does not reject ordinary variation.
FEATURES = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.01),
    "word_length": ("word_chars / n_words", 0.5),
}
# Distance from the quartiles, in spreads, beyond which a document is an outlier.
FENCE = 3.0
SKETCH_K = 800
PRIOR_ROWS = 200


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in some three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACE_CHARACTERS)]
    return (len(words), len(text) - sum(map(text.count, SPACE_CHARACTERS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_measures(t) for t in texts], columns=MEASURES)


def thresholds(measured: DataFrame) -> DataFrame:
    """The accepted range of each feature per language and source.

    One quantile sketch per feature summarises the documents of a language and
    source; merged, the sketches describe the language and the whole corpus. A
    group's quartiles count by its documents against ``PRIOR_ROWS`` documents
    like its language's, and those of a language likewise against the whole, so
    ranges move little by little as a source grows. Returns ``lang, source``
    and ``<feature>_low, _high``.
    """
    named = {name: F.expr(rule).alias(name) for name, (rule, _) in FEATURES.items()}
    own = stored(measured.where("n_words > 0").select("lang", "source", *named.values()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name, SKETCH_K).alias(name) for name in FEATURES]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name, SKETCH_K).alias(name) for name in FEATURES]]
    language = own.groupBy("lang").agg(*merged)
    everything = own.agg(*merged)
    levels = own.alias("own").join(language.alias("language"), F.col("own.lang").eqNullSafe(F.col("language.lang"))) \
        .join(F.broadcast(everything.alias("everything")))

    def quantile(name: str, q: float) -> Column:
        value = F.kll_sketch_get_quantile_double(F.col(f"everything.{name}"), F.lit(q))
        for level in ("language", "own"):
            n = F.col(f"{level}.n")
            value = (n * F.kll_sketch_get_quantile_double(F.col(f"{level}.{name}"), F.lit(q)) + PRIOR_ROWS * value) / (n + PRIOR_ROWS)
        return value

    bounds = []
    for name, (_, least) in FEATURES.items():
        low, high = quantile(name, 0.25), quantile(name, 0.75)
        reach = FENCE * F.greatest(high - low, F.lit(least))
        bounds += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return stored(levels.select("own.lang", "own.source", *bounds), "thresholds")


def judge(docs: DataFrame, carried: Sequence[str] | None = None) -> DataFrame:
    """Each document's measures, ``base_failed`` and ``kept``, with its ``carried`` columns, by default all.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows. The others are kept if every feature
    lies within the range of their language and source. Null texts have no
    words and fail; null languages and sources are groups of their own.
    Repeated rows count and are judged each, and an empty table gives no rows.
    The added columns replace columns of the same names.
    """
    added = [*MEASURES, "base_failed", "kept"]
    own = [c for c in carried or docs.columns if c not in added]
    groups = [F.col("lang").alias("_lang_of"), F.col("source").alias("_source_of")]
    measured = docs.select(*own, *groups, measures("text").alias("_m")).select(*own, "_lang_of", "_source_of", "_m.*")
    if "text" not in own:
        # Measures alone are small enough to keep; whole texts are rather measured again than stored again.
        measured = stored(measured, "measures")
    limits = thresholds(measured.select(F.col("_lang_of").alias("lang"), F.col("_source_of").alias("source"), *MEASURES))
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for name, (rule, _) in FEATURES.items():
        usual &= F.expr(rule.replace(" / ", " / nullif(") + ", 0)").between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return measured.join(limits, F.col("_lang_of").eqNullSafe(F.col("_lang")) & F.col("_source_of").eqNullSafe(F.col("_source")), "left") \
        .select(*own, *MEASURES, failed.alias("base_failed"), F.coalesce(~failed & usual, F.lit(False)).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, columns unchanged."""
    return judge(docs).where("kept").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, data_dir), ["doc_id"])
