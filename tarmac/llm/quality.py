"""Quality rules with cutoffs that provably keep good documents.

A few fixed limits reject texts that are too short or that repeat themselves. For
the rest, a text's *severity* is its worst measure relative to a reference value.
In each stratum (language) the cutoff on severity is chosen from labelled
documents: for every candidate, the exact binomial tail tests whether the share of
good documents it rejects could be more than ``risk``. The lowest candidate that
passes, after correction for the number of tests, is used. With probability
``1 - error`` no stratum then loses more than ``risk`` of its good documents to it;
a stratum with too few labels has no cutoff and loses none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.mixing import per_source
from tarmac.llm.text_measures import WORD, symbol_count, word_characters
from tarmac.session import materialize

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
RISK = 0.05
ERROR = 0.05
# Candidate cutoffs on severity, from twice the reference values downwards.
CUTOFFS = (2.0, 1.0, 0.7, 0.5)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in 3-word windows that occur twice or more.

    Each window becomes a number with its hash in the high bits and its place in
    the low ones; sorted, equal windows lie side by side and are then compared by
    their whole hashes.
    """
    frame = frame.withColumn("windows", F.expr(
        "case when n_words < 3 then cast(array() as array<bigint>) else "
        "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])) end"))
    frame = frame.withColumn("places", F.expr("shiftleft(1L, cast(ceil(log2(greatest(size(windows), 2))) as int))"))
    frame = frame.withColumn("sorted", F.expr(
        "sort_array(transform(windows, (w, i) -> w - pmod(w, places) + i))"))
    same = ("(x - pmod(x, places) = {0} - pmod({0}, places) and "
            "windows[cast(pmod(x, places) as int)] = windows[cast(pmod({0}, places) as int)])")
    frame = frame.withColumn("starts", F.expr(
        "sort_array(transform(filter(sorted, (x, k) -> (k > 0 and " + same.format("sorted[k - 1]")
        + ") or (k < size(sorted) - 1 and " + same.format("sorted[k + 1]")
        + ")), x -> cast(pmod(x, places) as int)))"))
    covered = ("aggregate(starts, named_struct('words', 0L, 'end', 0), (a, s) -> named_struct("
               "'words', a.words + s + 3 - greatest(s, a.end), 'end', s + 3), a -> a.words)")
    return frame.withColumn("n_repeat_words", F.expr(covered))


def measured(docs: DataFrame) -> DataFrame:
    """``doc`` (the row as a struct) and the measures of its ``text``."""
    text = F.col("doc.text")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD))
    frame = (docs.select(F.struct("*").alias("doc"))
             .withColumn("words", F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                                             F.expr("cast(array() as array<string>)")))
             .withColumn("lines", lines)
             .withColumn("n_words", F.size("words").cast("long"))
             .withColumn("word_chars", word_characters(text))
             .withColumn("n_symbols", symbol_count(text))
             .withColumn("n_upper", F.coalesce(F.regexp_count(text, F.lit("[A-Z]")), F.lit(0)))
             .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")))
    # Filters don't pass a column that isn't deterministic. Without one, the optimizer
    # copies the expressions above into each later filter, once for every use.
    return (_repeated_words(frame).select("doc", *MEASURES, "n_upper", F.monotonically_increasing_id().alias("at"))
            .where("at >= 0").drop("at"))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def severity() -> Column:
    """The worst of the measures per word, each relative to what is plainly junk."""
    words = F.greatest("n_words", F.lit(1))
    return F.greatest(F.col("n_symbols") / words / 0.5, F.col("n_upper") / F.greatest("word_chars", F.lit(1)) / 0.4,
                      F.col("n_dup_lines") / words / 0.1, F.col("n_repeat_words") / words / 0.5,
                      F.col("word_chars") / words / 20)


def _log_factorial(n: Column) -> Column:
    """ln(n!) for n >= 0 to double precision, by Stirling's series at n + 9."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (
        1260 * x**5)
    for k in range(1, 9):
        series = series - F.log(n + k)
    return series


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """P(Binomial(n, share) <= k), exactly summed; 1 where k is not below the mean."""
    k, n = k.cast("double"), n.cast("double")
    highest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                    + k * math.log(share) + (n - k) * math.log1p(-share))
    # Terms fall from k downwards; those 12 deviations further down add nothing.
    terms = F.least(k, F.ceil(12 * F.sqrt(n * share) + 50)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(sums: Column, j: Column) -> Column:
        term = sums["term"] * (k - j + 1) * (1 - share) / ((n - k + j) * share)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    total = F.when(terms < 1, 1.0).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(terms, F.lit(1))), start, add, lambda s: s["total"]))
    return F.when(k >= n * share, 1.0).otherwise(highest * total)


def fit_cutoffs(examples: DataFrame, risk: float = RISK, error: float = ERROR,
                cutoffs: tuple[float, ...] = CUTOFFS) -> DataFrame:
    """``of`` (stratum), ``cutoff`` for each stratum that has one.

    ``examples`` has ``stratum`` and ``severity`` of documents labelled good.
    """
    rejected = F.array(*[F.count_if(F.col("severity") > c) for c in cutoffs])
    counts = materialize(examples.groupBy("stratum").agg(F.count("severity").alias("n"), rejected.alias("rejected")))
    tests = max(1, counts.count() * len(cutoffs))
    each = counts.select("stratum", "n", F.posexplode("rejected").alias("at", "k"))
    passed = each.where((F.col("n") > 0) & (binomial_tail(F.col("k"), F.col("n"), risk) <= error / tests))
    cutoff = F.element_at(F.array(*map(F.lit, cutoffs)), F.col("at") + 1)
    return passed.groupBy(F.col("stratum").alias("of")).agg(F.min(cutoff).alias("cutoff"))


def _good(labels: DataFrame) -> DataFrame:
    """Ids of documents whose labels all say good quality."""
    return (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select(F.col("doc_id").alias("good_id")))


def _examples(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured ``rows`` of good documents, each text (``text_hash``) once, since copies prove nothing further."""
    good = _good(labels)
    return (rows.where(~base_failed()).join(good, rows["doc_id"] == good["good_id"], "left_semi")
            .dropDuplicates(["stratum", "text_hash"]))


def _judged(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    kept = ~base_failed() & (F.col("cutoff").isNull() | (F.col("severity") <= F.col("cutoff")))
    return (rows.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", kept))


def quality_verdicts(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``) with its measures and verdict.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Returns ``doc_id``,
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    3-word windows found twice or more), ``base_failed``, ``kept`` and ``severity``.

    A null text has no words and fails. Null languages form a stratum. Rows that
    repeat are judged alike; a document labelled twice is good only if both labels
    say so. Other columns are ignored; without labels only the fixed limits apply.
    """
    rows = materialize(
        measured(docs.select("doc_id", "text", "lang"))
        .select("doc.doc_id", F.col("doc.lang").alias("stratum"), *MEASURES, severity().alias("severity"),
                F.xxhash64("doc.text").alias("text_hash")))
    return _judged(rows, fit_cutoffs(_examples(rows, labels), risk, error)).select(
        "doc_id", *MEASURES, "base_failed", "kept", "severity")


def keep_good_documents(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The rows of ``docs`` that pass, columns unchanged.

    All documents are measured, those with good labels give the cutoffs, and these are
    sent to where the documents are: no text is shuffled. Null, repeated and unlabelled
    rows are judged as by ``quality_verdicts``; an empty table stays empty.
    """
    stratum = F.col("doc.lang").alias("stratum")
    rows = measured(docs.select("doc_id", "text", "lang")).select(
        "doc.doc_id", stratum, *MEASURES, severity().alias("severity"), F.xxhash64("doc.text").alias("text_hash"))
    cutoffs = per_source(fit_cutoffs(_examples(rows, labels), risk, error))
    rows = measured(docs).select("doc", stratum, *MEASURES, severity().alias("severity"))
    return _judged(rows, cutoffs).where("kept").select("doc.*")
