"""Phrase collocations: neighbouring words that occur together more than apart.

Every word of a text starts a *suffix*, cut at the end of its piece or after the
longest phrase. Tasks count equal suffixes of their texts and send each, by its two
leading words, to the task that receives all suffixes with that beginning. There,
pointers to them are sorted word by word with a three-way quicksort. A group of
suffixes that are equal up to some word is an occurrence count; a group with fewer
occurrences than a phrase needs is abandoned, whatever lies deeper in it.

The phrases that remain are few. Spark joins them with the counts of their parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER, mix, require_stable_hash
from tarmac.session import materialize

# Characters that end a piece become a full stop, tabs become spaces.
_PIECES = bytes(ord(".") if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b for b in LOWER)
# The word behind the last one of a piece.
END = 0
# Words that a task gathers before it counts and sends their suffixes.
WORDS_AT_ONCE = 2_000_000
# Bytes of text whose suffixes one task sorts, and groups of leading words that it sorts on average.
SORTED_BYTES, GROUPS = 8 << 20, 4


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text, with a full stop between pieces."""
    return text.translate(_PIECES).replace(b".", b" . ").split() if text else []


def counted_suffixes(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of ``longest`` words (one a column) and how often each occurs.

    ``words`` are numbers, ``END`` between pieces. A suffix of a single word stands
    for all places of that word, so that single words are counted apart from longer
    phrases.
    """
    padded = np.concatenate([words, np.full(longest, END, words.dtype)])
    columns, inside = [], np.ones(len(words), bool)
    for k in range(longest):
        inside = inside & (padded[k:k + len(words)] != END)
        columns.append(np.where(inside, padded[k:k + len(words)], END))
    suffixes = np.array(columns)[:, columns[0] != END]
    longer, single = suffixes[:, suffixes[1] != END], np.zeros_like(suffixes)
    single[0] = suffixes[0]
    every = np.concatenate([longer, single], axis=1)
    size, key, largest = int(words.max(initial=0)) + 1, every[0].astype(np.int64), 1
    for column in every[1:]:
        largest *= size
        if largest * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            largest = len(key)
        key = key * size + column
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return every[:, at], n


def frequent_phrases(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases (one a column, filled up with ``END``) with ``least`` occurrences, and their counts.

    All open groups are split at once. Each has a pivot, the word of its middle
    pointer at the group's depth; the words below, at and above it form three groups.
    """
    pointers, group = np.arange(suffixes.shape[1]), np.zeros(suffixes.shape[1], np.int64)
    depth = np.zeros(1, np.int64)
    while len(pointers):
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        ends = np.append(starts[1:], len(group))
        word = suffixes[depth[group], pointers]
        pivot = word[(starts + ends) // 2]
        side = group * 3 + np.sign(word - pivot[group]) + 1
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        starts = np.flatnonzero(np.diff(side, prepend=-1))
        totals = np.add.reduceat(counts[pointers], starts)
        sizes = np.diff(np.append(starts, len(side)))
        of, equal = side[starts] // 3, side[starts] % 3 == 1
        depth, ended = depth[of], pivot[of] == END
        stays = totals >= least
        # Groups of one leading word hold only part of its places; those that end there hold all.
        phrase = stays & equal & (depth > 0) & (~ended | (depth == 1))
        if phrase.any():
            found = suffixes[:, pointers[starts[phrase]]].copy()
            found[np.arange(len(found))[:, None] > depth[phrase]] = END
            yield found, totals[phrase]
        depth = depth + equal
        stays &= ~(equal & (ended | (depth == len(suffixes))))
        pointers, depth = pointers[np.repeat(stays, sizes)], depth[stays]
        group = np.repeat(np.arange(len(depth)), sizes[stays])


def _packed(vocabulary: list[bytes], words: np.ndarray, longest: int, parts: int) -> Iterator[tuple]:
    """For each part by leading words: its number, its words, and its suffixes as places in these.

    The last row of the packed numbers holds the counts.
    """
    suffixes, n = counted_suffixes(words, longest)
    hashes = np.fromiter(map(hash, vocabulary), np.int64, len(vocabulary)).view(np.uint64)
    hashes[END] = 0
    to = (mix(hashes[suffixes[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[suffixes[1]]) % np.uint64(parts)).astype(int)
    order = np.argsort(to, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
        if len(at):
            used, places = np.unique(suffixes[:, at], return_inverse=True)
            rows = np.vstack([places.reshape(longest, -1), n[at]]).astype(np.uint32)
            # No word holds a full stop, so it can separate them; the first is END.
            yield (int(to[at[0]]), b".".join(vocabulary[k] if k != END else b"" for k in used), rows.nbytes,
                   pa.compress(rows.tobytes(), codec="zstd", asbytes=True))


def _sent_suffixes(docs: DataFrame, longest: int, parts: int) -> DataFrame:
    def rows(batches):
        require_stable_hash()
        held, numbers = defaultdict(list), {b".": END}

        def sent():
            vocabulary = list(numbers)
            for lang, found in held.items():
                packed = list(zip(*_packed(vocabulary, np.concatenate(found), longest, parts)))
                if packed:
                    kinds = pa.int32(), pa.binary(), pa.int64(), pa.binary()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(packed[0])), *map(pa.array, packed, kinds)],
                        ["lang", "part", "words", "size", "suffixes"])
            held.clear()
            numbers.clear()
            numbers[b"."] = END

        n = 0
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                found = [numbers.setdefault(w, len(numbers)) for w in tokens(text.as_py())]
                held[lang].append(np.array([*found, END], np.int64))
                n += len(found)
                if n >= WORDS_AT_ONCE:
                    yield from sent()
                    n = 0
        if held:
            yield from sent()
    return docs.mapInArrow(rows, "lang string, part int, words binary, size long, suffixes binary")


def _phrases(lang: str, phrases: list[str], lengths: list[int], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(lengths, pa.int32()),
         pa.array(counts, pa.int64())], ["lang", "phrase", "length", "n"])


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces), ``length``, ``n`` of frequent phrases.

    Phrases have up to ``longest`` words (two at least) and occur ``least`` times or
    more. Each language also has rows with an empty phrase; their ``n`` add up to all
    of its words.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, size // SORTED_BYTES)

    def rows(batches):
        numbers, held = defaultdict(lambda: {b"": END}), defaultdict(list)
        for batch in batches:
            for lang, words, size, packed in zip(*(batch.column(c).to_pylist() for c in
                                                   ("lang", "words", "size", "suffixes"))):
                known = numbers[lang]
                places = np.array([known.setdefault(w, len(known)) for w in words.split(b".")], np.int32)
                found = np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.uint32)
                found = found.reshape(longest + 1, -1)
                held[lang].append((places[found[:-1]], found[-1].astype(np.int64)))
        for lang, found in held.items():
            words = np.array([w.decode() for w in numbers[lang]], object)
            suffixes, counts = (np.concatenate(part, axis=-1) for part in zip(*found))
            yield _phrases(lang, [""], [0], [counts[suffixes[1] == END].sum()])
            for phrases, n in frequent_phrases(suffixes, counts, least):
                yield _phrases(lang, [" ".join(words[p[p != END]]) for p in phrases.T], (phrases != END).sum(axis=0), n)

    return (_sent_suffixes(texts, longest, GROUPS * tasks).repartition(tasks, "part")
            .mapInArrow(rows, "lang string, phrase string, length int, n long"))


def phrase_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50,
                        top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``).

    A phrase of ``a`` occurrences is cut in two where its parts, with ``l`` and ``r``
    occurrences, explain it best; its ``score`` is floor(1,000,000 * a * a / (l * r)).
    Phrases that lie within a longer one in ``covered_percent`` of their occurrences
    are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.

    Pieces end at punctuation and line ends; only A-Z are lower-cased. A null text has
    no words, and null languages count as ``und``. Rows that repeat count each time.
    Other columns are ignored; an empty table gives an empty result.
    """
    counts = materialize(phrase_counts(docs, longest, least))
    phrases = counts.where("length > 0")
    totals = counts.where("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    candidates = phrases.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    cuts = (candidates.withColumn("w", F.split("phrase", " "))
            .select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.expr("slice(w, k + 1, size(w))"), " ").alias("rest")))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    # Decimals hold these products of counts exactly.
    score = F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(15,0)) * cast(1000000 as decimal(7,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.expr("flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), "
                   "i -> array_join(slice(w, i, m), ' '))))")
    covered = (candidates.where("length > 2").withColumn("w", F.split("phrase", " "))
               .select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
