"""Phrase collocation mining: phrases of two to four words that occur together more often than apart.

Counting follows the stripes pattern: each prefix keys an associative counter of the words
that come next, and stripes of one prefix are merged element by element.

1. Words are counted. Only a word that is frequent can be part of a frequent phrase.
2. Stripes behind single frequent words count the pairs.
3. Stripes behind pairs and triples count the longer phrases, wherever all pairs in them are frequent.
4. The merged counters hold all that the scores need: extensions, totals of the prefixes,
   and the most frequent extension of each phrase, which tells whether a longer phrase stands for it.

Tasks learn what is frequent from a bitmap of hashes. Its size follows the number of frequent
phrases up to a fixed limit. It only saves work: a chance hit is counted like any other phrase and
falls out by its count, so results are exact at any size.

Words are maximal runs without blanks and `.,;:!?`; A-Z count as a-z. Phrases don't reach over
punctuation or line breaks. All counts are kept for each language.

Defined results: a null or empty text has no words. A null language counts as `und`. Repeated rows all count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import staging, words

U = np.uint64
LONGEST = 4
LEAST_COUNT = 30
#: A phrase gives way to a longer one that holds it with this share of its count, in percent.
SUBSUMED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
#: Bits in the bitmap for each frequent phrase, and bits that it has at most.
BITS_EACH, MOST_BITS = 16, 30
#: Words of text for each part that stripes are merged in.
PART_WORDS = 1_000_000
#: Shares that the phrases of a language are ranked in before they are ranked together.
SHARES = 64
#: Bytes of text that a task counts at once.
SLICE = 12 << 20

BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAP = BREAK.copy()
GAP[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def seeds(langs: pa.Array) -> np.ndarray:
    """A hash of each language, which the hashes of its phrases start from."""
    data, at = words.text_bytes(langs)
    filled = np.diff(at) > 0
    own = np.zeros(len(langs), dtype=U)
    own[filled] = words.span_hashes(data, at[:-1][filled], at[1:][filled], words.EXACT)
    return words.mix(own + U(1))


class Words:
    """The words of some texts: hashes, spans, the number of each word's language, and whether it continues a piece."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.data, bounds = words.text_bytes(texts)
        self.starts, self.ends = words.word_spans(self.data, bounds, GAP)
        self.hashes = words.span_hashes(self.data, self.starts, self.ends)
        owner = np.searchsorted(bounds, self.starts, side="right") - 1
        coded = langs.fill_null("und").dictionary_encode()
        self.langs, self.lang = coded.dictionary, coded.indices.to_numpy()[owner]
        self.seed = seeds(self.langs)[self.lang]
        breaks = np.cumsum(BREAK[self.data], dtype=np.int64)[self.starts]
        self.continues = np.zeros(len(self.starts), dtype=bool)
        self.continues[1:] = (np.diff(breaks) == 0) & (np.diff(owner) == 0)

    def phrases(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of `size` words that begin at the given words."""
        key = self.seed[at]
        for k in range(size):
            key = words.chain(key, self.hashes[at + k])
        return key

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The given words in lower case."""
        sizes = self.ends[at] - self.starts[at]
        places = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        data = LOWER[self.data[words.ranges(self.starts[at], sizes)]]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(places), pa.py_buffer(data))


def _each(docs: DataFrame, schema: str, found) -> DataFrame:
    """What `found` yields for the words of every slice of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.slices(batch, "text", SLICE):
                own = Words(piece.column(0), piece.column(1))
                if len(own.hashes):
                    yield from found(own)

    return docs.mapInArrow(run, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, w (hash), word, f."""

    def found(own: Words) -> Iterator[pa.RecordBatch]:
        _, at, count = np.unique(own.phrases(np.arange(len(own.hashes)), 1), return_index=True, return_counts=True)
        columns = [own.langs.take(pa.array(own.lang[at])), pa.array(own.hashes[at].view(np.int64)), own.spelled(at), pa.array(count)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "w", "word", "f"])

    counted = _each(docs, "lang string, w long, word string, f long", found)
    return counted.groupBy("lang", "w", "word").agg(F.sum("f").alias("f"))


def phrase_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """Hashes of a batch of equally long phrases (lang, words), as `Words.phrases` gives them."""
    key = seeds(batch.column(0))
    for column in batch.column(1).flatten().to_numpy().view(U).reshape(batch.num_rows, -1).T:
        key = words.chain(key, column)
    return key


def _hashed(phrases: DataFrame) -> DataFrame:
    """The hash of each phrase, and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(phrase_hashes(batch).view(np.int64)), batch.column(2)], names=["key", "f"])

    return phrases.select("lang", "words", "f").mapInArrow(run, "key long, f long")


class Known:
    """What tasks have to know of the phrases counted before: which are frequent, and which have long stripes.

    A stripe is merged in one part for each PART_WORDS occurrences of its prefix, so there are never
    more long stripes than parts.
    """

    def __init__(self, phrases: DataFrame):
        self.bits = min(max((phrases.count() * BITS_EACH).bit_length(), 20), MOST_BITS)
        hashed = _hashed(phrases)
        # 4096 bits of the map are put together in one row.
        place = F.shiftrightunsigned("key", 64 - self.bits)
        rows = hashed.groupBy(F.shiftright(place, 12).alias("block")).agg(F.bitmap_construct_agg(place.bitwiseAND(4095)).alias("bits"))
        self.map = np.zeros(1 << (self.bits - 3), dtype=np.uint8)
        for block, held in rows.toLocalIterator():
            self.map[block << 9 : (block + 1) << 9] = np.frombuffer(held, np.uint8)[:512]
        long = sorted((k % (1 << 64), 1 + f // PART_WORDS) for k, f in hashed.where(F.col("f") >= PART_WORDS).toLocalIterator())
        self.long, self.shares = np.array([k for k, _ in long], dtype=U), np.array([n for _, n in long], dtype=U)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> U(64 - self.bits)
        return (self.map[(place >> U(3)).astype(np.int64)] >> (place & U(7)).astype(np.uint8)) & 1 == 1

    def parts(self, keys: np.ndarray) -> np.ndarray:
        """How many parts the stripes behind these phrases are merged in."""
        out = np.ones(len(keys), dtype=U)
        if len(self.long):
            at = np.minimum(np.searchsorted(self.long, keys), len(self.long) - 1)
            found = self.long[at] == keys
            out[found] = self.shares[at[found]]
        return out


def stripes(own: Words, at: np.ndarray, size: int, known: Known, parts: int) -> Iterator[pa.RecordBatch]:
    """Counters of next words behind the prefixes of `size` words that begin at the given words.

    Stripes are packed by language and part.
    """
    _, first, count = np.unique(own.phrases(at, size + 1), return_index=True, return_counts=True)
    at = at[first]
    prefix, after = own.phrases(at, size), own.hashes[at + size]
    shares = known.parts(own.phrases(at, min(size, 2)))
    part = (words.mix(prefix + after % shares) % U(parts)).astype(np.int64)
    order = np.lexsort((prefix, part, own.lang[at]))
    at, prefix, part, after, count = at[order], prefix[order], part[order], after[order], count[order]
    lang = own.lang[at]
    new_row = np.concatenate(([True], (np.diff(part) != 0) | (np.diff(lang) != 0)))
    head = np.flatnonzero(new_row | np.concatenate(([True], prefix[1:] != prefix[:-1])))
    held = own.hashes[at[head][:, None] + np.arange(size)]
    sizes = np.diff(np.append(head, len(at))).astype(np.uint32)
    count = count.astype(np.uint32)
    cuts = np.append(np.flatnonzero(new_row), len(at))
    heads = np.searchsorted(head, cuts)
    spans, head_spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist())), list(zip(heads[:-1].tolist(), heads[1:].tolist()))
    yield pa.RecordBatch.from_pydict({
        "lang": own.langs.take(pa.array(lang[cuts[:-1]])), "size": pa.array([size] * len(spans), pa.int32()), "part": part[cuts[:-1]],
        "prefixes": [held[a:b].tobytes() for a, b in head_spans], "sizes": [sizes[a:b].tobytes() for a, b in head_spans],
        "after": [after[a:b].tobytes() for a, b in spans], "counts": [count[a:b].tobytes() for a, b in spans],
    })


def merged(packed: DataFrame, least: int) -> DataFrame:
    """Stripes merged element by element; each next word that comes `least` times or more as a row (lang, words, f)."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        size = key[1].as_py()

        def joined(name: str, kind) -> np.ndarray:
            return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table[name]])

        sizes = joined("sizes", np.uint32)
        prefixes = joined("prefixes", U).reshape(-1, size)
        head, after, counts = np.zeros(len(prefixes), dtype=U), joined("after", U), joined("counts", np.uint32)
        for column in prefixes.T:
            head = words.chain(head, column)
        stripe = np.repeat(np.arange(len(sizes)), sizes)
        _, first, which = np.unique(words.chain(head[stripe], after), return_index=True, return_inverse=True)
        total = np.bincount(which, weights=counts).astype(np.int64)
        often = total >= least
        rows = np.column_stack((prefixes[stripe[first[often]]], after[first[often]])).view(np.int64)
        cuts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (size + 1))
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(rows), pa.string()),
            "words": pa.ListArray.from_arrays(cuts, pa.array(rows.ravel())), "f": pa.array(total[often]),
        })

    return packed.groupBy("lang", "size", "part").applyInArrow(run, "lang string, words array<long>, f long")


def frequent_phrases(docs: DataFrame, counted: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """All phrases of one to LONGEST words that occur `least` times or more: lang, words (hashes), f."""
    share = docs.sparkSession.sparkContext.broadcast
    parts = 1 + (counted.agg(F.sum("f")).first()[0] or 0) // PART_WORDS
    single = counted.where(F.col("f") >= least).select("lang", F.array("w").alias("words"), "f")
    schema = "lang string, size int, part long, prefixes binary, sizes binary, after binary, counts binary"
    of_words = share(Known(single))

    def pairs(own: Words) -> Iterator[pa.RecordBatch]:
        often = of_words.value.frequent(own.phrases(np.arange(len(own.hashes)), 1))
        at = np.flatnonzero(own.continues[1:] & often[1:] & often[:-1])
        if len(at):
            yield from stripes(own, at, 1, of_words.value, parts)

    double = staging.written(merged(_each(docs, schema, pairs), least), "pairs")
    of_pairs = share(Known(double))

    def longer(own: Words) -> Iterator[pa.RecordBatch]:
        pair = own.continues[1:].copy()
        at = np.flatnonzero(pair)
        pair[at] = of_pairs.value.frequent(own.phrases(at, 2))
        # Every two neighbours in a longer phrase have to be a frequent pair.
        begins = pair
        for size in range(2, LONGEST):
            begins = begins[:-1] & pair[size - 1 :]
            at = np.flatnonzero(begins)
            if len(at):
                yield from stripes(own, at, size, of_pairs.value, parts)

    more = staging.written(merged(_each(docs, schema, longer), least), "longer-phrases")
    return single.unionByName(double).unionByName(more)


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that no longer one stands for: lang, words, a, l, r, score."""
    whole = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")
    length = F.size("words")
    cuts = whole.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, length)})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(part), F.col("f").alias(name)), ["lang", part])
    # As decimals, since the product can pass 64 bits.
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div cast(l + r as decimal(20, 0))")
    lowest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase inside one longer by two words is also inside one longer by one, which is at least as frequent.
    inner = F.array(F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1))
    longer = whole.where(length > 2).select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("most"))
    kept = lowest.join(longer, ["lang", "words"], "left")
    kept = kept.where(F.col("most").isNull() | (100 * F.col("most") < SUBSUMED_PERCENT * F.col("a")))
    return kept.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, top: int = TOP
) -> DataFrame:
    """The best phrases of each language by score, count and spelling: lang, rank, phrase, a, l, r, n, score."""
    source = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    counted = staging.written(word_counts(source), "word-counts")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = scored(frequent_phrases(source, counted, least))
    # Ranked in shares first, so that few phrases of a large language meet in one task.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(SHARES))).orderBy(F.desc("score"), F.desc("a"))
    for ranked in (share, best):
        found = found.withColumn("rank", F.rank().over(ranked)).where(F.col("rank") <= top)
    spelled = (
        found.select("*", F.posexplode("words").alias("at", "w"))
        .join(counted.select("lang", "w", "word"), ["lang", "w"])
        .groupBy("lang", "words", "a", "l", "r", "score")
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word"))).getField("word"), " ").alias("phrase"))
    )
    place = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    return (
        spelled.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return top_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
