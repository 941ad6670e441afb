"""Phrases whose words stand together more often than chance, per language.

Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at
spaces and tabs, with A-Z in lower case.  A phrase is a run of words inside a piece.

1. Each task cuts its texts into shards and stores an FM-index of every shard
   (:mod:`shelfspark.llm.word_index`).  Words of different languages have different ids, so one
   index serves them all.
2. Counts of words are summed over all shards, and every shard is told which of its own words
   are frequent.  It answers with the counts of its two-word phrases of frequent words, is told in
   turn which of those are frequent, and so on up to five words.  What a shard is told is never more
   than it holds.
3. Every frequent phrase is written out by one shard, with its total.  Rare phrases, by far the most,
   are never shuffled as text.
4. The phrases that are frequent are scored: cut in two at its weakest place, a phrase scores
   ``1000 * f(phrase) * n / (f(first part) * f(rest))``, rounded down, ``n`` being all words of the
   language.  A phrase that occurs only inside one longer phrase is left out.

Phrases are counted by 64-bit hashes.
Null texts count as empty, null languages as ``und``, repeated rows count each, and other columns,
doc_id included, are ignored.  A text of any length is handled whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.packed import groups, pack, unpack
from shelfspark.llm.staging import staged
from shelfspark.llm.text_arrays import Chunk, chunks, mix, words
from shelfspark.llm.word_index import DEPTH, Phrases, WordIndex, keep, transform

FEWEST = 100
LISTED = 2000
#: Words in one shard; a longer text is a shard of its own.
SHARD_WORDS = 1 << 19
#: Keys that are counted together in one group, on average.
BUCKET_KEYS = 1 << 20

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[_BREAKS] = 10

#: What shards are told the frequent ones of, by length.
TOLD = ("words", "pairs", "triples", "fours", "fives")

_INDEX = ("before binary, word_keys binary, word_langs binary, word_texts binary, word_ends binary,"
          " langs array<string>, lang_words array<long>")


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEALT = "bucket long, shard long, before long, steps binary, counts binary"


class _Shard:
    """Words gathered until there are enough for an index."""

    def __init__(self):
        self.keys: list[np.ndarray] = []
        self.opens: list[np.ndarray] = []
        self.text: dict[int, bytes] = {}
        self.lang_of: dict[int, int] = {}
        self.langs: dict[str, int] = {}
        self.lang_words: list[int] = []
        self.n = 0

    def add(self, chunk: Chunk, langs: list[str]) -> None:
        data = _READ[chunk.data]
        found = words(Chunk(chunk.first, data, chunk.offsets))
        if not len(found.hash):
            return
        numbers = np.array([self.langs.setdefault(lang, len(self.langs)) for lang in langs])
        self.lang_words += [0] * (len(self.langs) - len(self.lang_words))
        for number, n in zip(numbers.tolist(), np.diff(found.first).tolist()):
            self.lang_words[number] += n
        seeds = np.array([_lang_seed(lang) for lang in langs], np.uint64)
        row = found.row()
        keys = mix(found.hash + seeds[row])
        breaks = np.cumsum(data == 10)[found.start]
        opens = np.ones(len(keys), bool)
        opens[1:] = (breaks[1:] != breaks[:-1]) | (row[1:] != row[:-1])
        distinct, first = np.unique(keys, return_index=True)
        raw = data.tobytes()
        for key, a, b, lang in zip(distinct.tolist(), found.start[first].tolist(), found.end[first].tolist(),
                                   numbers[row[first]].tolist()):
            if key not in self.text:
                self.text[key], self.lang_of[key] = raw[a:b], lang
        self.keys.append(keys)
        self.opens.append(opens)
        self.n += len(keys)

    def index(self) -> pa.RecordBatch:
        keys, opens = np.concatenate(self.keys), np.concatenate(self.opens)
        self.keys, self.opens = [], []
        distinct, ids = np.unique(keys, return_inverse=True)
        sequence = np.zeros(len(ids) + int(opens.sum()), np.int32)
        sequence[np.arange(len(ids)) + np.cumsum(opens)] = ids + 1
        del keys, opens, ids
        texts = [self.text[k] for k in distinct.tolist()]
        langs = np.array([self.lang_of[k] for k in distinct.tolist()], np.int32)
        cells = [squeezed(transform(sequence)), distinct.tobytes(), pack(langs), b"".join(texts),
                 pack(np.cumsum([len(t) for t in texts]))]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([c], pa.binary()) for c in cells), pa.array([list(self.langs)], pa.list_(pa.string())),
             pa.array([self.lang_words], pa.list_(pa.int64()))], names=[c.split()[0] for c in _INDEX.split(",")])


def squeezed(values: np.ndarray) -> bytes:
    """``values`` packed and compressed, with their packed length in front."""
    raw = pack(values)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def restored(cell: bytes, dtype) -> np.ndarray:
    return unpack(pa.decompress(memoryview(cell)[8:], int.from_bytes(cell[:8], "little"), "zstd"), dtype)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows that hold a whole shard reach the Python workers a few at a time."""
    before = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES) if before is None else spark.conf.set(_BATCH_BYTES, before)


def _lang_seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for chunk in chunks(batch.column("text")):
            shard.add(chunk, langs[chunk.first:chunk.first + len(chunk.offsets) - 1])
            if shard.n >= SHARD_WORDS:
                yield shard.index()
                shard = _Shard()
    if shard.n:
        yield shard.index()


def _dealt(shard: int, keys: np.ndarray, count: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Keys and their counts, one row per bucket that has any; keys as steps from the one before."""
    order = np.argsort(keys)
    bucket = (keys[order] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
    by_bucket = np.argsort(bucket, kind="stable")
    bucket, order = bucket[by_bucket].astype(np.int64), order[by_bucket]
    keys = np.append(np.uint64(0), keys[order])
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    cells = [[pack(part) for part in np.split(values, first[1:])] if len(first) else []
             for values in (np.diff(keys), count[order].astype(np.uint32))]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first]), pa.array(np.full(len(first), shard, np.int64)), pa.array(keys[first].view(np.int64)),
         *(pa.array(c, pa.binary()) for c in cells)], names=[c.split()[0] for c in _DEALT.split(", ")])


def _frequent(fewest: int):
    """Keys of one bucket that occur at least ``fewest`` times in all shards, for each shard that has them.

    One of those shards is to ``name`` the key, and gets its total for that.
    """
    def settle(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(steps.as_py(), np.uint64), dtype=np.uint64) + before
                for steps, before in zip(rows.column("steps"), rows.column("before").to_numpy().view(np.uint64))]
        count = np.concatenate([unpack(cell.as_py(), np.uint32) for cell in rows.column("counts")])
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order, first, size = groups(keys)
        wanted = np.empty(len(keys), bool)
        total = np.add.reduceat(count[order], first, dtype=np.int64)
        wanted[order] = np.repeat(total >= fewest, size)
        totals = np.zeros(len(keys), np.int64)  # 0 where another shard names the key
        totals[order[first]] = np.where(total >= fewest, total, 0)
        told, named, n = ([values[of].tobytes() for values, of in zip(np.split(column, ends[:-1]), np.split(mask, ends[:-1]))]
                          for column, mask in ((keys, wanted), (keys, totals > 0), (totals, totals > 0)))
        return pa.table({"shard": rows.column("shard"), **{c: pa.array(v, pa.binary()) for c, v in zip(("told", "named", "n"), (told, named, n))}})
    return settle


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _keys(phrases: Phrases, word_keys: np.ndarray) -> np.ndarray:
    keys = word_keys[phrases.words[0] - 1]
    for word in phrases.words[1:]:
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + word_keys[word - 1])
    return keys


def _phrases(row: dict, longest: int) -> Iterator[tuple[Phrases, np.ndarray]]:
    """The shard's phrases of one to ``longest`` words and their keys, longer ones only where their parts are wanted.

    Wanted are the phrases that the shard was told for their length, and all of a length it was told nothing about.
    """
    word_keys = np.frombuffer(row["word_keys"], np.uint64)
    index = WordIndex(restored(row["before"], np.int32))
    interval = None
    for length in range(1, longest + 1):
        if interval is None:
            found, interval = index.single(np.append(False, np.ones(len(word_keys), bool)))
        else:
            found, interval = index.longer(interval, length)
        keys = _keys(found, word_keys)
        if length <= len(TOLD) and TOLD[length - 1] in row:
            told = np.frombuffer(b"".join(row[TOLD[length - 1]] or []), np.uint64)
            wanted = np.isin(keys, told)
            interval = keep(interval, wanted)
            found, keys = Phrases(found.words[:, wanted], found.count[wanted], found.first[wanted]), keys[wanted]
        yield found, keys


def _counted(length: int, buckets: int):
    """Counts of the shard's phrases of ``length`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            *_, (found, keys) = _phrases(row, length)
            yield _dealt(row["shard"], keys, found.count, buckets)
    return count


def _list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent phrases that the shard is to name, with their totals."""
    for row in _rows(batches):
        ends = unpack(row["word_ends"], np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(row["word_texts"])])
        langs = pa.array(row["langs"], pa.string())
        lang_of = unpack(row["word_langs"], np.int32)
        for length, (found, keys) in enumerate(_phrases(row, DEPTH), 1):
            named, totals = (np.frombuffer(b"".join(row[f"{TOLD[length - 1]}_{c}"] or []), t) for c, t in (("named", np.uint64), ("n", np.int64)))
            by_key = np.argsort(named)
            here = np.isin(keys, named)
            total = totals[by_key[np.searchsorted(named[by_key], keys[here])]] if len(named) else totals
            found = Phrases(found.words[:, here], total, found.first[here])
            phrase = pc.binary_join_element_wise(*(texts.take(pa.array(w - 1)) for w in found.words), pa.scalar(b" ", pa.large_binary()))
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(lang_of[found.words[0] - 1])), phrase.cast(pa.large_string()).cast(pa.string()),
                 pa.array(np.full(len(phrase), length, np.int32)), pa.array(found.count.astype(np.int64))],
                names=["lang", "phrase", "size", "f"])


def _told(dealt: DataFrame, fewest: int, name: str) -> DataFrame:
    """For every shard, those of its own keys that occur at least ``fewest`` times over all shards."""
    frequent = dealt.groupBy("bucket").applyInArrow(_frequent(fewest), "shard long, told binary, named binary, n binary")
    return staged(frequent.where(F.octet_length("told") > 0).groupBy("shard").agg(
        F.collect_list("told").alias(name), F.collect_list("named").alias(f"{name}_named"), F.collect_list("n").alias(f"{name}_n")),
        f"frequent_{name}")


def _asked(shards: DataFrame, answer: Callable, schema: str, *told: DataFrame) -> DataFrame:
    for part in told:
        shards = shards.join(part, "shard", "left")
    return shards.mapInArrow(answer, schema)


def frequent_phrases(documents: DataFrame, fewest: int = FEWEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words with at least ``fewest`` occurrences (lang, phrase, size, f), and n per lang.

    Words that are frequent but part of no frequent phrase are listed too.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    shards = staged(texts.mapInArrow(_indexed, _INDEX).withColumn("shard", F.monotonically_increasing_id()), "word_indexes")
    transforms = shards.select("shard", "before", "word_keys")
    n_words = shards.agg(F.sum(F.expr("aggregate(lang_words, 0L, (a, b) -> a + b)"))).first()[0] or 0
    buckets = n_words // BUCKET_KEYS + 1
    with _small_batches(documents.sparkSession):
        told = []
        for length, name in enumerate(TOLD, 1):
            told.append(_told(_asked(transforms, _counted(length, buckets), _DEALT, *(t.select("shard", n) for t, n in zip(told, TOLD))),
                              fewest, name))
        listed = _asked(shards.drop("lang_words"), _list_phrases, "lang string, phrase string, size int, f long", *told)
        phrases = staged(listed, "phrases")
    totals = shards.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("x")).groupBy(
        F.col("x.langs").alias("lang")).agg(F.sum("x.lang_words").alias("n"))
    return phrases, totals


def _part(start, length) -> F.Column:
    return F.array_join(F.slice("parts", start, length), " ")


def collocations(documents: DataFrame, fewest: int = FEWEST, listed: int = LISTED) -> DataFrame:
    """The best ``listed`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts of its weakest cut do.
    Equal scores go by ``a``, then by the phrase.  An empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(documents, fewest)
    longer = phrases.where("size > 1").withColumn("parts", F.split("phrase", " "))
    cut = F.col("cut")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", F.col("f").alias("a"), "cut", _part(F.lit(1), cut).alias("first"),
        _part(cut + 1, F.col("size") - cut).alias("rest"))
    known = phrases.select("lang", "phrase", "f")
    scored = (cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"])
              .join(known.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    wide = {c: f"cast({c} as decimal(18,0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    weakest = scored.withColumn("score", score).groupBy("lang", "phrase", "size", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    inside = longer.where("size > 2").select(
        "lang", "f", F.explode(F.array(_part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("extended"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where("extended is null or extended < a")
    best = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).select(
        "lang", "rank", "phrase", "a", "w.l", "w.r", "n", "w.score")
