"""A Katz back-off model of a corpus, and the log-probability of every text under it.

Every word counts as itself.  N-grams of all lengths up to the model's order are
discounted by Good-Turing, and what is left for a context goes to the words never
seen after it, in proportion to their chance after the context without its first
word.  Single words have one more than their count, and one such share is left
for new words, so that every context sums to one.

The n-grams take several times the room of their corpus, so they are not kept.
Words are numbers, and large chunks of texts send their n-grams in packed columns,
one length after the other.  Each range of contexts adds them up and answers with
counts; what is left for a context is only sent where an n-gram was never seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rinkhouse.llm.common import LOWER_AZ, free_shuffles, stored

#: Words in the longest n-grams.
ORDER = 3
#: Least share of the training tokens of the words that every task has a short number for.
KNOWN_SHARE = 2 ** -21
#: Counts up to this are discounted.
LARGEST_DISCOUNTED = 5
#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Tokens in a chunk of texts; a longer text is a chunk of its own.
CHUNK_TOKENS = 1 << 20
#: Training tokens for which one task compares n-grams.
RANGE_TOKENS = 1 << 19
#: Bytes that are kept of every number in a packed column.
LOW_BYTES = 3
#: The token after the last word of a text, which also stands before its first.
END = b""


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER_AZ).split()


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over a single text column, with one ``END`` for each text."""
    def counts(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held.update(words_of(text.as_py()))
                held[END] += 1
                if len(held) > HELD_WORDS:
                    yield counts(held)
                    held = Counter()
        yield counts(held)
    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def good_turing(of_counts: dict[int, int], largest: int = LARGEST_DISCOUNTED) -> list[float]:
    """Factors for counts 1 to ``largest`` from the number of n-grams with each count (Katz's form).

    Where the corpus is too small for a factor between 0 and 1, half a count is taken off instead.
    """
    n = [0, *(of_counts.get(r, 0) for r in range(1, largest + 2))]
    common = (largest + 1) * n[largest + 1] / n[1] if n[1] else 1
    out = []
    for r in range(1, largest + 1):
        new = (r + 1) * n[r + 1] / n[r] if n[r] else 0
        factor = (new / r - common) / (1 - common) if common != 1 else 0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return out


class WordNumbers(dict):
    """Numbers of words: small ones for frequent words, and for others so many bits of a hash that no two are likely to be equal."""

    def __init__(self, frequent: list[bytes], n_words: int):
        super().__init__({END: 0} | {w: i for i, w in enumerate(frequent, 1)})
        self.bits = min(62, 2 * n_words.bit_length() + 10)

    def __missing__(self, word: bytes) -> int:
        return int.from_bytes(blake2b(word, digest_size=8).digest()) >> 64 - self.bits | 1 << self.bits

    def __reduce__(self):
        return _word_numbers, (dict(self), self.bits)

    def of(self, text: bytes) -> np.ndarray:
        """The tokens of a text, its ``END`` too."""
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, [*words, END]), np.uint64, len(words) + 1)


def _word_numbers(numbers: dict[bytes, int], bits: int) -> WordNumbers:
    made = WordNumbers([], 0)
    made.update(numbers)
    made.bits = bits
    return made


def _packed(columns: np.ndarray) -> bytes:
    """Rows of whole numbers; bytes of equal weight lie side by side, and high bytes are only kept for large numbers."""
    widths, planes = [], []
    for column in columns:
        rising = bool((column[1:] >= column[:-1]).all())
        column = np.diff(column, prepend=np.uint64(0)) if rising else np.ascontiguousarray(column)
        width, low = (int(column.max(initial=1)).bit_length() + 7) // 8, column.view(np.uint8).reshape(-1, 8)
        widths.append(width + 16 * rising)
        planes += [low[:, i] for i in range(min(width, LOW_BYTES))]
        if width > LOW_BYTES:
            large = column >> np.uint64(8 * LOW_BYTES) > 0
            planes += [np.packbits(large), low[large, LOW_BYTES:width].T.ravel()]
    return bytes(widths) + columns.shape[1].to_bytes(4, "little") + zstandard.ZstdCompressor(level=1).compress(np.concatenate(planes))


def _unpacked(packed: bytes, n_columns: int) -> np.ndarray:
    n, data = int.from_bytes(packed[n_columns:n_columns + 4], "little"), zstandard.ZstdDecompressor().decompress(packed[n_columns + 4:])
    out, at = np.zeros((n_columns, n, 8), np.uint8), 0

    def taken(size: int) -> np.ndarray:
        nonlocal at
        at += size
        return np.frombuffer(data, np.uint8, size, at - size)
    for column, kind in zip(out, packed[:n_columns]):
        width = kind % 16
        for i in range(min(width, LOW_BYTES)):
            column[:, i] = taken(n)
        if width > LOW_BYTES:
            large = np.flatnonzero(np.unpackbits(taken((n + 7) // 8), count=n))
            column[large, LOW_BYTES:width] = taken(len(large) * (width - LOW_BYTES)).reshape(width - LOW_BYTES, -1).T
    numbers = out.view(np.uint64)[:, :, 0]
    for column, kind in zip(numbers, packed[:n_columns]):
        if kind >= 16:
            np.cumsum(column, out=column)
    return numbers


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, in their order, and the number of the key at each place."""
    keys, bits = keys.astype(np.uint64, copy=False), np.uint64(len(keys).bit_length())
    # sorting is fastest with the place in the low bits of the key; the bits that this takes from long keys hardly ever matter
    cut = np.uint64(max(0, int(keys.max(initial=0)).bit_length() + int(bits) - 64))
    ordered = np.sort(keys >> cut << bits | np.arange(len(keys), dtype=np.uint64))
    order = (ordered & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    ordered >>= bits
    new, number = np.ones(len(keys), bool), np.empty(len(keys), np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    if cut:
        same = np.flatnonzero(~new)
        if (keys[order[same]] != keys[order[same - 1]]).any():
            order = np.argsort(keys)
            ordered = keys[order]
            new[1:] = ordered[1:] != ordered[:-1]
    number[order] = np.cumsum(new) - 1
    return order[new], number


def n_grams(tokens: np.ndarray, sizes: list[int], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``order``, the different n-grams of texts with ``sizes`` tokens (a row for each of their words).

    With them comes where each one's end, without its first word, stands among those of the length before, and which one ends at each token.
    """
    starts = np.cumsum([0, *sizes[:-1]])

    def before(values: np.ndarray) -> np.ndarray:
        moved = np.concatenate((values[:1], values[:-1]))
        moved[starts] = 0
        return moved
    words, rare = tokens.copy(), tokens >> np.uint64(32) > 0
    words[rare] = _numbered(words[rare])[1] + (1 << 32)
    at, words = _numbered(words)
    number, n_words, shorter, columns = words, len(at), np.zeros(len(tokens), np.int64), [tokens]
    for size in range(1, order + 1):
        if size > 1:
            at, number = _numbered(before(number + 1) * n_words + words)
            columns.insert(0, before(columns[0]))
        yield np.stack([column[at] for column in columns]), shorter[at], number
        shorter = number


def _hashed(columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row."""
    h = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


def _by_range(grams: np.ndarray, ranges: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that brings n-grams with equal contexts into one of ``ranges``, and the number, start and end of each range that has any."""
    place = (_hashed(grams[:-1] if len(grams) > 1 else grams) % np.uint64(ranges)).astype(np.uint16 if ranges < 1 << 16 else np.uint32)
    order = np.argsort(place, kind="stable")
    cuts = np.cumsum([0, *np.bincount(place, minlength=ranges)]).tolist()
    return order, [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _kept(n: np.ndarray, factors: np.ndarray | None) -> np.ndarray:
    """The discounted counts of n-grams; single words, which have no factors, have one more than their count."""
    return n + 1.0 if factors is None else n * factors[np.minimum(n, LARGEST_DISCOUNTED + 1).astype(np.int64)]


@dataclass
class KatzModel:
    """A corpus as numbered words, from which n-grams are counted when texts are scored: they take several times its room."""

    #: Chunks of texts, with their keys and whether the model learns from them.
    texts: DataFrame
    key: str | None
    numbers: WordNumbers
    order: int
    ranges: int
    n_texts: int
    n_tokens: int
    n_words: int


def _numbered_texts(docs: DataFrame, numbers: WordNumbers, key: Column, text: str, learned: Column, first: int) -> DataFrame:
    """Chunks of texts as packed numbers.  Their own numbers are even or odd, as ``first`` is 0 or 1."""
    rows = docs.select(key.alias("key"), _text(text), F.coalesce(learned, F.lit(False)).alias("learned"))
    shared, key_type = docs.sparkSession.sparkContext.broadcast(numbers), to_arrow_type(rows.schema["key"].dataType)
    types = {"chunk": pa.int64(), "learned": pa.bool_(), "keys": pa.list_(key_type), "sizes": pa.list_(pa.int64()), "tokens": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chunks = {True: ([], []), False: ([], [])}, count((TaskContext.get().partitionId() << 33) + first, 2)
        room = dict.fromkeys(held, CHUNK_TOKENS)

        def chunk(learned: bool) -> pa.RecordBatch:
            keys, texts = held[learned]
            values = next(chunks), learned, keys, [len(t) for t in texts], _packed(np.concatenate(texts)[None])
            held[learned], room[learned] = ([], []), CHUNK_TOKENS
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types.values())], names=list(types))
        for batch in batches:
            for k, body, learned in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                tokens = shared.value.of(body.as_py())
                held[learned][0].append(k)
                held[learned][1].append(tokens)
                room[learned] -= len(tokens)
                if room[learned] <= 0:
                    yield chunk(learned)
        yield from (chunk(learned) for learned in held if held[learned][0])
    kind = rows.schema["key"].dataType.simpleString()
    return stored(rows.mapInArrow(run, f"chunk bigint, learned boolean, keys array<{kind}>, sizes array<bigint>, tokens binary"), "token_chunks")


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")


def fit(docs: DataFrame, text: str = "text", order: int = ORDER, *, learn: Column | None = None, key: str | None = None) -> KatzModel:
    """Learn from all texts of ``docs``, or from those for which ``learn`` is true.  Null texts count as empty: they have an ``END`` only.

    With a ``key``, ``score`` can score the texts of ``docs`` themselves, those held out too.
    """
    learned = F.lit(True) if learn is None else learn
    words = stored(count_words(docs.where(learned).select(_text(text))).where("n > 0"), "word_counts")
    n_tokens, n_words = (int(x or 0) for x in words.agg(F.sum("n"), F.count("*")).first())
    n_texts = sum(r.n for r in words.where(F.octet_length("word") == 0).collect())
    frequent = words.where((F.col("n") >= max(1, n_tokens * KNOWN_SHARE)) & (F.octet_length("word") > 0)).collect()
    numbers = WordNumbers([bytes(r.word) for r in sorted(frequent, key=lambda r: (-r.n, r.word))], n_words)
    texts = _numbered_texts(docs, numbers, F.lit(None).cast("long") if key is None else F.col(key), text, learned, 0)
    return KatzModel(texts, key, numbers, order, n_tokens // RANGE_TOKENS + 8, n_texts, n_tokens, n_words)


#: What a range of contexts says to a chunk about its n-grams; ``low`` is the number of n-grams with each of the lowest counts.
ANSWER = {"chunk": pa.int64(), "size": pa.int32(), "range": pa.int32(), "counts": pa.binary(), "left": pa.binary(), "low": pa.list_(pa.int64())}
ANSWER_SCHEMA = "chunk bigint, size int, range int, counts binary, left binary, low array<bigint>"


def _answer(size: int, shorter: np.ndarray | None):
    """Count the n-grams of one range of contexts, and tell each chunk the counts of its own.

    For n-grams never seen, ``left`` has what is known of the words after their context: how many were seen once, twice and so on
    there, and the sum of what is kept for them without the context's first word, by the factors ``shorter``.
    """
    def run(parts: pa.Table) -> pa.Table:
        learned, place = parts["learned"].to_pylist(), parts["range"][0].as_py()
        packets = [_unpacked(g, size + 2 * own) for g, own in zip(parts["grams"].to_pylist(), learned)]
        widths = [p.shape[1] for p in packets]
        grams, known = np.concatenate([p[:size] for p in packets], axis=1), np.repeat(learned, widths)
        n_own, n_end = np.concatenate([np.zeros((2, 0), np.uint64), *[p[size:] for p, own in zip(packets, learned) if own]], axis=1)
        del packets
        at, number = _numbered(_hashed(grams))
        n = np.bincount(number[known], n_own, minlength=len(at)).astype(np.uint64)
        counts = n[number]
        new = counts == 0
        left = np.zeros((LARGEST_DISCOUNTED + 1, np.count_nonzero(new)), np.uint64)
        if size > 1 and new.any():
            end, seen = np.zeros(len(at), np.uint64), n > 0
            end[number[known]] = n_end
            n_seen, of_seen = n[seen], np.count_nonzero(seen)
            context = _numbered(np.concatenate((_hashed(grams[:-1, at[seen]]), _hashed(grams[:-1, new]))))[1]
            context, asked = context[:of_seen], context[of_seen:]
            for r in range(1, LARGEST_DISCOUNTED + 1):
                left[r - 1] = np.bincount(context[n_seen == r], minlength=len(at) + len(asked))[asked]
            left[-1] = np.bincount(context, _kept(end[seen], shorter), minlength=len(at) + len(asked))[asked].view(np.uint64)
        low = np.bincount(np.minimum(n, LARGEST_DISCOUNTED + 2).astype(np.int64), minlength=LARGEST_DISCOUNTED + 3)[1:-1].tolist()
        made, start, start_new = [(None, size, place, None, None, low)], 0, 0
        for chunk, width in zip(parts["chunk"].to_pylist(), widths):
            own = counts[start:start + width]
            end_new = start_new + np.count_nonzero(own == 0)
            if chunk is not None:
                made.append((chunk, size, place, _packed(own[None]), _packed(left[:, start_new:end_new]), None))
            start, start_new = start + width, end_new
        return pa.table([pa.array(v, t) for v, t in zip(zip(*made), ANSWER.values())], names=list(ANSWER))
    return run


def _told(answers: list[dict], size: int, grams: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of a chunk's n-grams, which of them were never seen, and what is left for those."""
    own = sorted((a for a in answers if a["size"] == size), key=lambda a: a["range"])
    by_context, n = _by_range(grams, ranges)[0], np.empty(grams.shape[1], np.uint64)
    n[by_context] = np.concatenate([_unpacked(a["counts"], 1)[0] for a in own])
    return n, by_context[n[by_context] == 0], np.concatenate([_unpacked(a["left"], LARGEST_DISCOUNTED + 1) for a in own], axis=1)


def score(docs: DataFrame | None, model: KatzModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, base_score, score)``, one row for each key.

    ``base_score`` is an add-one unigram score; ``score`` is the model's log10
    probability of the text with its end.  Rows that repeat a key get their mean,
    and rows without a key count as one.  Null texts count as empty ones.
    Without ``docs``, the texts that the model was fitted with are scored; each of
    their n-grams is then sent once, to be counted and to be asked about.
    """
    order, ranges, n_texts, scale = model.order, model.ranges, model.n_texts, model.n_tokens + model.n_words + 1
    if docs is None:
        key, chunks = model.key, model.texts.withColumn("scored", F.lit(True))
    else:
        asked = _numbered_texts(docs, model.numbers, F.col(key), text, F.lit(False), 1).withColumn("scored", F.lit(True))
        learned = model.texts.where("learned").withColumn("keys", F.lit(None).cast(asked.schema["keys"].dataType)).withColumn("scored", F.lit(False))
        chunks = asked.unionByName(learned)
    keys_type = chunks.schema["keys"].dataType
    key_type, kind = to_arrow_type(keys_type.elementType), keys_type.elementType.simpleString()
    result = {"key": key_type, "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    def asking(size: int):
        def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
            row, n = chunk.to_pylist()[0], np.zeros(1, np.uint64)
            for length, (grams, ends, number) in enumerate(n_grams(_unpacked(row["tokens"], 1)[0], row["sizes"], order), 1):
                if length == size:
                    break
                if length == size - 1 and row["learned"]:
                    n = _told(answers.to_pylist(), length, grams, ranges)[0]
            by_context, cuts = _by_range(grams, ranges)
            if row["learned"]:
                grams = np.vstack((grams, np.bincount(number).astype(np.uint64), n[ends]))
            told = row["chunk"] if row["scored"] or size < order else None
            return pa.table([pa.array([told] * len(cuts), pa.int64()), pa.array([row["learned"]] * len(cuts), pa.bool_()), pa.array([i for i, _, _ in cuts], pa.int32()),
                             pa.array([_packed(grams[:, by_context[a:b]]) for _, a, b in cuts], pa.binary())], names=["chunk", "learned", "range", "grams"])
        return run

    def scored(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunk.num_rows:  # only learned from
            return pa.table([pa.array([], t) for t in result.values()], names=list(result))
        row, answers = chunk.to_pylist()[0], answers.to_pylist()
        starts = np.cumsum([0, *row["sizes"][:-1]])
        for size, (grams, _, number) in enumerate(n_grams(_unpacked(row["tokens"], 1)[0], row["sizes"], order), 1):
            n, new, left = _told(answers, size, grams, ranges)
            kept = _kept(n, factors[size])[number]
            if size == 1:
                known, base, total = n[number] > 0, np.log10(kept / scale), np.full(len(number), float(scale))
                chance = base
            else:
                # one more than the count of the context, so that something is always left
                whole = np.concatenate(([0.0], before[:-1])) + 1
                whole[starts] = n_texts + 1
                free, short = np.ones(len(n)), np.zeros(len(n))
                free[new] += (np.arange(1, LARGEST_DISCOUNTED + 1) * (1 - factors[size][1:-1])) @ left[:-1]
                short[new] = left[-1].view(float)
                chance = np.where(n[number] > 0, np.log10(np.where(kept > 0, kept, 1) / whole),
                                  chance + np.log10(free[number] / whole * total / (total - short[number])))
                total = whole
            before = n[number]
        sums = (np.add.reduceat(v, starts) for v in (known.astype(np.int64), base, chance))
        return pa.table([pa.array(v, t) for v, t in zip((row["keys"], row["sizes"], *sums), result.values())], names=list(result))

    def with_answers(chunks: DataFrame, answers: DataFrame, run, schema: str) -> DataFrame:
        return chunks.groupBy("chunk").cogroup(answers.where("chunk is not null").groupBy("chunk")).applyInArrow(run, schema)

    answers, factors = [chunks.sparkSession.createDataFrame([], ANSWER_SCHEMA)], {0: None, 1: None}
    for size in range(1, order + 1):
        packets = with_answers(chunks, answers[-1], asking(size), "chunk bigint, learned boolean, range int, grams binary")
        answers.append(stored(packets.groupBy("range").applyInArrow(_answer(size, factors[size - 1]), ANSWER_SCHEMA), "gram_answers"))
        if size > 1:
            low = answers[-1].where("low is not null").agg(*[F.sum(F.get("low", F.lit(i))) for i in range(LARGEST_DISCOUNTED + 1)]).first()
            factors[size] = np.array([0, *good_turing({r: n or 0 for r, n in enumerate(low, 1)}), 1])
    free_shuffles(chunks.sparkSession)
    found = with_answers(chunks.where("scored"), reduce(DataFrame.union, answers[1:]), scored,
                         f"key {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return found.groupBy(F.col("key").alias(key)).agg(*[F.avg(c).cast(t).alias(c) for c, t in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))])
