"""Rules that tell prose from junk: repetition counts, and distance from the language's usual make-up.

A document's characters by class and its most common words form two histograms.
Each is compared with the histogram of all sound documents in the same language;
the Jensen-Shannon distance is 0 for equal make-up and 1 for none in common.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import map_rows, map_texts, stored
from rinkhouse.operators.joins import small_side

#: The most common words of written English, German, French and Spanish; each is a bin, the last bin is all others.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he his are this at from or have an they which you were "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son "
    "que el y a los del las por con no una su para al lo como más o pero sus le ha me si sin sobre este ya"
).split()
WORD_BINS = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
SYMBOLS = b"#*$%&|<>"
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes by class: small letters, capitals, digits, blanks, sentence marks, symbols, other ASCII, and the rest.
CLASSES = np.array([next((i for i, own in enumerate((range(97, 123), range(65, 91), range(48, 58), BLANKS, b".,;:!?'\"()-", SYMBOLS, range(128)))
                          if b in own), 7) for b in range(256)])
WINDOW = 8
#: Fewer words than this are too few to compare, and no part of a reference.
MIN_WORDS = 50
#: Greatest distances of a kept document, for characters and for words.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.2, 0.26
#: Few words differ from their language by chance: the squared distance may be larger by this over their number.
CHANCE = 5.0


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words (a power of two) that the text has twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    ranks = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    size = 1
    while size < window:  # ranks of runs twice as long, from pairs of ranks
        _, ranks, counts = np.unique(ranks[:-size] * len(words) + ranks[size:], return_inverse=True, return_counts=True)
        if len(counts) == len(ranks):
            return 0
        size *= 2
    starts = np.flatnonzero(counts[ranks] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((covered.cumsum() > 0).sum())


def measure(texts: list[bytes]) -> dict[str, list]:
    """The counts and both histograms of each text."""
    out: dict[str, list] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common")}
    for text in texts:
        by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        common = [0] * (len(WORD_BINS) + 1)
        for w in words:
            common[WORD_BINS.get(w, -1)] += 1
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - int(by_byte[128:192].sum()) - int(by_byte[list(BLANKS)].sum()))
        out["n_symbols"].append(int(by_byte[list(SYMBOLS)].sum()))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
        out["classes"].append(np.bincount(CLASSES, weights=by_byte, minlength=8).astype(np.int64).tolist())
        out["common"].append(common)
    return out


def js_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between the rows of two arrays of counts, each row with a count."""
    p, q = a / a.sum(axis=1, keepdims=True), b / b.sum(axis=1, keepdims=True)
    m = np.where(p + q > 0, (p + q) / 2, 1)
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / m), 0).sum(axis=1)
    return np.sqrt(np.maximum((part(p) + part(q)) / 2, 0))


def _distances(cols: dict[str, list]) -> dict[str, list]:
    """Both distances of each row that has a reference and words enough, else null."""
    rows = [i for i, (n, usual) in enumerate(zip(cols["n_words"], cols["usual_classes"])) if usual and n >= MIN_WORDS]
    out = {}
    for name in ("classes", "common"):
        found = np.full(len(cols["n_words"]), None)
        if rows:
            found[rows] = js_distance(*(np.array([cols[c][i] for i in rows], float) for c in (name, f"usual_{name}")))
        out["class_distance" if name == "classes" else "word_distance"] = found.tolist()
    return out


def base_failed():
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``(key, counts..., class_distance, word_distance, base_failed, kept)`` for every document.

    The references are sums over all documents of a language that pass the base
    rules and have ``MIN_WORDS`` words; documents without a language share one.
    A document with fewer words, or of a language without a reference, is judged
    by the base rules alone.  Null and empty texts have no words and fail.
    """
    own = docs.select(F.struct(F.col(key).alias("key"), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang")).alias("id"), text)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = stored(map_texts(own, measure, ", ".join(f"{c} bigint" for c in counts) + ", classes array<bigint>, common array<bigint>",
                                key="id", text=text, as_bytes=True), "text_measures").withColumn("lang", F.col("id.lang"))
    sound = measured.where(~base_failed() & (F.col("n_words") >= MIN_WORDS))
    sums = lambda c, n: F.array(*[F.sum(F.col(c)[i]) for i in range(n)]).alias(f"usual_{c}")
    usual = sound.groupBy("lang").agg(sums("classes", 8), sums("common", len(WORD_BINS) + 1))
    pairs = measured.join(small_side(usual), "lang", "left").select("id", F.struct(*counts).alias("counts"), "n_words", "classes", "common",
                                                        "usual_classes", "usual_common")
    compared = map_rows(pairs, _distances, "class_distance double, word_distance double", keep=("id", "counts"))
    within = lambda c, most, chance: F.coalesce(F.col(c) * F.col(c) <= most * most + chance / F.col("n_words"), F.lit(True))
    return (compared.select(F.col("id.key").alias(key), "counts.*", "class_distance", "word_distance")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & within("class_distance", MAX_CLASS_DISTANCE, CHANCE / 3)
                        & within("word_distance", MAX_WORD_DISTANCE, CHANCE)))
