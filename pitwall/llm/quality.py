"""Quality rules by distribution divergence.

Each text's histogram over character classes and over common words is compared
with the reference of the nearest language by Jensen-Shannon distance.  The
references are sums over the whole corpus, so they need no outside data.  Texts
too short for a stable histogram are left to the counting rules alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text import SpanHasher, map_texts, shingle_hashes, word_bounds

# Frequent function words of each supported language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he are this from",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur",
}
BINS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

# Character classes, by byte: vowels, other letters, capitals, digits, white space, punctuation, symbols, accented.
CLASSES = ["aeiouy", "bcdfghjklmnpqrstvwxz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\x0b\x0c", ".,;:!?'\"()-"]
SYMBOLS, ACCENTED = len(CLASSES), len(CLASSES) + 1
CLASS_OF = np.full(256, SYMBOLS)
CLASS_OF[128:] = ACCENTED
for _number, _characters in enumerate(CLASSES):
    CLASS_OF[list(_characters.encode())] = _number
N_CLASSES = ACCENTED + 1

MIN_WORDS = 50                 # the counting rule: shorter texts fail
# Jensen-Shannon distances (base 2, from 0 to 1) beyond which a text is not prose of any
# reference language.  A short text's word histogram strays by chance alone, so word
# distances are judged only from a longer minimum.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.235
MIN_WORDS_FOR_WORD_DISTANCE = 200

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "characters array<long>, words array<long>")


def _word_table() -> tuple[np.ndarray, np.ndarray]:
    hashes = np.concatenate([SpanHasher(w.encode()).spans(np.array([0]), np.array([len(w.encode())])) for w in BINS])
    order = np.argsort(hashes)
    return hashes[order], order


def profile(text: bytes, table: tuple[np.ndarray, np.ndarray]) -> tuple:
    """The counts of one text, in the order of :data:`COUNTS`."""
    codes = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(text)
    characters = np.bincount(CLASS_OF[codes], minlength=N_CLASSES)
    white = int(characters[4])
    continuation = int(np.count_nonzero((codes & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    windows = shingle_hashes(SpanHasher(text).spans(starts, ends), 3)
    if len(windows):
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(count[which] > 1)
        covered = np.zeros(len(starts), bool)
        for shift in range(3):
            covered[twice + shift] = True
        repeated = int(covered.sum())
    hashes, order = table
    lowered = SpanHasher(text.lower()).spans(starts, ends)
    place = np.minimum(np.searchsorted(hashes, lowered), len(hashes) - 1)
    words = np.bincount(np.where(hashes[place] == lowered, order[place], len(BINS)), minlength=len(BINS) + 1)
    symbols = sum(text.count(bytes([c])) for c in b"#*$%&|<>")
    return (len(starts), len(codes) - white - continuation, symbols, len(lines) - len(set(lines)), repeated,
            characters, words)


def text_profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, counts and histograms) of every text."""
    names = [part.split()[0] for part in COUNTS.split(", ")]

    def profiles(ids, texts, langs):
        table = _word_table()
        columns = zip(*(profile(text, table) for text in texts))
        return {"doc_id": ids, "lang": langs, **dict(zip(names, map(list, columns)))}

    return map_texts(docs, profiles, f"doc_id long, lang string, {COUNTS}", "lang")


def language_references(profiles: DataFrame) -> dict[str, dict[str, list[float]]]:
    """The share of each bin per supported language, summed over all texts that pass the counting rule.

    A handful of rows (one per language of :data:`COMMON_WORDS`) reach the driver.
    """
    sizes = {"characters": N_CLASSES, "words": len(BINS) + 1}
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, size in sizes.items() for i in range(size)]
    rows = (profiles.filter((F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= 50 * F.col("n_words"))
                            & F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(*sums).collect())
    out = {}
    for row in rows:
        out[row["lang"]] = {name: [row[f"{name}{i}"] / sum(row[f"{name}{j}"] for j in range(size))
                                   for i in range(size)] for name, size in sizes.items()}
    return out


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (base 2) of each row of counts from a reference distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = (np.where(p > 0, p * np.log2(p / middle), 0.0)
                 + np.where(reference > 0, reference * np.log2(reference / middle), 0.0))
    return np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0.0))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: counts, the nearest language's distances, base_failed and kept.

    Empty and null texts have zero counts and fail the counting rule.  Repeated rows
    are judged one by one.  The counting rule fails fewer than 50 words, or more than half
    of the words in repeated three-word windows.  Without any reference (an empty corpus, or none in a
    supported language) only the counting rule decides.
    """
    references = language_references(text_profiles(docs))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def verdicts(ids, texts):
        table = _word_table()
        *counts, characters, words = map(np.array, zip(*(profile(text, table) for text in texts)))
        nearest = np.full((len(ids), 2), np.nan)
        langs = np.full(len(ids), None, object)
        for lang, reference in sorted(references.items()):
            found = np.stack([jensen_shannon(characters, np.array(reference["characters"])),
                              jensen_shannon(words, np.array(reference["words"]))], axis=1)
            closer = ~(nearest.sum(axis=1) <= found.sum(axis=1))
            nearest[closer], langs[closer] = found[closer], lang
        n_words, repeated = counts[0], counts[4]
        failed = (n_words < MIN_WORDS) | (100 * repeated > 50 * n_words)
        strange = ((nearest[:, 0] > MAX_CHARACTER_DISTANCE)
                   | ((n_words >= MIN_WORDS_FOR_WORD_DISTANCE) & (nearest[:, 1] > MAX_WORD_DISTANCE)))
        return {"doc_id": ids, **dict(zip(names, counts)), "base_failed": failed, "kept": ~failed & ~strange,
                "nearest_lang": langs, "character_distance": nearest[:, 0], "word_distance": nearest[:, 1]}

    return map_texts(docs, verdicts, "doc_id long, " + ", ".join(f"{name} long" for name in names)
                     + ", base_failed boolean, kept boolean, nearest_lang string, character_distance double, "
                     "word_distance double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts of the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns; a document id is judged by its worst row."""
    rejected = quality_verdicts(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
