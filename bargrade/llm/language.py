"""Identify the language of texts: known words first, character n-grams for the rest.

A word that was seen in training scores its log frequency in each language. An unseen word
falls back to its four-character grams, then to shorter ones, until some are known. Training
counts the words of a bounded number of texts in each language with Spark.

The score of a text does not grow with its length. It compares how many of the text's four-character grams
occur in its language at all with how many do in a usual text of that language. Texts in a language that was
never learnt, or in none, have a low score, however long they are.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.llm.arrow import by_slices, text_udf
from bargrade.llm.sampling import about_each

UNKNOWN = "und"
LONGEST_GRAM = 4
EXPECTED_GRAMS = 40  # a text counts as if it had so many usual n-grams more, so that a few odd words decide nothing
WORD = re.compile(r"[^\W\d_]+")
RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def grams(word: str, n: int) -> list[str]:
    marked = f" {word} " if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class Frequencies:
    """Smoothed log frequencies per language, ``table[rows[key]]``, and whether the key was ``seen`` in it."""

    def __init__(self, keys: list[str], counts: np.ndarray):
        self.rows = dict(zip(keys, range(len(keys))))
        self.seen = counts > 0
        self.table = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)) if len(keys) else counts


class LanguageModel:
    """Scores of words, and of n-grams by length, for the languages in ``languages``.

    ``usual`` is the share of known n-grams in a usual text of each language. Words met are remembered until there
    are ``most_remembered`` of them.
    """

    def __init__(self, languages: list[str], words: Frequencies, by_length: dict[int, Frequencies],
                 most_remembered: int = 350_000):
        self.languages, self.words, self.by_length = languages, words, by_length
        self.most_remembered = most_remembered
        self.usual = np.ones(len(languages))
        self._forget()

    def _forget(self) -> None:
        n = len(self.languages)
        self.rows: dict[str, int] = {}
        # For each word: its scores, how many of its n-grams each language knows, and how many it has.
        self.table = np.zeros((0, 2 * n + 1), np.float32)

    def _back_off(self, words: list[str]) -> np.ndarray:
        """For each word: the mean score of its longest n-grams that are known; 0 if none is."""
        out = np.zeros((len(words), len(self.languages)))
        left = np.arange(len(words))
        for n in range(LONGEST_GRAM, 0, -1):
            cut = [grams(words[i], n) for i in left]
            known = self.by_length[n]
            rows = np.fromiter(map(known.rows.get, (g for word in cut for g in word), repeat(-1)), np.int64)
            word = np.repeat(np.arange(len(left)), [len(word) for word in cut])[rows >= 0]
            found = np.bincount(word, minlength=len(left))
            for i, scores in enumerate(known.table[rows[rows >= 0]].T):
                out[left, i] = np.bincount(word, scores, len(left)) / np.maximum(found, 1)
            left = left[found == 0]
        return out

    def _known_grams(self, words: list[str]) -> np.ndarray:
        """For each word: how many of its longest n-grams occur in each language, and how many it has."""
        known = self.by_length[LONGEST_GRAM]
        cut = [grams(w, LONGEST_GRAM) for w in words]
        sizes = np.array([len(c) for c in cut], np.int64)
        rows = np.fromiter(map(known.rows.get, (g for word in cut for g in word), repeat(-1)), np.int64)
        word = np.repeat(np.arange(len(words)), sizes)[rows >= 0]
        found = [np.bincount(word, seen, len(words)) for seen in known.seen[rows[rows >= 0]].T]
        return np.column_stack([*found, sizes])

    def _learn(self, words: list[str]) -> None:
        if len(self.rows) > self.most_remembered:
            self._forget()
        new = list(set(words).difference(self.rows))
        self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        listed = np.fromiter(map(self.words.rows.get, new, repeat(-1)), np.int64, len(new))
        scores = np.zeros((len(new), len(self.languages)))
        scores[listed >= 0] = self.words.table[listed[listed >= 0]]
        unseen = np.flatnonzero(listed < 0)
        scores[unseen] = self._back_off([new[i] for i in unseen])
        self.table = np.concatenate([self.table, np.column_stack([scores, self._known_grams(new)]).astype(np.float32)])

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language and score. A text without a letter, or null, is ``und`` with score 0."""
        texts = texts.to_pylist()
        if not self.languages:
            return pa.array([{"lang_pred": UNKNOWN, "score": 0.0}] * len(texts), RESULT)
        found = [WORD.findall(t.lower()) if t else [] for t in texts]
        words = [w for doc in found for w in doc]
        self._learn(words)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        sums = np.zeros((len(words) + 1, self.table.shape[1]))
        np.cumsum(self.table[rows], axis=0, out=sums[1:])
        borders = np.concatenate([[0], np.cumsum([len(doc) for doc in found])]).astype(np.int64)
        totals = np.diff(sums[borders], axis=0)
        n = len(self.languages)
        best = totals[:, :n].argmax(axis=1)
        usual = self.usual[best]
        known, of = totals[np.arange(len(texts)), n + best], totals[:, -1]
        score = np.minimum((known + EXPECTED_GRAMS * usual) / (of + EXPECTED_GRAMS) / usual, 1.0)
        return pa.array([{"lang_pred": self.languages[i], "score": float(x)} if text and any(map(str.isalpha, text))
                         else {"lang_pred": UNKNOWN, "score": 0.0} for text, i, x in zip(texts, best, score)], RESULT)


def _frequencies(counts: DataFrame, key: str, languages: list[str]) -> Frequencies:
    """The counts of every value of ``key`` in each language."""
    per_language = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}")
                    for i, name in enumerate(languages)]
    rows = counts.groupBy(key).agg(*per_language).toArrow()
    return Frequencies(rows[key].to_pylist(), np.array([c.to_numpy() for c in rows.columns[1:]], float).T.reshape(-1, len(languages)))


def fit(labelled: DataFrame, key: str, most_rows: int = 2_000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of up to about ``most_rows`` rows of each language.

    They are chosen by a hash of ``key``, and all of their words and n-grams are kept. A language with fewer rows is
    learnt from all of them. Without a labelled row the model knows no language and every text is ``und``.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.col(key).alias("key"))
    rows = about_each(usable, "lang", "key", most_rows).checkpoint()
    words = (rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).checkpoint())
    languages = [r[0] for r in words.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        nothing = Frequencies([], np.zeros((0, 0)))
        return LanguageModel([], nothing, dict.fromkeys(range(1, LONGEST_GRAM + 1), nothing))
    by_length = {}
    for n in range(1, LONGEST_GRAM + 1):
        marked = F.concat(F.lit(" "), "word", F.lit(" ")) if n > 1 else F.col("word")
        starts = F.explode(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))).alias("start")
        cut = words.select("lang", "n", marked.alias("marked"), starts).withColumn(
            "gram", F.substring("marked", F.col("start"), F.lit(n)))
        by_length[n] = _frequencies(cut, "gram", languages)
    model = LanguageModel(languages, _frequencies(words, "word", languages), by_length)
    shares = rows.select(identify(F.col("text"), model).alias("x")).groupBy("x.lang_pred").agg(F.median("x.score"))
    usual = {name: share for name, share in shares.collect() if share}
    model.usual = np.array([usual.get(name, 1.0) for name in languages])
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of each whole text."""

    def predict(texts: pa.Array) -> pa.Array:
        return by_slices(texts, model.predict, RESULT)

    # A filter on the result would otherwise run the model a second time.
    return text_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()(text)
