"""Language of every word in code-switched text, by a linear-chain
conditional random field.

A word's score for a language is the sum of learned weights of its affixes,
its letter n-grams and the word itself (the lexicon); a learned matrix scores
the change from one word's language to the next one's.  Forward-backward
gives each word's probabilities, and a document's language is the one with
the highest mean probability over all its words.

The field is trained on a bounded sample of labelled documents, spliced into
sequences that switch language, and labels every document in the tasks that
read it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import releasing_memory

#: Runs of letters; longer runs than this count as several words.
LETTERS = re.compile(r"[^\W\d_]{1,32}")
#: Words of one sequence.
SEQUENCE = 64
TABLE_BITS = 18
UNKNOWN = "und"


def _hashed(columns: list[np.ndarray], kind: int) -> np.ndarray:
    """Table rows of the features that ``columns`` of code points spell."""
    h = np.full(columns[0].shape, kind * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF, np.uint64)
    for c in columns:
        h = (h ^ c) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return (h >> np.uint64(64 - TABLE_BITS - 8)) & np.uint64((1 << TABLE_BITS) - 1)


def word_features(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``words`` and their feature rows, for one length of word
    at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), "<u4").reshape(len(at), n).astype(np.uint64)
        letters = [codes[:, i] for i in range(n)]
        found = [_hashed(letters, 1)]
        for k in range(1, min(n, 4) + 1):
            found += [_hashed(letters[:k], 10 + k), _hashed(letters[n - k :], 20 + k)]
        for k in (1, 2, 3):
            found += [_hashed(letters[i : i + k], 30 + k) for i in range(n - k + 1)]
        yield at, np.stack(found, axis=1).astype(np.int64)


def marginals(scores: np.ndarray, changes: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores``: sequences x words x languages; ``real`` marks the words that
    exist (each sequence's first ones).  Returns each word's probabilities and
    the forward and backward messages, scaled."""
    emitted = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(changes)
    ahead, back = np.empty_like(emitted), np.ones_like(emitted)
    ahead[:, 0] = emitted[:, 0] / emitted[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        m = (ahead[:, t - 1] @ step) * emitted[:, t]
        ahead[:, t] = m / m.sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        m = (emitted[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], m / m.sum(axis=1, keepdims=True), 1)
    p = ahead * back
    return p / p.sum(axis=2, keepdims=True), ahead, emitted * back


class LanguageField:
    """Learned weights, and the labelling of texts with them."""

    #: Words whose scores are kept for the next texts.
    REMEMBERED = 150_000

    def __init__(self, languages: list[str], weights: np.ndarray, changes: np.ndarray):
        self.languages, self.weights, self.changes = languages, weights, changes
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    def _word_scores(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.rows))
        if len(self.rows) + len(new) > self.REMEMBERED:
            self.forget()
            new = list(set(words))
        if new:
            added = np.empty((len(new), len(self.languages)), np.float32)
            for at, features in word_features(new):
                added[at] = self.weights[features].sum(axis=1)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate([self.scores, added])
        return self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def word_probabilities(self, texts: list[list[str]]) -> np.ndarray:
        """Probabilities of the languages for the words of all ``texts``, one
        row per word in order."""
        counts = np.array([len(x) for x in texts])
        within = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
        runs = -(-counts // SEQUENCE)
        sequence = np.repeat(runs.cumsum() - runs, counts) + within // SEQUENCE
        scores = np.zeros((runs.sum(), SEQUENCE, len(self.languages)), np.float32)
        real = np.zeros(scores.shape[:2], bool)
        at = (sequence, within % SEQUENCE)
        scores[at], real[at] = self._word_scores([w for x in texts for w in x]), True
        return marginals(scores, self.changes.astype(np.float32), real)[0][at]

    def label(self, texts: list[str | None], with_words: bool = False) -> list[tuple[str, float, list[tuple[str, str]]]]:
        """Language and mean probability of each text, and on demand its words
        with the language of each; ``und``, 0 and no words for texts without a letter."""
        words = [LETTERS.findall((x or "").lower()) for x in texts]
        spoken = [i for i, x in enumerate(words) if any(c.isalpha() for w in x for c in w)]
        out = [(UNKNOWN, 0.0, [])] * len(texts)
        if not spoken or not self.languages:
            return out
        counts = np.array([len(words[i]) for i in spoken])
        p = self.word_probabilities([words[i] for i in spoken])
        means = np.add.reduceat(p.astype(np.float64), counts.cumsum() - counts, axis=0) / counts[:, None]
        of_word = np.split(p.argmax(axis=1), counts.cumsum()[:-1]) if with_words else [()] * len(spoken)
        for i, best, mean, each in zip(spoken, means.argmax(axis=1), means, of_word):
            out[i] = (self.languages[best], float(min(mean[best], 1.0)), [(w, self.languages[k]) for w, k in zip(words[i], each)])
        return out


def train(texts: list[str], labels: list[str], steps: int = 30, sequences: int = 2000, seed: int = 0) -> LanguageField:
    """A field fitted to labelled texts.

    The training sequences are spans of random texts, every language as often
    as the others, so that changes of language are learned too.  Weights move
    along the gradient of the log-likelihood, each at its own pace (Adam)."""
    words = [LETTERS.findall(x.lower()) for x in texts]
    languages = sorted({label for x, label in zip(words, labels) if x})
    n = len(languages)
    if n < 2:
        return LanguageField(languages, np.zeros((1 << TABLE_BITS, n), np.float32), np.zeros((n, n)))
    types = {w: i for i, w in enumerate(dict.fromkeys(w for x in words for w in x))}
    coded = [np.array([types[w] for w in x], np.int64) for x in words]
    of_language = [[i for i, x in enumerate(coded) if len(x) and labels[i] == name] for name in languages]
    rng = np.random.default_rng(seed)
    word, truth = np.zeros((2, sequences, SEQUENCE), np.int64)
    for s in range(sequences):
        t = 0
        while t < SEQUENCE:
            language = rng.integers(n)
            text = coded[of_language[language][rng.integers(len(of_language[language]))]]
            first, length = rng.integers(len(text)), rng.integers(4, SEQUENCE + 1)
            span = text[first : first + min(length, SEQUENCE - t)]
            word[s, t : t + len(span)], truth[s, t : t + len(span)] = span, language
            t += len(span)

    used, word = np.unique(word, return_inverse=True)
    word, names = word.reshape(sequences, SEQUENCE), list(types)
    pairs = [(np.repeat(at, f.shape[1]), f.ravel()) for at, f in word_features([names[i] for i in used])]
    of_word, feature = (np.concatenate(x) for x in zip(*pairs))
    table, feature = np.unique(feature, return_inverse=True)
    real, wanted = np.ones((sequences, SEQUENCE), bool), np.eye(n)[truth]
    weights, changes = np.zeros((len(table), n)), np.zeros((n, n))
    moved = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, changes)]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(of_word, weights[feature, k], len(used)) for k in range(n)], axis=1)
        p, ahead, behind = marginals(scores[word], changes, real)
        joint = ahead[:, :-1, :, None] * np.exp(changes) * behind[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        off = (wanted - p).reshape(-1, n)
        by_word = np.stack([np.bincount(word.ravel(), off[:, k], len(used)) for k in range(n)], axis=1)
        up_weights = np.stack([np.bincount(feature, by_word[of_word, k], len(table)) for k in range(n)], axis=1) - 0.1 * weights
        up_changes = np.einsum("sti,stj->ij", wanted[:, :-1], wanted[:, 1:]) - joint.sum(axis=(0, 1)) - 0.1 * changes
        for x, up, (mean, square) in zip((weights, changes), (up_weights, up_changes), moved):
            mean += 0.1 * (up - mean)
            square += 0.01 * (up**2 - square)
            x += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros((1 << TABLE_BITS, n), np.float32)
    full[table] = weights
    return LanguageField(languages, full, changes)


def training_sample(docs: DataFrame, labelled: Column, size: int, id_col: str, text_col: str, lang_col: str) -> list:
    """At most ``size`` texts with their labels, rare languages favoured so
    that each has about the same share."""
    usable = docs.where(labelled & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not counts:
        return []
    uniform = (F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weight = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col(lang_col)]
    order = (-F.log(uniform) * weight).alias("late")
    last = usable.select(order).orderBy("late").limit(size).agg(F.max("late")).first()[0]
    return usable.where(order <= last).select(text_col, lang_col).limit(size).collect()


def identify_languages(
    docs: DataFrame,
    labelled: Column | None = None,
    sample: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    with_words: bool = False,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, and on demand
    ``lang_words``: the text's words in order, in small letters, each with its
    language.

    ``labelled`` selects the rows whose ``lang_col`` may be learned from; the
    field is fitted to ``sample`` of them.  NULL texts and texts without a
    letter get ``und`` and 0, as does everything where nothing is labelled.
    Input columns named like a result are replaced; repeated rows get equal
    results."""
    rows = training_sample(docs, F.lit(True) if labelled is None else labelled, sample, id_col, text_col, lang_col)
    field = train([r[0] for r in rows], [r[1] for r in rows])

    @F.pandas_udf("lang string, score double" + ", words array<struct<word string, lang string>>" * with_words)
    @releasing_memory
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [x for i in range(0, len(texts), 256) for x in field.label(texts.iloc[i : i + 256].tolist(), with_words)]
            out = pd.DataFrame([x[:2] for x in found], columns=["lang", "score"])
            if with_words:
                out["words"] = [[{"word": w, "lang": k} for w, k in x[2]] for x in found]
            yield out
        field.forget()

    results = ["lang_pred", "lang_score", *["lang_words"] * with_words]
    labelled_docs = docs.drop(*results).withColumn("lang_pred", label(F.col(text_col)))
    if with_words:
        labelled_docs = labelled_docs.withColumn("lang_words", F.col("lang_pred.words"))
    return labelled_docs.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
