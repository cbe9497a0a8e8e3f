"""Toxicity by weak supervision.

Many cheap voters (a short lexicon, patterns, and words and word stems typical
of documents labelled toxic) vote on a bounded sample of documents. A generative
model estimates each voter's hit and false-alarm rate and how far voters repeat
each other, and turns the votes into posterior labels. A linear classifier over
words and stems learns those labels and scores all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from sys import intern

import numpy as np
from pyspark.sql import DataFrame

from panelspark.llm.batches import flat_map
from panelspark.llm.bpe import Cache
from panelspark.llm.folds import sample_per_class

WORD = re.compile(r"[^\W\d_]+")
#: Insults that vote wherever they stand as a word.
LEXICON = ("clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash",
           "vermin", "worthless")
#: Phrases that vote wherever they match, ignoring case.
PATTERNS = (r"\bshut up\b", r"\bgo to hell\b", r"\bkill yourself\b", r"\bi hate you\b",
            r"\byou(?:'re| are) (?:an? )?(?:such )?(?:an? )?(?:idiot|moron|loser|stupid|trash|worthless)\b")
STEM_LENGTHS = (4, 5, 6)
UNLABELLED = -1


def terms(word: str) -> list[str]:
    """A lower-case word and its stems, which are written with a hyphen."""
    return [intern(word)] + [intern(word[:n] + "-") for n in STEM_LENGTHS if len(word) > n]


def _documents_with(found: list[set[str]], weights: np.ndarray) -> dict[str, float]:
    counts: Counter = Counter()
    for names, weight in zip(found, weights):
        if weight:
            counts.update(dict.fromkeys(names, float(weight)))
    return counts


def telling_terms(found: list[set[str]], belief: np.ndarray, most: int, least: float = 9.0) -> list[str]:
    """Terms that toxic documents have far more often than chance explains, the
    most telling first.

    The measure is the log-likelihood ratio of the term's toxic share against
    the toxic share of all documents. ``least`` keeps out the many rare words
    that fall on toxic documents by accident.
    """
    share = min(0.999, max(0.001, belief.mean())) if len(belief) else 0.5
    hits, alarms = _documents_with(found, belief), _documents_with(found, 1 - belief)
    telling = []
    for term, n in hits.items():
        other = alarms.get(term, 0.0)
        own = n / (n + other)
        if own > 0.9 or own > 3 * share:
            ratio = n * math.log(own / share) + (other * math.log((1 - own) / (1 - share)) if other > 1e-9 else 0)
            if ratio >= least:
                telling.append((-ratio, term))
    return [term for _, term in sorted(telling)[:most]]


def posterior_labels(votes: np.ndarray, known: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability that each document is toxic, by expectation maximisation.

    ``votes`` is documents x voters, 1 where a voter fires; a silent voter
    abstains, and only silence of all of them counts as a vote of its own.
    Documents with a label in ``known`` hold the model to it. Voters that agree
    beyond what the labels explain share their weight.
    """
    votes = np.column_stack([votes, votes.sum(1) == 0]).astype(float)
    labelled = known != UNLABELLED
    belief = np.where(labelled, known, np.minimum(1, (votes[:, :-1]).sum(1) / 2)).astype(float)
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        hit = np.clip((belief @ votes + 0.1) / (toxic + 0.5), 1e-4, 0.999)
        alarm = np.clip(((1 - belief) @ votes + 0.1) / (clean + 10), 1e-4, 0.999)
        rest = votes - np.outer(belief, hit) - np.outer(1 - belief, alarm)
        spread = np.sqrt((rest * rest).sum(0)) + 1e-9
        repeated = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        repeated[repeated < 0.2] = 0
        np.fill_diagonal(repeated, 1)
        evidence = votes @ (np.log(hit / alarm) / repeated.sum(0))
        prior = math.log((toxic + 1) / (clean + 1))
        posterior = 1 / (1 + np.exp(-np.clip(evidence + prior, -30, 30)))
        belief = np.where(labelled, known, posterior)
    return belief


class ToxicityClassifier:
    """Evidence of toxic terms against a fixed threshold: weights are never
    negative, so long or ordinary text doesn't outweigh an insult."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.by_word = None

    def __getstate__(self):
        return self.__dict__ | {"by_word": None}

    def _weigh(self, word: str) -> float:
        return sum(self.weights.get(term, 0.0) for term in terms(word))

    def score(self, text: str | None) -> float:
        if self.by_word is None:
            self.by_word = Cache(self._weigh)
        words = set(WORD.findall((text or "").lower()))
        total = self.bias + sum(map(self.by_word.__getitem__, words))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    @classmethod
    def fit(cls, found: list[set[str]], belief: np.ndarray, most: int = 1000, steps: int = 300,
            rate: float = 0.5) -> ToxicityClassifier:
        names = telling_terms(found, belief, most)
        toxic, clean = belief.sum() + 1, (1 - belief).sum() + 1
        at = {t: i for i, t in enumerate(names)}
        present = np.zeros((len(found), len(names)))
        for row, own in enumerate(found):
            present[row, [at[t] for t in own if t in at]] = 1
        share = belief / toxic + (1 - belief) / clean
        weights, bias = np.zeros(len(names)), -3.0
        seen, seen_bias = np.full(len(names), 1e-6), 1e-6
        for _ in range(steps):
            slope = (1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - belief) * share
            step, step_bias = slope @ present + 1e-5 * weights, slope.sum()
            seen, seen_bias = seen + step ** 2, seen_bias + step_bias ** 2
            weights = np.maximum(0, weights - rate * step / np.sqrt(seen))
            bias -= rate * step_bias / math.sqrt(seen_bias)
        return cls({t: float(w) for t, w in zip(names, weights) if w > 1e-3}, float(bias))


def train(texts: list[str], labels: list[int]) -> ToxicityClassifier:
    """``labels``: 1 toxic, 0 clean, -1 unlabelled. The labels choose voters and
    give the first guess; the classifier learns the posterior."""
    known = np.array(labels)
    lower = [text.lower() for text in texts]
    found = [{t for word in set(WORD.findall(text)) for t in terms(word)} for text in lower]
    labelled = [own for own, label in zip(found, labels) if label != UNLABELLED]
    names = list(dict.fromkeys([*LEXICON, *telling_terms(labelled, known[known != UNLABELLED].astype(float), 200)]))
    patterns = [re.compile(p) for p in PATTERNS]
    votes = np.array([[name in own for name in names] + [bool(p.search(text)) for p in patterns]
                      for own, text in zip(found, lower)], float).reshape(len(texts), len(names) + len(patterns))
    return ToxicityClassifier.fit(found, posterior_labels(votes, known))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityClassifier:
    """Train on at most ``per_class`` documents of each class. ``labels`` has
    ``doc_id`` and ``class`` (1: toxic, 0: clean, -1: unlabelled)."""
    rows = sorted((row["text"], row["class"]) for row in sample_per_class(docs, labels, per_class).collect())
    return train([text for text, _ in rows], [label for _, label in rows])


def score_toxicity(docs: DataFrame, model: ToxicityClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    One row per input row; NULL counts as empty text; other columns are ignored.
    """
    def run(doc_id, text):
        yield doc_id, model.score(text)

    return flat_map(docs, ["doc_id", "text"], "doc_id long, score double", run)
