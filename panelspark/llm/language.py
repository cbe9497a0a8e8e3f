"""Language identification by compression: the language whose sample text helps
most to compress a document is the document's language."""

from __future__ import annotations

import math
import re
from collections import Counter

import zstandard
from pyspark.sql import DataFrame

from panelspark.llm.batches import flat_map
from panelspark.llm.folds import sample_per_class

UNDETERMINED = "und"
#: Texts with fewer letters than this are encoded at all levels, which breaks
#: most ties between sizes of a few bytes.
SHORT, LEVELS = 1500, (6, 3, 9)
#: Longer texts are encoded in pieces of this size, so that the dictionaries weigh
#: as much in a long text as in a short one.
PIECE = 32_000
NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case words only: case, digits and punctuation say little about the
    language and would decide between close sizes."""
    return f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".encode()


class CompressionClassifier:
    """Zstandard compressors for each language, primed with that language's
    sample as a raw-content dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries = dictionaries
        self.compressors = None

    def __getstate__(self):
        return self.__dict__ | {"compressors": None}  # built anew in each worker

    @staticmethod
    def _primed(sample: bytes, level: int) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin. The margin is by how much the second
        smallest encoding exceeds the smallest, as a share of it. A text that is
        NULL or has no letter is undetermined."""
        data = _letters(text or "")
        if not any(map(str.isalpha, text or "")) or not self.dictionaries:
            return UNDETERMINED, 0.0, 0.0
        if self.compressors is None:
            self.compressors = {language: [self._primed(sample, level) for level in LEVELS]
                                for language, sample in self.dictionaries.items()}
        levels = len(LEVELS) if len(data) < SHORT else 1
        pieces = [data[at:at + PIECE] for at in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(c.compress(piece)) for c in compressors[:levels] for piece in pieces), language)
                       for language, compressors in self.compressors.items())
        best, language = sizes[0]
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        total = sum(math.exp(-50 * (size - best) / best) for size, _ in sizes)
        return language, 1 / total, margin


def learn_languages(docs: DataFrame, known: DataFrame, per_language: int = 400,
                    dictionary_bytes: int = 110_000) -> CompressionClassifier:
    """Build the dictionaries from at most ``per_language`` documents of each
    language. ``known`` has ``doc_id`` and ``class`` (the language).

    Lines that several documents of the sample share are left out: boilerplate
    is no evidence of a language. Short documents come first, so that many fit.
    """
    rows = sample_per_class(docs, known, per_language).collect()
    lines = Counter(line for row in rows for line in set(row["text"].split("\n")))
    samples: dict[str, list[bytes]] = {}
    for row in rows:
        own = "\n".join(line for line in row["text"].split("\n") if lines[line] == 1)
        samples.setdefault(row["class"], []).append(_letters(own))
    dictionaries = {language: b"".join(sorted(texts, key=lambda t: (len(t), t)))[:dictionary_bytes]
                    for language, texts in sorted(samples.items())}
    return CompressionClassifier(dictionaries)


def identify(docs: DataFrame, model: CompressionClassifier, least_margin: float = 0.002) -> DataFrame:
    """Classify every whole text: doc_id, lang_pred, score (0 to 1), margin, and
    ``rejected`` where the text is undetermined or the margin is below
    ``least_margin``.

    One row per input row; NULL, empty and letterless texts give ``und`` and are
    rejected. Other columns are ignored.
    """
    def run(doc_id, text):
        language, score, margin = model.classify(text)
        yield doc_id, language, score, margin, language == UNDETERMINED or margin < least_margin

    return flat_map(docs, ["doc_id", "text"],
                    "doc_id long, lang_pred string, score double, margin double, rejected boolean", run)
