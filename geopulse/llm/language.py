"""Language identification by compression.

Each language is a Zstandard dictionary made of raw sample text. A text
compresses best with the dictionary of its own language, because the matches
that the compressor finds in the dictionary are the language's words and
endings. Whole texts are read, in pieces, so that the dictionary counts as much
for the end of a long text as for its beginning. A text whose best language saves
little of its size against the second is in no language that is known, or in
several, and is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import sample_texts

UNKNOWN = "und"
# Samples for one language: at most so many texts, of each at most so many characters.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
# The frequent words of the samples that the quick dictionary holds, in bytes.
WORD_BYTES = 4096
# The texts of the samples that the thorough dictionary holds.
THOROUGH_TEXTS = 120
# A longer text is compressed in pieces of so many characters. In longer ones, matches
# with the text's own beginning would take the place of those with the dictionary.
PIECE = 512
# Within so many bytes between the two best languages, the thorough dictionaries decide.
NARROW = 12
# A text is rejected when its two best languages are still closer than so many bytes,
MIN_MARGIN = 1
# or than a share of its compressed size: half of what all but so many labelled texts reach.
OUTLIERS = 0.02
# Every so manyth sampled text stays out of the dictionaries and sets that share.
TUNING = 5
RESULT = "lang string, score double, accepted boolean"

LETTER = regex.compile(r"\p{L}")
QUICK = zstandard.ZstdCompressionParameters(
    window_log=15,
    hash_log=13,
    chain_log=13,
    search_log=3,
    min_match=4,
    target_length=16,
    strategy=zstandard.STRATEGY_LAZY,
    write_content_size=False,
    write_dict_id=False,
)
THOROUGH = zstandard.ZstdCompressionParameters.from_level(12, dict_size=1 << 17, write_content_size=False, write_dict_id=False)

# Per language: the quick and the thorough dictionary.
Dictionaries = dict[str, tuple[bytes, bytes]]


@dataclass
class Languages:
    """The dictionaries, and the least margin of an accepted text as a share of its compressed size."""

    dictionaries: Dictionaries
    least: float = 0.0


def frequent_words(samples: list[str], size: int = WORD_BYTES) -> bytes:
    """The most frequent words of ``samples``, the most frequent last, where matches cost least."""
    words, length = [], 0
    for word, _ in Counter(w for s in samples for w in s.split()).most_common():
        length += len(word.encode("utf-8", "replace")) + 1
        if length > size:
            break
        words.append(word)
    return f" {' '.join(reversed(words))} ".encode("utf-8", "replace")


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = SAMPLE_TEXTS) -> Languages:
    """Learn every language of the labelled ``docs``.

    The dictionaries come from one lower-cased passage each of at most ``texts``
    sampled texts a language. The text's key decides where in the text it lies. Rows without text or language teach nothing; without
    labelled rows there are no dictionaries.
    """
    found: dict[str, list[str]] = {}
    for value, sample in sample_texts(docs, lang, texts, key, text, SAMPLE_CHARS):
        found.setdefault(value, []).append(sample.lower())
    return learn_samples(found)


def learn_samples(found: dict[str, list[str]]) -> Languages:
    """Dictionaries from the sample texts of every language, and the margin from those kept out of them."""
    dictionaries, tuning = {}, []
    for value, samples in sorted(found.items()):
        learned = [s for i, s in enumerate(samples, 1) if i % TUNING]
        tuning += [(value, s) for s in samples[TUNING - 1 :: TUNING]]
        dictionaries[value] = frequent_words(learned), "\n".join(learned[:THOROUGH_TEXTS]).encode("utf-8", "replace")
    classifier = Classifier(dictionaries)
    margins = [margin / size for value, s in tuning for lang, margin, size in [classifier.compare(s)] if lang == value and size]
    return Languages(dictionaries, float(np.quantile(margins, OUTLIERS)) / 2 if margins else 0.0)


def compressor(content: bytes, parameters: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=prepared, compression_params=parameters)


class Classifier:
    """Ready compressors of every language, for one task."""

    def __init__(self, dictionaries: Dictionaries, least: float = 0.0) -> None:
        self.quick = {lang: compressor(pair[0], QUICK) for lang, pair in dictionaries.items()}
        self.thorough = {lang: compressor(pair[1], THOROUGH) for lang, pair in dictionaries.items()}
        self.least = least

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether it is accepted.

        The score grows from 0 (a tie) to 1 with the bytes that the best
        language saves against the second, less those that a change of language
        within the text would save. Null, a text without letters, or no
        languages give ``und`` with score 0, rejected. A tie goes to the first
        language by name and is rejected.
        """
        if not text or not self.quick or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        if len(self.quick) == 1:
            return next(iter(self.quick)), 1.0, True
        lang, margin, size = self.compare(text)
        return lang, margin / (margin + 4.0), margin >= max(MIN_MARGIN, self.least * size)

    def compare(self, text: str) -> tuple[str, int, int]:
        """The best language, its margin in bytes and its compressed size; without a second language there is no margin."""
        if len(self.quick) < 2:
            return next(iter(self.quick), UNKNOWN), 0, 0
        sizes = dict.fromkeys(self.quick, 0)
        pieces = self._add(text, self.quick, sizes)
        lang, margin = self._margin(sizes, pieces)
        if margin < max(NARROW, self.least * sizes[lang]):
            pieces += self._add(text, self.thorough, sizes)
            lang, margin = self._margin(sizes, pieces)
        return lang, margin, sizes[lang]

    @staticmethod
    def _add(text: str, by_language: dict[str, zstandard.ZstdCompressor], sizes: dict[str, int]) -> int:
        """Add the compressed sizes of a text; returns the size with the best language of every piece."""
        best = 0
        for start in range(0, len(text), PIECE):
            piece = text[start : start + PIECE].lower().encode("utf-8", "replace")
            found = {lang: len(each.compress(piece)) for lang, each in by_language.items()}
            best += min(found.values())
            for lang, size in found.items():
                sizes[lang] += size
        return best

    @staticmethod
    def _margin(sizes: dict[str, int], pieces: int) -> tuple[str, int]:
        """The best language, and what it saves against the second less what a change of language between pieces would save."""
        (best, lang), (second, _) = sorted((size, lang) for lang, size in sizes.items())[:2]
        return lang, max(0, second - best - (best - pieces))


def identify(text: Column, languages: Languages) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for a text column; see ``Classifier.classify``."""

    @F.pandas_udf(RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(languages.dictionaries, languages.least)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang", "score", "accepted"])

    return run(text)
