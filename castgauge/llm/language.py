"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training text. Encoding a phrase takes
about log2(training text size) bits, so the phrase count times that logarithm estimates the text's code length in the
language, regardless of the amount of training data. The language with the shortest code length is predicted.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    concat_ws,
    create_map,
    greatest,
    length,
    lit,
    row_number,
    sort_array,
    substring,
    xxhash64,
)

from castgauge.llm.batches import (
    WorkerSingleton,
    map_texts,
    readable,
    segment_sums,
    to_struct_array,
)
from castgauge.llm.suffix_automaton import SuffixAutomaton
from castgauge.llm.training import hash_uniform
from castgauge.llm.words import LETTERS, SPACE, TokenizedTexts

UNDETERMINED = "und"
_LETTER = r"\p{L}"


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as lower-cased, space-delimited words, plus offsets. Each text is prefixed with a zero byte."""
    words = TokenizedTexts(pc.utf8_lower(texts), LETTERS)
    word_bytes, word_offsets = words.spaced()
    offsets = word_offsets[words.bounds]
    delimited = np.insert(
        word_bytes,
        np.repeat(offsets[:-1], 2),
        np.tile(np.uint8([0, SPACE]), len(texts)),
    )
    return delimited, offsets + 2 * np.arange(len(offsets))


def _automata(*samples: bytes) -> list[SuffixAutomaton]:
    return [SuffixAutomaton(sample) for sample in samples]


class LanguageModel:
    """Language identifier backed by normalised training text per language. Each worker builds its own automata."""

    def __init__(self, spark: SparkSession, samples: Mapping[str, bytes]):
        self.languages = sorted(samples)
        self._phrase_bits = np.log2(
            [len(samples[language]) for language in self.languages]
        )
        self._automata = WorkerSingleton(
            spark, _automata, *(samples[language] for language in self.languages)
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte`, computed over the full text.

        The score is the predicted language's 2 ** -(code length), normalised over all languages. Ties are broken by
        name. Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
        """
        return map_texts(
            text, self._identify, "lang_pred string, score double, bits_per_byte double"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        data, offsets = normalise_texts(texts)
        bits = np.zeros((len(texts), max(len(self.languages), 1)))
        for lang_idx, automaton in enumerate(self._automata.get()):
            # The zero byte stops matches from spanning texts. It parses as its own phrase, so subtract one.
            bits[:, lang_idx] = (
                segment_sums(automaton.phrase_starts(data), offsets) - 1
            ) * self._phrase_bits[lang_idx]
        min_bits = bits.min(axis=1)
        identifiable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                identifiable * (1 + bits.argmin(axis=1))
            ),
            score=identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(
                min_bits / (np.diff(offsets) - 1), mask=~identifiable
            ),
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_rows_per_language: int = 400,
    passage_chars: int = 160,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using one passage from each of up to `max_rows_per_language` rows per language.

    Rows and passage offsets are sampled by text hash, so the sample covers many documents and duplicates count once.
    Rows with a null language or no letters are ignored. With the default limits, each language takes about 20 MB per
    worker. Raises ValueError if there are more than `max_languages` distinct labels.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    sizes = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct(xxhash64("text")))
        .limit(max_languages + 1)
        .collect()
    )
    if len(sizes) > max_languages:
        raise ValueError(
            f"The labels name more than max_languages={max_languages} languages"
        )
    if not sizes:
        return LanguageModel(labelled_df.sparkSession, {})
    # Downsample to about twice the limit first, so that no language creates a large window partition.
    fractions = create_map(
        *(
            lit(x)
            for lang, n_rows in sizes
            for x in (lang, 2 * max_rows_per_language / n_rows)
        )
    )
    max_offset = greatest(length("text") - passage_chars, lit(0))
    passage = substring(
        "text",
        (hash_uniform("lang", "text") * max_offset).cast("int") + 1,
        passage_chars,
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_uniform("passage"), "passage")
    )
    sampled_df = (
        valid_df.filter(hash_uniform("text") < fractions[col("lang")])
        .select("lang", readable(passage).alias("passage"))
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_rows_per_language)
        .groupBy("lang")
        .agg(concat_ws(" ", sort_array(collect_list("passage"))))
    )
    samples = {
        lang: normalise_texts(pa.array([text]))[0][1:].tobytes()
        for lang, text in sampled_df.collect()
    }
    return LanguageModel(
        labelled_df.sparkSession,
        {lang: text for lang, text in samples.items() if text.strip()},
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the fields of `LanguageModel.identify` for every row, including duplicates."""
    return documents.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all trained languages) with a score of at least `min_score`.

    A model with no trained languages cannot rule any out, so every text that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    prediction = model.identify("text")
    allowed_languages = model.languages if languages is None else list(languages)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
